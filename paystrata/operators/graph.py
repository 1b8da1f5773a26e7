"""Graph algorithms whose iteration count grows logarithmically with path length.

Each iteration is materialized to truncate lineage and limit recomputation after executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.joins import salted_join_with_hot_keys
from paystrata.operators.reuse import materialize_with_metrics
from paystrata.operators.skew import ROWS_PER_PART, find_hot_keys


def connected_components(
    df: DataFrame, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Return each connected `node` and its `component`, given a two-column undirected edge list.

    A component is identified by its smallest node, which gets no row itself. Uses the alternating
    large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Minima are computed by aggregation, so adjacency lists are never collected, and
    nodes with more than `rows_per_part` edges are salted across several tasks.
    """
    src, dst = map(F.col, df.columns)
    edges_df, metrics = materialize_with_metrics(
        df.filter(src != dst)
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct(),
        edges=F.count("*"),
    )
    while True:
        endpoints = F.explode(F.array("high", "low"))
        hot_nodes = (
            find_hot_keys(edges_df, endpoints, rows_per_part)
            if metrics["edges"] > rows_per_part
            else {}
        )
        rewired_df = _small_star(_large_star(edges_df, hot_nodes), hot_nodes)
        edges_df, metrics = materialize_with_metrics(
            rewired_df, edges=F.count("*"), moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            return edges_df.selectExpr("high AS node", "low AS component")


def find_roots(nodes_df: DataFrame, key: str, parent_column: str) -> DataFrame:
    """Return each node's unique `key` and the `root` of its parent chain.

    A root is a node whose parent is null or unknown. Chains that lead into a cycle get a null root.
    Uses pointer jumping: each iteration follows the ancestor's ancestor, doubling the distance.
    """
    known_keys_df = nodes_df.select(F.col(key).alias("known"))
    ancestors_df = nodes_df.join(
        known_keys_df, F.col(parent_column) == F.col("known"), "left"
    ).select(
        key,
        F.coalesce("known", key).alias("ancestor"),
        F.col("known").isNull().alias("rooted"),
    )
    prev_rooted_count = None
    while True:
        ancestors_df, metrics = materialize_with_metrics(
            ancestors_df, rooted=F.count_if("rooted"), all=F.count("*")
        )
        # Each iteration resolves at least one node while any unresolved node can still reach a root.
        if metrics["rooted"] in (prev_rooted_count, metrics["all"]):
            return ancestors_df.select(
                key, F.when(F.col("rooted"), F.col("ancestor")).alias("root")
            )
        prev_rooted_count = metrics["rooted"]
        pointers_df = ancestors_df.select(key, F.col("ancestor").alias("via"))
        ancestors_df = pointers_df.join(
            ancestors_df.withColumnRenamed(key, "via"), "via"
        ).drop("via")


def _min_neighbours(edges_df: DataFrame, node_column: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges_df: DataFrame, hot_nodes: dict) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, if smaller than the node."""
    min_neighbours_df = _min_neighbours(edges_df, "low")
    return salted_join_with_hot_keys(
        edges_df, min_neighbours_df, "low", "high", hot_nodes, "left"
    ).selectExpr("high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved")


def _small_star(edges_df: DataFrame, hot_nodes: dict) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    return (
        salted_join_with_hot_keys(
            edges_df, _min_neighbours(edges_df, "high"), "high", "low", hot_nodes
        )
        .selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low > lowest AS moved",
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
