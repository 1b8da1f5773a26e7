"""Pick one representative per group of exact duplicates and propagate its results to the group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm.hot_keys import balanced_join
from paystrata.operators.reuse import materialize


def group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Add each `digest`'s smallest `node` as `representative` and its node count as `copies`.

    Null digests never match each other. Rows with a null node are dropped, and duplicate nodes
    keep the row with the largest digest.
    """
    details = F.struct(
        "digest", *(name for name in df.columns if name not in ("node", "digest"))
    )
    nodes = materialize(
        df.filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.max(details).alias("details"))
        .select("node", "details.*")
    )
    with_digest = nodes.filter(F.col("digest").isNotNull())
    groups = with_digest.groupBy("digest").agg(
        F.min("node").alias("representative"), F.count("*").alias("copies")
    )
    singletons = nodes.filter(F.col("digest").isNull()).withColumns(
        {"representative": F.col("node"), "copies": F.lit(1)}
    )
    return materialize(
        balanced_join(with_digest, groups, "digest").unionByName(singletons)
    )


def select_representatives(members: DataFrame) -> DataFrame:
    """Return the representative row of `group_exact_duplicates` for each non-null digest."""
    return members.filter(
        (F.col("node") == F.col("representative")) & F.col("digest").isNotNull()
    )


def with_components(
    members: DataFrame, components: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add `component_id` and `n_links` to the output of `group_exact_duplicates`.

    `components` maps each linked representative's `node` to its `component`. `link_counts` has any
    number of rows per `node`, whose `n_links` sum to its links outside its duplicate group.
    """
    external_counts = link_counts.groupBy("node").agg(F.sum("n_links").alias("outside"))
    group_results = (
        members.filter(F.col("node") == F.col("representative"))
        .join(components, "node", "left")
        .join(external_counts, "node", "left")
        .select(
            "representative",
            F.coalesce("component", "node").alias("component_id"),
            (F.col("copies") - 1 + F.zeroifnull("outside")).alias("n_links"),
        )
    )
    return balanced_join(members, group_results, "representative")
