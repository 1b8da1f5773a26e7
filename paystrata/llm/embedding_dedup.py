"""Find near-duplicate vectors using sorted random projection passes.

Each pass sorts the vectors by a signature of random hyperplane signs and compares each vector with
a window of its successors. Verified pairs from all passes are merged into connected components.
Passes use quantized codes; full vectors are shuffled only if they are linked or need verification.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm import arrays
from paystrata.llm.copies import (
    group_exact_duplicates,
    select_representatives,
    with_components,
)
from paystrata.llm.hot_keys import balanced_join, max_rows_per_key
from paystrata.llm.projection_passes import quantize_embedding, find_candidate_pairs
from paystrata.operators.graph import connected_components
from paystrata.operators.joins import lookup_side, salted_join
from paystrata.operators.reuse import materialize

# Prevents floating-point rounding from producing false-positive links.
_FLOAT_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    window: int = 256,
    recall: float = 0.995,
    tile: int = 1024,
    slab_bytes: int = 1 << 24,
) -> DataFrame:
    """Link (`vec_id`, `embedding`) rows whose double-precision cosine is at least `threshold`.

    Returns `vec_id`, `n_links`, `component_id` (the smallest reachable id) and `kept` (true for the
    row with that id). Enough passes run to find a pair at the threshold with probability `recall`;
    closer pairs have higher recall. This also holds in dense regions, where the `window` widens.
    Links within each component are then counted exactly. A task holds at most `slab_bytes` of
    codes, or two `tile`s of vectors.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different lengths. Null ids are dropped and duplicate ids count once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    embeddings = vectors.select(
        F.col("vec_id").cast("bigint").alias("node"),
        F.when(_is_finite_nonzero("embedding"), F.col("embedding")).alias("embedding"),
    ).withColumn("digest", _digest("embedding"))
    encoded = embeddings.select(
        "node", "digest", quantize_embedding(F.col("embedding")).alias("coded")
    )
    members = group_exact_duplicates(encoded.select("node", "digest", "coded.*"))
    representatives = select_representatives(members)

    def fetch_vectors(nodes: DataFrame) -> DataFrame:
        lookup = representatives.select("node", "digest", "copies").join(nodes, "node")
        matched = embeddings.join(lookup_side(lookup), ["node", "digest"]).drop(
            "digest"
        )
        return materialize(matched.dropDuplicates(["node"]))

    codes = representatives.select("node", "code", "error")
    pairs = find_candidate_pairs(codes, threshold, window, recall, slab_bytes)
    links, unverified = (
        pairs.filter(condition).drop("proven") for condition in ("proven", "NOT proven")
    )
    if not unverified.isEmpty():
        endpoints = unverified.select(
            F.explode(F.array("node", "other")).alias("node")
        ).distinct()
        links = links.union(
            _verify_pairs(
                materialize(unverified.distinct()), fetch_vectors(endpoints), threshold
            )
        )
    components = connected_components(links, max_rows_per_key(links))
    roots = components.select(F.col("component").alias("node"), "component").distinct()
    link_counts = _count_links(fetch_vectors(components.union(roots)), threshold, tile)
    return with_components(members, components, link_counts).select(
        F.col("node").alias("vec_id"),
        "n_links",
        "component_id",
        (F.col("node") == F.col("component_id")).alias("kept"),
    )


def _is_finite_nonzero(embedding_col: str) -> Column:
    is_finite = F.forall(embedding_col, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(embedding_col, lambda value: value != 0)


def _digest(embedding_col: str) -> Column:
    """Return a 128-bit hash of the vector, or null if the vector is null."""
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), embedding_col)), 16, "0")
        for seed in (0, 1)
    )
    return F.when(F.col(embedding_col).isNotNull(), F.unhex(F.concat(*hashes)))


def _verify_pairs(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Keep the (`node`, `other`) pairs whose full vectors meet the similarity threshold."""
    embeddings = vectors.select("node", "embedding")
    # Salt the join: a vector at a dense cluster's edge can need verifying against every member.
    with_left = salted_join(pairs, embeddings, "node", "other", max_rows_per_key(pairs))
    joined = balanced_join(with_left, embeddings.toDF("other", "counterpart"), "other")
    return materialize(
        joined.filter(_cosine("embedding", "counterpart") >= threshold).select(
            pairs.columns
        )
    )


def _count_links(members: DataFrame, threshold: float, tile: int) -> DataFrame:
    """Return partial `n_links` counts per `node` that sum to its links within its component.

    A component's core is the vectors within half the threshold angle of its centroid. These are all
    linked to each other, so a tight cluster needs no pairwise comparisons. Only non-core vectors
    are compared with the whole component, in blocks of `tile` by `tile` vectors per task.
    """
    is_core = (
        _cosine("embedding", "centre")
        >= math.cos(math.acos(threshold) / 2) + _FLOAT_TOLERANCE
    )
    with_centroids = balanced_join(members, _compute_centroids(members), "component")
    flagged = materialize(with_centroids.withColumn("core", is_core).drop("centre"))
    component_stats = flagged.groupBy("component").agg(
        F.sum(F.when(F.col("core"), F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if(~F.col("core")) / tile).alias("rows"),
        F.ceil(F.count("*") / tile).alias("columns"),
    )
    with_stats = balanced_join(flagged, component_stats, "component")
    core_counts = with_stats.filter("core").selectExpr(
        "node", "core_copies - copies AS n_links"
    )

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        bucketed = df.withColumn(hash_axis, F.pmod(F.xxhash64("node"), hash_axis))
        return bucketed.withColumn(
            replicate_axis, F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        )

    queries = assign_tiles(with_stats.filter("NOT core"), "rows", "columns").withColumn(
        "asks", F.lit(True)
    )
    targets = assign_tiles(with_stats.filter("rows > 0"), "columns", "rows").withColumn(
        "asks", F.lit(False)
    )
    tiles = queries.unionByName(targets).groupBy("component", "rows", "columns")
    return core_counts.union(
        tiles.applyInArrow(
            lambda table: _count_tile_links(table, threshold),
            "node bigint, n_links bigint",
        )
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    values = members.select(
        "component", F.posexplode("embedding").alias("axis", "value")
    )
    means = values.groupBy("component", "axis").agg(F.avg("value").alias("mean"))
    centroid = F.array_sort(F.collect_list(F.struct("axis", "mean")))["mean"]
    return means.groupBy("component").agg(centroid.alias("centre"))


def _count_tile_links(table: pa.Table, threshold: float) -> pa.Table:
    is_query, is_core, nodes, copies = (
        table[key].to_numpy() for key in ("asks", "core", "node", "copies")
    )
    embeddings = table["embedding"].combine_chunks()
    linked = _similarity_mask(
        embeddings.filter(is_query), embeddings.filter(~is_query), threshold
    )
    linked &= nodes[is_query][:, None] != nodes[~is_query]
    counts = np.zeros(len(table), np.int64)
    counts[is_query] = linked @ copies[~is_query]
    # Avoid double counting: non-core vectors already count their links as queries.
    counts[~is_query] = copies[is_query] @ linked * is_core[~is_query]
    return pa.table({"node": nodes, "n_links": counts}).filter(counts > 0)


def _similarity_mask(left: pa.Array, right: pa.Array, threshold: float) -> np.ndarray:
    unit_vectors = _to_unit_vectors(pa.concat_arrays([left, right]))
    return unit_vectors[: len(left)] @ unit_vectors[len(left) :].T >= threshold


def _cosine(left_col: str, right_col: str) -> Column:
    @F.arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array((_to_unit_vectors(left) * _to_unit_vectors(right)).sum(axis=1))

    return cosine(left_col, right_col)


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    return arrays.to_normalized_matrix(*arrays.from_list_array(embeddings))
