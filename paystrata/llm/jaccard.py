"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Deduplicate identical sets and prune those with too many exclusive shingles to have a match.
2. Sort the shingles of the remaining sets in one global order, rarest first.
3. Store sets whose prefixes end similarly in the same size-bounded prefix tree.
4. Probe each set against its own tree and any others with which it shares a prefix token. Two
   similar sets always share such a token, so no link is missed.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm.copies import (
    group_exact_duplicates,
    select_representatives,
    with_components,
)
from paystrata.llm.corpus import select_texts
from paystrata.llm.forest import PrefixForest
from paystrata.llm.hot_keys import balanced_join, max_rows_per_key
from paystrata.llm.shingles import (
    count_exclusive_shingles,
    summarise_shingle_set,
    hash_shingles,
)
from paystrata.operators.graph import connected_components
from paystrata.operators.joins import with_join_hint, estimate_size_bytes
from paystrata.operators.reuse import materialize, materialize_with_metrics

# A token packs a shingle's frequency bucket above this many bits of its hash.
_HASH_BITS = 57
# The fraction of shingles checked for exclusivity, as a multiple of the mismatch a link allows.
_SCREENING_FACTOR = 2.5
# Fixed load that each set adds to its tree, on top of its token count.
_PER_SET_OVERHEAD = 64


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tree_tokens: int = 1 << 18,
    *,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a similarity of `threshold` or more.

    Returns `doc_id`, `n_shingles` and `component_id` (the smallest reachable id). The result is
    exact unless hashes collide. A tree holds about `tree_tokens` shingles. Larger clusters of
    near-duplicates are first connected using a subset of their links, so their members need no
    further comparison with each other.

    `count_links` adds `n_links`, the number of directly linked documents. This requires every
    comparison, so runtime is quadratic in cluster size.

    Texts that are null or have no words are never linked, and those with fewer than `width` words
    have one shingle. The threshold is inclusive. Null ids are dropped and duplicate ids count once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = select_texts(docs).selectExpr(
        "doc_id AS node", "xxhash64(text) AS content", "text"
    )
    summaries = texts.select(
        "node", "content", summarise_shingle_set("text", width).alias("summary")
    )
    members = group_exact_duplicates(summaries.select("node", "content", "summary.*"))

    sets = _with_partition_keys(
        _build_candidate_sets(texts, members, width, exact_threshold)
    )
    forest = PrefixForest(sets, exact_threshold, tree_tokens)
    oversized = sets.selectExpr("node", "node AS component").limit(0)
    if not count_links and forest.is_crowded():
        oversized = _find_oversized_components(sets, forest.some_links(), tree_tokens)
        forest = PrefixForest(
            _reassign_partition_keys(sets, oversized), exact_threshold, tree_tokens
        )
    matches = forest.all_links()
    links = matches.select("node", "root").union(oversized)
    result = with_components(
        members, connected_components(links, max_rows_per_key(links)), matches
    )
    count_cols = ["n_links"] if count_links else []
    return result.selectExpr(
        "node AS doc_id", "n_shingles", "component_id", *count_cols
    )


def _build_candidate_sets(
    texts: DataFrame, members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the sets that may have a link, with their shared shingles as sorted `tokens`.

    `needed` is the minimum overlap between a set and any set similar to it.
    """
    numerator, denominator = threshold.as_integer_ratio()
    total_shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    exclusive_counts = count_exclusive_shingles(
        texts, width, _SCREENING_FACTOR * (1 - threshold), total_shingles
    )
    candidates = (
        select_representatives(members)
        .join(exclusive_counts, "tag", "left")
        .withColumn(
            "needed",
            F.expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"),
        )
        .filter(F.col("n_shingles") - F.zeroifnull("exclusive") >= F.col("needed"))
        .select("node", "content", "n_shingles", "copies", "needed")
    )
    candidates, metrics = materialize_with_metrics(
        candidates, size=estimate_size_bytes(candidates)
    )
    candidate_texts = texts.join(
        with_join_hint(candidates, metrics["size"]), ["node", "content"], "semi"
    )
    shingled = materialize(
        candidate_texts.select("node", hash_shingles("text", width).alias("shingles"))
    )

    postings = shingled.select("node", F.explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.floor(F.log2(F.count("*"))).alias("frequency"))
        .filter("frequency > 0")
    )
    token = F.shiftleft("frequency", _HASH_BITS) + F.shiftrightunsigned(
        "shingle", 64 - _HASH_BITS
    )
    return materialize(
        balanced_join(postings, frequencies, "shingle")
        .groupBy("node")
        .agg(F.sort_array(F.collect_set(token)).alias("tokens"))
        .join(candidates, "node")
        .filter(F.size("tokens") >= F.col("needed"))
    )


def _with_partition_keys(sets: DataFrame) -> DataFrame:
    """Add the `prefix`, `home`, `load` and `settled` columns that `PrefixForest` requires.

    The partition key, `home`, is a set's first token in the frequency bucket where its prefix ends.
    Near-duplicates agree on this token even if their rarest tokens differ.
    """
    prefix_length = (F.size("tokens") - F.col("needed") + 1).cast("int")
    frequency = F.shiftright(F.element_at("tokens", prefix_length), _HASH_BITS)
    partition_key = F.array_min(
        F.filter("prefix", lambda token: F.shiftright(token, _HASH_BITS) == frequency)
    )
    return sets.withColumn("prefix", F.slice("tokens", 1, prefix_length)).withColumns(
        {
            "home": partition_key,
            "load": F.size("tokens") + _PER_SET_OVERHEAD,
            "settled": F.lit(False),
        }
    )


def _find_oversized_components(
    sets: DataFrame, links: DataFrame, tree_tokens: int
) -> DataFrame:
    """Return `node` and `component` for the connected components too large for one tree."""
    components = connected_components(
        links.select("node", "root"), max_rows_per_key(links)
    )
    members = sets.join(components, "node", "left").selectExpr(
        "node", "coalesce(component, node) AS component", "load"
    )
    component_loads = members.groupBy("component").agg(F.sum("load").alias("weight"))
    oversized = balanced_join(
        members, component_loads.filter(F.col("weight") > tree_tokens), "component"
    )
    return materialize(oversized.select("node", "component"))


def _reassign_partition_keys(sets: DataFrame, oversized: DataFrame) -> DataFrame:
    """Give each oversized component its own partition key, negative to avoid colliding with tokens."""
    is_settled = F.col("component").isNotNull()
    component_key = F.bitwise_not(F.shiftrightunsigned(F.xxhash64("component"), 1))
    partition_key = F.when(is_settled, component_key).otherwise(F.col("home"))
    return sets.join(oversized, "node", "left").withColumns(
        {"home": partition_key, "settled": is_settled}
    )
