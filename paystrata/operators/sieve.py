"""Exact joins between large DataFrames that use Bloom filters to shuffle only candidate matches.

A Bloom filter of one side's join keys prefilters the other side before the shuffle. The filter is a
bounded-size table: more keys raise the false positive rate but never change the join result.
Both sides are read several times, so they should be cached or materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.operators import joins
from paystrata.operators.reuse import materialize

_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 21


class BloomFilter:
    """A Bloom filter built from a single column of 64-bit hashes, sized for about `count` keys."""

    def __init__(self, hashes_df: DataFrame, count: int):
        self._size = min(count // _KEYS_PER_WORD + 1, _MAX_WORDS)
        word_index, bitmask = self._place(hashes_df[0])
        self._words = materialize(
            hashes_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )

    def split(self, rows: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches."""
        word_index, bitmask = self._place(key_hash)
        joined_df = rows.join(
            F.broadcast(self._words), word_index == F.col("_word"), "left"
        )
        might_contain = F.zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
        return tuple(
            joined_df.filter(condition).drop("_word", "_bits")
            for condition in (might_contain, ~might_contain)
        )

    def _place(self, key_hash: Column) -> tuple[Column, Column]:
        """Derive the word index from the hash's lower bits and the bitmask from its upper bits."""
        one = F.lit(1).cast("bigint")
        first_bit, second_bit, third_bit = (
            F.call_function(
                "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63)
            )
            for shift in (46, 52, 58)
        )
        return key_hash.bitwiseAND(2**46 - 1) % self._size, first_bit.bitwiseOR(
            second_bit
        ).bitwiseOR(third_bit)


def bloom_filter_join(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or semi join. Broadcast `other` if small; otherwise prefilter both sides."""
    other_size, other_count = other.agg(
        joins.estimate_size_bytes(other), F.count("*")
    ).first()
    if other_size <= joins.BROADCAST_BYTES:
        return rows.join(F.broadcast(other), key, how)
    key_hash = _key_hash(rows, [key])
    row_count = rows.count()

    def prefilter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
        return BloomFilter(
            build_df.select(key_hash), min(other_count, row_count)
        ).split(probe_df, key_hash)[0]

    if row_count < other_count:
        other = prefilter(other, rows)
        rows = prefilter(rows, other)
    else:
        rows = prefilter(rows, other)
        other = prefilter(other, rows)
    return rows.join(other.hint("merge"), key, how)


def null_safe_anti_join(
    rows: DataFrame, exclude_df: DataFrame, size: int, rebalance_by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with no null-safe match in `exclude_df`, whose size in bytes is `size`.

    Most rows avoid a shuffle. The few that are shuffled are rebalanced by `rebalance_by`.
    """
    keys = exclude_df.columns
    if size <= joins.BROADCAST_BYTES:
        return joins.null_safe_join(rows, F.broadcast(exclude_df), keys, "left_anti")
    key_hash = _key_hash(rows, keys)
    candidates_df, unmatched_df = BloomFilter(
        exclude_df.select(key_hash), exclude_df.count()
    ).split(rows, key_hash)
    false_positives_df = materialize(
        joins.null_safe_join(candidates_df, exclude_df.hint("merge"), keys, "left_anti")
    )
    return unmatched_df.union(false_positives_df.hint("rebalance", *rebalance_by))


def split_duplicate_candidates(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` by `key` into possible duplicates and definitely unique rows. Nulls compare equal."""
    key_hash = _key_hash(rows, [key])
    duplicate_hashes_df = materialize(
        rows.groupBy(key_hash.alias("hash")).count().filter("count > 1").select("hash")
    )
    return BloomFilter(duplicate_hashes_df, duplicate_hashes_df.count()).split(
        rows, key_hash
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting them to their types in `rows`, so both sides hash consistently."""
    return F.xxhash64(*(F.col(key).try_cast(rows.schema[key].dataType) for key in keys))
