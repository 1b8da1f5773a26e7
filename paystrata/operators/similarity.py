"""Link strings at edit distance 1 without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystrata.operators.skew import repartition_across_cores

# A prefix hash combines the hash of its full chunks with the remainder, keeping the cost linear.
_CHUNK_SIZE = 64


def find_one_edit_edges(df: DataFrame, key: str, text_column: str) -> DataFrame:
    """Return edges between `key` values that connect all distinct strings one code point edit apart.

    Each string generates wildcard patterns: one for each code point and one for each insertion point.
    Two strings are one insertion, deletion or substitution apart if and only if they share a pattern.
    Linking each only to the pattern's smallest key gives the same connectivity as linking all pairs.
    Matches per pattern are bounded by the alphabet size, and each pattern is shuffled as two hashes.
    """
    hashes_df = repartition_across_cores(df.select(key, text_column), key).select(
        key,
        _prefix_hashes(F.col(text_column)).alias("head"),
        F.reverse(_prefix_hashes(F.reverse(text_column))).alias("tail"),
    )
    text_length = F.size("head") - 1
    substitution_hashes = [
        F.slice("head", 1, text_length).alias("head"),
        F.slice("tail", 2, text_length).alias("tail"),
    ]
    all_patterns = F.concat(
        F.arrays_zip("head", "tail"), F.arrays_zip(*substitution_hashes)
    )
    min_key = F.min(key).over(Window.partitionBy("head", "tail"))
    patterns_df = hashes_df.select(key, F.inline(all_patterns))
    return patterns_df.select(key, min_key.alias("linked_to")).filter(
        F.col(key) != F.col("linked_to")
    )


def _prefix_hashes(text: Column) -> Column:
    """Return the hash of every prefix of `text`, from the empty string to the full string."""

    def append_chunk_hashes(acc: Column, chunk: Column) -> Column:
        lengths = F.sequence(F.lit(1), F.length(chunk))
        prev_hash = F.element_at(F.element_at(acc, -1), -1)
        hashes = F.transform(
            lengths, lambda length: F.xxhash64(prev_hash, F.left(chunk, length))
        )
        return F.array_append(acc, hashes)

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
    return F.flatten(
        F.aggregate(
            chunks, F.lit([[0]]).cast("array<array<bigint>>"), append_chunk_hashes
        )
    )
