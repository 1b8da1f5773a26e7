"""Build sets of hashed word shingles and count the shingles that are exclusive to each set."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from paystrata.llm import arrays

# A task buffers this many shingles before flushing, and a bucket receives about as many.
_SHINGLES_PER_BATCH = 1_000_000
# An arbitrary odd multiplier that makes the hash depend on each word's position in the shingle.
_POSITION_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Sentinel tag for a shingle that occurs in multiple sets. Real tags are non-negative.
_MULTIPLE_TAGS = -1
# Each row packs many 32-bit values, each paired with the tag of a set.
_PACKED_SCHEMA = "bucket bigint, numbers binary, tags binary"


def hash_shingles(text_col: str, width: int) -> Column:
    """Return the sorted 64-bit hashes of a text's distinct shingles of `width` words.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `width` words yields a single shingle, and a text that is null or has no words yields none.
    """

    def hash_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(_shingle_sets(texts, width), pa.list_(pa.int64()))

    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return arrays.map_chunks(hash_chunk, texts)

    return shingles(text_col)


def summarise_shingle_set(text_col: str, width: int) -> Column:
    """Return a struct of a set's `n_shingles`, 128-bit `digest` (null if empty) and short `tag`."""

    def summarise_chunk(texts: pa.Array) -> pa.Array:
        shingle_sets = _shingle_sets(texts, width)
        fields = [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(
                [
                    xxh3_128_hexdigest(shingles) if len(shingles) else None
                    for shingles in shingle_sets
                ],
                pa.string(),
            ),
            pa.array(map(_tag, shingle_sets), pa.int64()),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "tag"])

    @F.arrow_udf("n_shingles bigint, digest string, tag bigint")
    def summary(texts: pa.Array) -> pa.Array:
        return arrays.map_chunks(summarise_chunk, texts)

    return summary(text_col)


def count_exclusive_shingles(
    texts: DataFrame, width: int, sample_fraction: float, total_shingles: int
) -> DataFrame:
    """Return each set's `tag` with `exclusive`, a lower bound on the shingles in no other set.

    The bound is the count within `sample_fraction` of the hash range, over all texts. Shingles and
    counts are shuffled in packed buckets, and map-side deduplication emits a shingle only once per
    batch, however common it is.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        int(total_shingles * sample_fraction / _SHINGLES_PER_BATCH) + 1, parallelism
    )
    return (
        texts.select("text")
        .mapInArrow(
            lambda batches: _partition_shingles(
                batches, width, sample_fraction, num_buckets
            ),
            _PACKED_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda shingles: _count_exclusive(shingles, num_buckets), _PACKED_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_sum_counts, "tag bigint, exclusive bigint")
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words, offsets = arrays.map_words(_word_hashes, texts)
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
    rolling_hash = words
    for step in range(1, width):
        rolling_hash = np.where(
            remaining > step,
            rolling_hash * _POSITION_HASH_MULTIPLIER + np.roll(words, -step),
            rolling_hash,
        )
    hashes = arrays.mix64(rolling_hash).view(np.int64)
    return [
        arrays.sorted_distinct(
            hashes[start : max(stop - width + 1, min(start + 1, stop))]
        )
        for start, stop in pairwise(offsets.tolist())
    ]


def _word_hashes(words: pa.Array) -> pa.Array:
    singleton_lists = arrays.to_list_array(
        pc.ascii_lower(words), np.arange(len(words) + 1)
    )
    return arrays.hash_strings(singleton_lists)


def _tag(shingles: np.ndarray) -> int:
    return xxh3_64_intdigest(shingles) >> 1


def _partition_shingles(
    batches: Iterable[pa.RecordBatch],
    width: int,
    sample_fraction: float,
    num_buckets: int,
) -> Iterator[pa.RecordBatch]:
    max_hash = max(int(min(sample_fraction, 1) * 2**64) - 1, 0) - 2**63
    samples, tags, num_buffered = [], [], 0
    for chunk in arrays.iter_row_chunks(batches):
        for shingles in _shingle_sets(chunk["text"], width):
            samples.append(shingles[shingles <= max_hash])
            tags.append(_tag(shingles))
            num_buffered += len(samples[-1]) + 1
        if num_buffered >= _SHINGLES_PER_BATCH:
            yield _pack_shingles(samples, tags, num_buckets)
            samples, tags, num_buffered = [], [], 0
    if samples:
        yield _pack_shingles(samples, tags, num_buckets)


def _pack_shingles(
    samples: list[np.ndarray], sample_tags: list[int], num_buckets: int
) -> pa.RecordBatch:
    """Deduplicate and pack shingles. 32-bit collisions within a bucket only loosen the bound."""
    shingles, tags = _reduce_tags_by_key(
        np.concatenate(samples), np.repeat(sample_tags, list(map(len, samples)))
    )
    return _pack((shingles >> 32) % num_buckets, shingles, tags)


def _count_exclusive(bucket: pa.Table, num_buckets: int) -> pa.Table:
    _, reduced_tags = _reduce_tags_by_key(*_unpack(bucket))
    tags, counts = np.unique(
        reduced_tags[reduced_tags != _MULTIPLE_TAGS], return_counts=True
    )
    return pa.table(_pack(tags % num_buckets, counts, tags))


def _sum_counts(bucket: pa.Table) -> pa.Table:
    counts, tags = _unpack(bucket)
    grouped = pa.table({"tag": tags, "count": counts.astype(np.int64)}).group_by(
        "tag", False
    )
    return grouped.aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "exclusive"}
    )


def _pack(
    bucket_ids: np.ndarray, values: np.ndarray, tags: np.ndarray
) -> pa.RecordBatch:
    # A stable sort keeps each set's entries together, which lets the shuffle compress their tags.
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_starts = np.flatnonzero(arrays.run_start_mask(bucket_ids[order]))
    offsets = np.append(bucket_starts, len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bucket_starts]],
            "numbers": arrays.to_binary_array(values[order].astype(np.uint32), offsets),
            "tags": arrays.to_binary_array(tags[order], offsets),
        }
    )


def _unpack(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, tags = (b"".join(bucket[name].to_pylist()) for name in ("numbers", "tags"))
    return np.frombuffer(values, np.uint32), np.frombuffer(tags, np.int64)


def _reduce_tags_by_key(
    keys: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct keys in input order, each with its tag or `_MULTIPLE_TAGS` on conflict."""
    order = np.argsort(keys)
    is_key_start = arrays.run_start_mask(keys[order])
    first_idx = order[is_key_start]
    conflicts = (
        np.cumsum(is_key_start)[arrays.run_start_mask(tags[order]) & ~is_key_start] - 1
    )
    reduced_tags = tags.copy()
    reduced_tags[first_idx[conflicts]] = _MULTIPLE_TAGS
    keep_mask = np.zeros(len(keys), bool)
    keep_mask[first_idx] = True
    return keys[keep_mask], reduced_tags[keep_mask]
