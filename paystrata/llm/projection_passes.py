"""Sort vectors by random hyperplane signature and compare each with a window of its successors.

Two optimisations keep the many passes (Charikar, 2002) cheap on a cluster. Vectors are shuffled as
int8 codes with a known quantization error. The passes of a sweep also share a signature prefix, so
they need only one shuffle on that prefix: a task re-sorts its slab (block of codes) for each pass.

The number of passes relies on one invariant: vectors with a long enough common prefix are always
compared. If they don't fit in one window it is widened, so dense data costs time but never recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm import arrays
from paystrata.llm.corpus import with_global_row_index
from paystrata.operators.joins import lookup_side
from paystrata.operators.reuse import materialize

_SIGN_BITS = 63
# Each sweep shuffles all codes, so only a few run at a time.
_SWEEPS_PER_BATCH = 10
# A sweep runs enough passes to reach this recall among the pairs that share its signature prefix.
_SWEEP_RECALL = 0.85
# Shorter codes still use as much task memory as a code of this length.
_MIN_CODE_LENGTH = 64
_INT8_MAX = 127
# A widened window is compared in chunks of this many codes.
_STRIDE = 1024


def quantize_embedding(embedding: Column) -> Column:
    """Quantize a finite vector to a struct of its int8 `code` and the angular `error`."""

    @F.arrow_udf("code binary, error float")
    def encode(embeddings: pa.Array) -> pa.Array:
        values, offsets = arrays.from_list_array(embeddings)
        unit_vectors = arrays.to_normalized_matrix(values, offsets)
        max_abs = np.abs(unit_vectors).max(axis=1, keepdims=True, initial=1e-9)
        valid_mask = np.arange(unit_vectors.shape[1]) < np.diff(offsets)[:, None]
        codes = np.rint(unit_vectors / max_abs * _INT8_MAX).astype(np.int8)[valid_mask]
        chord_lengths = np.linalg.norm(
            unit_vectors - arrays.to_normalized_matrix(codes, offsets), axis=1
        )
        fields = [
            arrays.to_binary_array(codes, offsets),
            (2 * np.arcsin(chord_lengths / 2)).astype(np.float32),
        ]
        return pa.StructArray.from_arrays(fields, ["code", "error"])

    return encode(embedding)


def estimate_required_passes(
    num_vectors: float, threshold: float, window: int, recall: float
) -> int:
    """Estimate the passes needed to find a pair at the threshold with probability `recall`.

    A pair is compared if it shares a signature prefix long enough to narrow `num_vectors` uniformly
    distributed vectors down to one window.
    """
    if num_vectors < 2:
        return 0
    return _required_trials(
        _collision_probability(threshold) ** math.log2(num_vectors / window), recall
    )


def find_candidate_pairs(
    codes: DataFrame, threshold: float, window: int, recall: float, max_slab_bytes: int
) -> DataFrame:
    """Find candidate (`node`, `other`) pairs among rows of `node`, `code` and `error`.

    Pairs that meet the threshold regardless of quantization error are marked `proven` and returned
    as spanning trees. The rest are too close to the threshold to decide from the codes alone. A
    task receives at most `max_slab_bytes` of codes at a time.
    """
    num_codes, max_code_length = codes.agg(
        F.count("*"), F.max(F.octet_length("code"))
    ).first()
    slab_size = max(
        max_slab_bytes // max(max_code_length or 0, _MIN_CODE_LENGTH), 2 * window
    )
    # Keep the average bucket to at most half a slab, so that few buckets overflow.
    prefix_bits = math.ceil(math.log2(max(2 * num_codes / slab_size, 1)))
    sweeps = range(
        _required_trials(
            _collision_probability(threshold) ** prefix_bits * _SWEEP_RECALL, recall
        )
    )
    scanner = _SlabScanner(threshold, window)

    def scan_slab(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from scanner.pairs(
            key[0].as_py(), pa.Table.from_batches(batches).sort_by("node")
        )

    pairs = codes.selectExpr("node", "node AS other", "true AS proven").limit(0)
    for start in sweeps[::_SWEEPS_PER_BATCH]:
        slabs = _assign_slabs(
            codes, sweeps[start : start + _SWEEPS_PER_BATCH], prefix_bits, slab_size
        )
        grouped = slabs.groupBy("sweep", "bucket", "parts", F.octet_length("code"))
        batch_pairs = grouped.applyInArrow(
            scan_slab, "node bigint, other bigint, proven boolean"
        )
        pairs = pairs.union(materialize(batch_pairs))
    return pairs


def _collision_probability(cosine: float) -> float:
    """Return the probability that two vectors lie on the same side of a random hyperplane."""
    return 1 - math.acos(cosine) / math.pi


def _required_trials(probability: float, recall: float) -> int:
    return (
        1
        if probability >= 1
        else math.ceil(math.log1p(-recall) / math.log1p(-probability))
    )


def _assign_slabs(
    codes: DataFrame, sweeps: range, prefix_bits: int, slab_size: int
) -> DataFrame:
    """Replicate each code per `sweep`, with its first `prefix_bits` signature bits as `bucket`.

    A bucket with more than `slab_size` codes is split into `parts` of half a slab. Its codes are
    replicated so that every pair of parts shares one slab.
    """

    @F.arrow_udf("array<bigint>")
    def sweep_keys(batch: pa.Array) -> pa.Array:
        values, offsets = arrays.to_utf8_bytes(batch)
        unit_vectors = arrays.to_normalized_matrix(values.view(np.int8), offsets)
        keys = np.stack(
            [_sort_keys(unit_vectors, sweep, 0) for sweep in sweeps], axis=1
        )
        return arrays.to_list_array(
            keys.ravel(), np.arange(len(batch) + 1) * len(sweeps)
        )

    bucket_cols = ["sweep", "bucket"]
    keyed = codes.select(
        "*", F.posexplode(sweep_keys("code")).alias("sweep", "key")
    ).withColumns(
        {
            "sweep": F.col("sweep") + sweeps.start,
            "bucket": F.shiftright("key", _SIGN_BITS - prefix_bits),
        }
    )
    oversized = lookup_side(
        keyed.groupBy(bucket_cols).count().filter(F.col("count") > slab_size)
    )
    slabs = keyed.join(oversized, bucket_cols, "anti").withColumn(
        "parts", F.array(F.lit(0))
    )
    if not oversized.isEmpty():
        indexed = with_global_row_index(
            keyed.join(oversized, bucket_cols, "semi"), ["sweep", "key", "node"]
        )
        split_codes = indexed.withColumn("part", F.expr(f"place div {slab_size // 2}"))
        part_ranges = split_codes.groupBy(bucket_cols).agg(
            F.sequence(F.min("part"), F.max("part")).alias("span")
        )
        other_part = F.explode(F.array_remove("span", F.col("part")))
        paired = split_codes.join(lookup_side(part_ranges), bucket_cols).withColumn(
            "mate", other_part
        )
        parts = F.sort_array(F.array("part", "mate"))
        slabs = slabs.unionByName(
            paired.withColumn("parts", parts).select(slabs.columns)
        )
    return slabs.drop("key")


def _sort_keys(unit_vectors: np.ndarray, *seed: int) -> np.ndarray:
    """Return each row's random hyperplane signature, packed into an integer."""
    planes = np.random.default_rng(seed).standard_normal(
        (unit_vectors.shape[1], 64), np.float32
    )
    return (
        np.packbits(unit_vectors @ planes > 0).view(">u8") >> (64 - _SIGN_BITS)
    ).astype(np.int64)


@dataclass(frozen=True)
class _SlabScanner:
    """Runs a task's sort-and-compare passes over a slab of equal-length codes."""

    threshold: float
    window: int

    def pairs(self, sweep: int, slab: pa.Table) -> Iterator[pa.RecordBatch]:
        nodes = slab["node"].to_numpy()
        roots = np.arange(len(slab), dtype=np.int32)
        values, _ = arrays.to_utf8_bytes(slab["code"].combine_chunks())
        unit_vectors = values.view(np.int8).reshape(len(slab), -1).astype(np.float32)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        min_cosine, proven_cosine = self._bounds(
            float(slab["error"].to_numpy().max()), unit_vectors.shape[1]
        )

        def build_batch(
            left_idx: np.ndarray, right_idx: np.ndarray, proven: bool
        ) -> pa.RecordBatch:
            columns = [
                nodes[left_idx],
                nodes[right_idx],
                np.full(len(left_idx), proven),
            ]
            return pa.record_batch(columns, ["node", "other", "proven"])

        num_passes = estimate_required_passes(
            len(slab), self.threshold, self.window, _SWEEP_RECALL
        )
        for pass_number in range(1, num_passes + 1):
            keys = _sort_keys(unit_vectors, sweep, pass_number)
            for left, right, cosines in self._neighbours(
                unit_vectors, keys, roots, min_cosine
            ):
                arrays.union_components(
                    roots,
                    left[cosines >= proven_cosine],
                    right[cosines >= proven_cosine],
                )
                if (unproven := roots[left] != roots[right]).any():
                    yield build_batch(
                        *np.sort([left[unproven], right[unproven]], axis=0), False
                    )
        non_roots = np.flatnonzero(roots != np.arange(len(slab)))
        yield build_batch(non_roots, roots[non_roots], True)

    def _bounds(self, max_error: float, dim: int) -> tuple[float, float]:
        """Return the minimum cosines between two codes for a possible and a guaranteed match."""
        angle = math.acos(self.threshold)
        rounding_error = (dim + 4) * 2.0**-22
        proven_cosine = math.cos(max(angle - 2 * max_error, 0)) + rounding_error
        return (
            math.cos(min(angle + 2 * max_error, math.pi)) - rounding_error,
            proven_cosine,
        )

    def _neighbours(
        self,
        unit_vectors: np.ndarray,
        keys: np.ndarray,
        roots: np.ndarray,
        min_cosine: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield indices and cosines of each window's similar pairs not yet connected in `roots`."""
        for left, right in self._windows(keys, roots):
            cosines = unit_vectors[left] @ unit_vectors[right].T
            is_candidate = cosines >= min_cosine
            if is_candidate.any():
                is_candidate &= roots[left, None] != roots[right]
                rows, cols = np.divmod(np.flatnonzero(is_candidate), len(right))
                yield left[rows], right[cols], cosines[rows, cols]

    def _windows(
        self, keys: np.ndarray, roots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index blocks pairing each row with its successors, widened for shared prefixes."""
        order = np.argsort(keys, kind="stable")
        prefix_bits = math.floor(math.log2(max(len(keys) / self.window, 1)))
        prefixes = keys[order] >> (_SIGN_BITS - prefix_bits)
        for start in range(0, len(order), self.window):
            left = order[start : start + self.window]
            stop = start + 2 * self.window
            yield left, order[start:stop]
            prefix_end = np.searchsorted(
                prefixes, prefixes[start + len(left) - 1], "right"
            )
            if prefix_end > stop:
                yield from _iter_unconnected_pairs(left, order[stop:prefix_end], roots)


def _iter_unconnected_pairs(
    left_idx: np.ndarray, right_idx: np.ndarray, roots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all left-right pairs in chunks, skipping those within the majority component."""
    # If a majority of the rows share a root, it is the median.
    majority_root = np.sort(roots[left_idx])[len(left_idx) // 2]
    in_majority = roots[left_idx] == majority_root
    for left, right in (
        (left_idx[in_majority], right_idx[roots[right_idx] != majority_root]),
        (left_idx[~in_majority], right_idx),
    ):
        if len(left):
            for start in range(0, len(right), _STRIDE):
                yield left, right[start : start + _STRIDE]
