"""Fingerprint texts by locally consistent parsing.

A text's bytes are grouped into phrases, the phrases into longer phrases, and so on up to one root.
Each phrase is identified by a hash of its children. Boundaries come from deterministic coin tossing
(Cole and Vishkin, 1986), which depends on only a few neighbours. A passage therefore parses the
same way at any position, except for a few phrases at either end of each level (Cormode and
Muthukrishnan, 2002).
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm import arrays
from paystrata.llm.corpus import select_texts

# A fingerprint is the root hash followed by one 16-bit MinHash value per bin, hex-encoded.
BINS = 128
_ROOT_HASH_SLOTS = 4

# First-level phrases are about three bytes long, so unrelated texts share most of them.
_MIN_SKETCH_LEVEL = 2
# Four rounds reduce any 64-bit hashes to six labels, so a phrase has at most 12 children.
_COIN_TOSS_ROUNDS = 4
# Arbitrary odd multipliers for hashing run lengths and child positions.
_RUN_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_HASH_MULTIPLIER = 0xD6E8FEB86659FD93
_UNSET = np.iinfo(np.uint64).max
_CHUNK_BYTES = 1 << 17


class _ParseLevel(NamedTuple):
    """One level of phrases for a batch of texts. Fully parsed texts keep their root on later levels."""

    number: int
    names: np.ndarray
    starts: np.ndarray  # byte offset of each phrase
    offsets: np.ndarray  # index of each text's first phrase


def compute_fingerprint(text: str | Column) -> Column:
    """Compute a fixed-length hex fingerprint of a text, treating null as an empty string.

    The first 16 digits are the root hash, which distinguishes different texts. The rest is a
    one-permutation MinHash of the phrase hashes, which `estimate_similarity` compares.
    """

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return arrays.map_chunks(_fingerprint_batch, texts, _CHUNK_BYTES)

    return fingerprint(text)


def estimate_similarity(left: str | Column, right: str | Column) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Returns 1 for identical texts, including empty ones, and null if either fingerprint is null.
    """
    return F.arrow_udf(_estimate_similarity_batch, "double")(left, right)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint`, preserving null ids and duplicate rows."""
    return select_texts(docs).select(
        "doc_id", compute_fingerprint("text").alias("fingerprint")
    )


def compute_phrase_signatures(docs: DataFrame, min_level: int = 4) -> DataFrame:
    """Return `doc_id`, `level`, `start`, `length` and `signature` per phrase from `min_level` up.

    Offsets and lengths are in UTF-8 bytes, and phrase length roughly triples with each level. Equal
    signatures indicate identical passages, so grouping by signature finds shared text. Texts that
    are null, empty or too short to reach the level produce no rows.
    """
    return select_texts(docs).mapInArrow(
        lambda batches: _iter_signature_batches(batches, min_level),
        "doc_id bigint, level int, start bigint, length bigint, signature bigint",
    )


def _parse_levels(data: np.ndarray, text_offsets: np.ndarray) -> Iterator[_ParseLevel]:
    text_starts = text_offsets[:-1][np.diff(text_offsets) > 0]
    powers = np.cumprod(np.full(len(data), _POSITION_HASH_MULTIPLIER, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(data), pow(_POSITION_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
    )
    hashes = data + np.uint64(1)
    starts = np.arange(len(data))
    for level in count(1):
        hashes, starts = _merge_runs(hashes, starts, text_starts)
        boundaries = np.flatnonzero(
            _phrase_start_mask(hashes, np.searchsorted(starts, text_starts))
        )
        prefix_sums = np.cumsum(hashes * powers[: len(hashes)])
        end_sums = np.concatenate([prefix_sums[boundaries[1:] - 1], prefix_sums[-1:]])
        parent_hashes = arrays.mix64(
            np.diff(end_sums, prepend=np.uint64(0)) * inverse_powers[boundaries]
        )
        if level > 1:
            # Only roots have a single child. Preserve their hashes while longer texts finish parsing.
            roots = np.flatnonzero(np.diff(boundaries, append=len(hashes)) == 1)
            parent_hashes[roots] = hashes[boundaries[roots]]
        hashes, starts = parent_hashes, starts[boundaries]
        yield _ParseLevel(level, hashes, starts, np.searchsorted(starts, text_offsets))
        if len(hashes) == len(text_starts):
            return


def _merge_runs(
    hashes: np.ndarray, starts: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of equal hashes into one new hash; coin tossing needs unequal neighbours."""
    is_run_start = arrays.run_start_mask(hashes)
    is_run_start[np.searchsorted(starts, text_starts)] = True
    merged = hashes[is_run_start]
    repeats = np.flatnonzero(~is_run_start)
    np.add.at(
        merged,
        repeats - np.arange(1, len(repeats) + 1),
        np.uint64(_RUN_HASH_MULTIPLIER),
    )
    return merged, starts[is_run_start]


def _phrase_start_mask(hashes: np.ndarray, first_indices: np.ndarray) -> np.ndarray:
    """Flag phrase starts: the first hash of each text and local maxima of the coin-toss labels."""
    labels = hashes
    for _ in range(_COIN_TOSS_ROUNDS):
        # Encode the position and value of the lowest bit that differs from the left neighbour.
        diff_bits = labels.copy()
        diff_bits[1:] ^= labels[:-1]
        diff_bits[first_indices] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    is_start = np.zeros(len(hashes) + 1, bool)
    is_start[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    # Ignore maxima next to text boundaries so that every phrase has at least two children.
    is_start[first_indices - 1] = is_start[first_indices + 1] = False
    is_start[first_indices] = True
    return is_start[:-1]


def _fingerprint_batch(texts: pa.Array) -> pa.Array:
    levels = list(_parse_levels(*arrays.to_utf8_bytes(texts)))
    min_hashes = np.full(len(texts) * BINS, _UNSET)
    for level in levels[_MIN_SKETCH_LEVEL - 1 :] or levels[-1:]:
        bins = arrays.offsets_to_parent_indices(level.offsets) * BINS + (
            level.names % BINS
        ).astype(np.int64)
        np.minimum.at(min_hashes, bins, level.names)
    sketches = np.where(
        min_hashes == _UNSET, 0, min_hashes // BINS % 0xFFFF + 1
    ).astype(">u2")
    roots = np.zeros((len(texts), 1), ">u8")
    roots[arrays.offsets_to_parent_indices(levels[-1].offsets), 0] = levels[-1].names
    rows = np.hstack([roots.view(np.uint8), sketches.reshape(-1, BINS).view(np.uint8)])
    return pa.array([row.tobytes().hex() for row in rows], pa.string())


def _estimate_similarity_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    left_sketches = _decode_sketches(left)
    right_sketches = _decode_sketches(right)
    nonempty_bins = ((left_sketches | right_sketches) != 0).sum(axis=1)
    similarities = 1 - (left_sketches != right_sketches).sum(axis=1) / np.maximum(
        nonempty_bins, 1
    )
    return pc.if_else(pc.and_(left.is_valid(), right.is_valid()), similarities, None)


def _decode_sketches(fingerprints: pa.Array) -> np.ndarray:
    width = _ROOT_HASH_SLOTS + BINS
    digits, _ = arrays.to_utf8_bytes(fingerprints.fill_null("0000" * width))
    slots = np.frombuffer(bytes.fromhex(digits.tobytes().decode()), np.uint16)
    return slots.reshape(len(fingerprints), width)[:, _ROOT_HASH_SLOTS:]


def _iter_signature_batches(
    batches: Iterator[pa.RecordBatch], min_level: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_row_chunks(batches, _CHUNK_BYTES):
        data, text_offsets = arrays.to_utf8_bytes(chunk["text"])
        unfinished = np.ones(len(chunk), bool)
        for level, hashes, starts, offsets in _parse_levels(data, text_offsets):
            if level >= min_level:
                doc_indices = arrays.offsets_to_parent_indices(offsets)
                phrases = {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "level": np.full(len(hashes), level, np.int32),
                    "start": starts - text_offsets[doc_indices],
                    "length": np.diff(starts, append=len(data)),
                    "signature": hashes.view(np.int64),
                }
                yield pa.record_batch(phrases).filter(unfinished[doc_indices])
            unfinished = np.diff(offsets) > 1
