"""NumPy and Arrow helpers for vectorized text processing in tasks, with bounded memory."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 1 << 22

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 128


def release_memory() -> None:
    """Release freed memory to the OS. The Arrow and glibc allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `chunk_bytes` bytes of `text` each, never splitting a row."""
    # Workers are reused across tasks and may still hold memory that earlier tasks freed.
    release_memory()
    for batch in batches:
        for start, stop in _chunk_bounds(batch["text"], chunk_bytes):
            yield batch[start:stop]
    release_memory()


def map_chunks(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    chunk_bytes: int = CHUNK_BYTES,
) -> pa.Array:
    """Apply `func`, which returns one value per text, in chunks of about `chunk_bytes` bytes."""
    bounds = _chunk_bounds(texts, chunk_bytes)
    return pa.concat_arrays([func(texts[start:stop]) for start, stop in bounds])


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of the texts, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per offset-delimited segment of `values`."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per offset-delimited segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and zero-based offsets of an Arrow list array."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each flattened value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_normalized_matrix(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a zero-padded matrix with one L2-normalized row per offset-delimited segment."""
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    # Scale by the largest absolute value first to avoid overflow when squaring.
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def map_words(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Map each word to a list of numbers and return the flattened values and per-text offsets.

    Texts are split on ASCII whitespace. `func` receives each distinct word once. This may include
    the empty string, which it must map to an empty list.
    """
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten().dictionary_encode()
    values, word_offsets = from_list_array(func(words.dictionary).take(words.indices))
    return values, word_offsets[word_lists.offsets.to_numpy()]


def hash_strings(lists: pa.Array) -> pa.Array:
    """Convert lists of strings to lists of 64-bit hashes, dropping empty strings."""
    strings = lists.flatten().cast(pa.binary())
    non_empty_mask = pc.binary_length(strings).to_numpy() > 0
    non_empty = strings.to_numpy(zero_copy_only=False)[non_empty_mask]
    hashes = np.fromiter(map(xxh3_64_intdigest, non_empty), np.uint64, len(non_empty))
    return to_list_array(
        hashes, lengths_to_offsets(non_empty_mask)[lists.offsets.to_numpy()]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than `np.unique` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `values` in `sorted_keys` and return a match mask and the matching key indices."""
    indices = np.searchsorted(sorted_keys, values)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == values[found]
    return found, indices[found]


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components connected by the edges (`left`, `right`) using union-find.

    `roots` maps each node to the smallest index in its component and is updated in place.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    chunk_ids = lengths_to_offsets(row_sizes)[:-1] // chunk_bytes
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)])
