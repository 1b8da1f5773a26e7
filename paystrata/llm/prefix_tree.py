"""A prefix tree of sorted token sets for batched Jaccard similarity search.

Sets with a common prefix share a path, so a query's overlap with that prefix is computed once for
all of them. A query is pruned from a subtree as soon as the remaining tokens can't raise its
overlap to the threshold, and a subtree with no active queries is skipped.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from paystrata.llm import arrays


class TokenSet(NamedTuple):
    """A set of sorted `tokens` that occurs `copies` times. Its `size` may exceed `len(tokens)`."""

    node: int
    size: int
    copies: int
    tokens: np.ndarray


class _Branch(NamedTuple):
    """An edge and its subtree, which covers member indices `first` to `last` inclusive."""

    first: int
    last: int
    words: (
        np.ndarray
    )  # indices of the 64-bit bitset words that contain the edge's tokens
    masks: np.ndarray  # bitmask of the edge's tokens in each of these words
    passed: int  # number of vocabulary tokens up to the end of the edge
    longest_rest: int
    smallest_size: int
    children: list[int]


class PrefixTree:
    """A path-compressed prefix tree that indexes `members` for a Jaccard similarity `threshold`."""

    def __init__(self, members: Sequence[TokenSet], threshold: Fraction):
        self.members = sorted(
            members, key=lambda member: member.tokens.astype(">u8").tobytes()
        )
        self._threshold = threshold
        token_arrays = [member.tokens for member in self.members]
        self._vocabulary = arrays.sorted_distinct(np.concatenate(token_arrays))
        self.width = len(self._vocabulary) // 64 + 1
        self._branches = self._grow(
            [np.searchsorted(self._vocabulary, tokens) for tokens in token_arrays]
        )

    def search(
        self, queries: Sequence[TokenSet], start_after: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each matching member with the indices of the queries it matches.

        A query only considers member indices greater than its entry in `start_after`, so that a
        self-join finds each pair once.
        """
        bitsets, suffix_counts = self._as_bits(queries)
        sizes = np.array([query.size for query in queries])
        numerator, denominator = self._threshold.as_integer_ratio()
        stack = [(0, np.arange(len(queries)), np.zeros(len(queries), np.int64))]
        while stack:
            branch_idx, active, overlap = stack.pop()
            branch = self._branches[branch_idx]
            if len(branch.words):
                intersection = (
                    bitsets[branch.words[:, None], active] & branch.masks[:, None]
                )
                overlap = overlap + np.bitwise_count(intersection).sum(
                    axis=0, dtype=np.int64
                )
            max_overlap = overlap
            if branch.longest_rest:
                word, bit = divmod(branch.passed, 64)
                remaining = suffix_counts[word, active] + np.bitwise_count(
                    bitsets[word, active] >> bit
                )
                max_overlap = overlap + np.minimum(remaining, branch.longest_rest)
            can_match = max_overlap * (numerator + denominator) >= numerator * (
                sizes[active] + branch.smallest_size
            )
            can_match &= start_after[active] < branch.last
            if not can_match.any():
                continue
            active, overlap = active[can_match], overlap[can_match]
            stack += [(child, active, overlap) for child in branch.children]
            if not branch.children:
                yield branch.first, active

    def _grow(self, paths: list[np.ndarray]) -> list[_Branch]:
        lengths = np.array([len(path) for path in paths])
        sizes = np.array([member.size for member in self.members])
        prefix_lengths = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(paths)], np.int64
        )
        branches: list[_Branch] = []
        stack = [(0, len(paths) - 1, 0, [])]
        while stack:
            first, last, depth, siblings = stack.pop()
            end = int(prefix_lengths[first:last].min(initial=lengths[first]))
            words, masks = _to_sparse_bitset(paths[first][depth:end])
            vocab_offset = int(paths[first][end - 1]) + 1 if end else 0
            subtree = slice(first, last + 1)
            max_remaining = int(lengths[subtree].max()) - end
            min_size = int(sizes[subtree].min())
            siblings.append(len(branches))
            branches.append(
                _Branch(
                    first, last, words, masks, vocab_offset, max_remaining, min_size, []
                )
            )
            if first < last:
                splits = (
                    first + 1 + np.flatnonzero(prefix_lengths[first:last] == end)
                ).tolist()
                for start, stop in pairwise([first, *splits, last + 1]):
                    stack.append((start, stop - 1, end, branches[-1].children))
        return branches

    def _as_bits(self, queries: Sequence[TokenSet]) -> tuple[np.ndarray, np.ndarray]:
        """Return token bitsets and the token counts in later words, both shaped (word, query)."""
        bitsets = np.zeros((self.width, len(queries)), np.uint64)
        for query_idx, query in enumerate(queries):
            words, masks = _to_sparse_bitset(
                arrays.find_sorted(self._vocabulary, query.tokens)[1]
            )
            bitsets[words, query_idx] = masks
        cumulative_counts = np.cumsum(np.bitwise_count(bitsets), axis=0, dtype=np.int32)
        return bitsets, cumulative_counts[-1] - cumulative_counts


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return mismatches[0] if len(mismatches) else min_length


def _to_sparse_bitset(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode sorted integers as the indices of non-empty 64-bit words and a bitmask for each."""
    word_starts = np.flatnonzero(arrays.run_start_mask(values >> 6))
    bit_masks = np.uint64(1) << (values & 63).astype(np.uint64)
    return values[word_starts] >> 6, np.bitwise_or.reduceat(bit_masks, word_starts)
