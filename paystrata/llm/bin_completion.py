"""Bin packing with the bin completion algorithm.

The method is from Korf, "A New Algorithm for Optimal Bin Packing" (2002). Each level of a
depth-first search completes the bin containing the largest remaining item.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice

Bin = Sequence[int]


def complete_bins(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Return the packing with the fewest bins found within `max_steps` search steps.

    Each length must be between 1 and `capacity`. Best-fit decreasing provides the initial
    incumbent, so the result is never worse than that. If the search finishes before the step
    limit, the result is optimal.
    """
    best_bins = best_fit(lengths, capacity)
    remaining = _RemainingItems(lengths, capacity)
    lower_bound = -(-(remaining.total + remaining.unavoidable_waste()) // capacity)
    current_bins: list[Bin] = []
    stack = [
        remaining.bins_of_largest(
            slack=(len(best_bins) - 1) * capacity - remaining.total
        )
    ]
    for _ in range(max_steps):
        if not stack or len(best_bins) == lower_bound:
            break
        del current_bins[len(stack) - 1 :]
        if (bin_items := next(stack[-1], None)) is None:
            stack.pop()
            continue
        free_space = capacity - sum(bin_items)
        # Maximum space that later bins can waste while still improving on the incumbent.
        slack = (len(best_bins) - len(current_bins) - 2) * capacity - remaining.total
        if slack < 0 or remaining.dominates(bin_items[1:], free_space):
            continue
        current_bins.append(bin_items)
        if not remaining.total:
            best_bins = list(current_bins)
        elif not free_space or remaining.unavoidable_waste() <= slack:
            stack.append(remaining.bins_of_largest(slack))
    return best_bins


def best_fit(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Pack by best-fit decreasing: put each item, largest first, in the fullest bin it fits."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_bits = 0
    for length in sorted(lengths, reverse=True):
        # Bit n of `residual_bits` is set while some bin has residual capacity n.
        if feasible_bits := residual_bits >> length:
            residual = length + (feasible_bits & -feasible_bits).bit_length() - 1
            bin_items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bits ^= 1 << residual
        else:
            residual, bin_items = capacity, []
            bins.append(bin_items)
        bin_items.append(length)
        bins_by_residual[residual - length].append(bin_items)
        residual_bits |= 1 << (residual - length)
    return bins


class _RemainingItems:
    """Multiset of unpacked item lengths. Sets of sizes and sums are stored as integer bitsets."""

    def __init__(self, lengths: Iterable[int], capacity: int):
        self._capacity = capacity
        self._counts = [0] * (capacity + 1)
        self._sizes: list[int] = []
        self._present = 0
        self.total = 0
        self._put_back(lengths)

    def bins_of_largest(self, slack: int) -> Iterator[Bin]:
        """Yield bins that contain the largest item and waste at most `slack`, fullest first.

        A yielded bin's items are removed from the multiset until the generator resumes.
        """
        largest = self._sizes[-1]
        residual = self._capacity - largest
        self._take([largest])
        # Most search levels need only one completion, so avoid retaining their subset-sum tables.
        first = list(islice(self._fillings(residual, slack), 1))
        for completion in chain(
            first, islice(self._fillings(residual, slack), 1, None)
        ):
            self._take(completion)
            yield (largest, *completion)
            self._put_back(completion)
        self._put_back([largest])

    def dominates(self, completion: Bin, free_space: int) -> bool:
        """Check whether an unpacked item can replace a subset of `completion` and pack no worse."""
        single_sums = multi_sums = 0
        for length in completion:
            multi_sums |= (multi_sums | single_sums) << length
            single_sums |= 1 << length
        larger_sizes = (1 | single_sums | multi_sums) << 1 if free_space else 0
        covered = 1
        while covered < free_space:
            shift = min(covered, free_space - covered)
            larger_sizes |= larger_sizes << shift
            covered += shift
        return bool((multi_sums | larger_sizes) & self._present)

    def unavoidable_waste(self) -> int:
        """Return a lower bound on wasted space in bins with an item over half the capacity.

        This space stays unused even if the smaller items could be split across bins.
        """
        waste = carryover = small_index = 0
        for size in reversed(
            self._sizes[bisect_right(self._sizes, self._capacity // 2) :]
        ):
            residual = self._capacity - size
            while (small_size := self._sizes[small_index]) <= residual:
                carryover += small_size * self._counts[small_size]
                small_index += 1
            carryover -= residual * self._counts[size]
            if carryover < 0:
                waste, carryover = waste - carryover, 0
        return waste

    def _fillings(self, residual: int, slack: int) -> Iterator[Bin]:
        if self._counts[residual]:
            # An exact fit dominates every other completion.
            yield (residual,)
            return
        subsets = _SubsetSums(
            self._sizes[: bisect_right(self._sizes, residual)][::-1],
            self._counts,
            residual,
        )
        for target in range(residual, max(residual - slack, 0) - 1, -1):
            yield from subsets.adding_up_to(target)

    def _take(self, lengths: Iterable[int]) -> None:
        for length in lengths:
            self.total -= length
            self._counts[length] -= 1
            if not self._counts[length]:
                del self._sizes[bisect_left(self._sizes, length)]
                self._present ^= 1 << length

    def _put_back(self, lengths: Iterable[int]) -> None:
        for length in lengths:
            if not self._counts[length]:
                insort(self._sizes, length)
                self._present |= 1 << length
            self._counts[length] += 1
            self.total += length


class _SubsetSums:
    """Enumerate subsets of descending `sizes` with sums up to `max_sum`, pruning dead ends."""

    def __init__(self, sizes: list[int], counts: list[int], max_sum: int):
        self._sizes = sizes
        self._counts = counts
        self._room = max_sum
        # Entry n is the bitset of sums reachable with the n largest sizes. The list grows lazily.
        self._sums = [1]

    def adding_up_to(self, target: int, num_sizes: int | None = None) -> Iterator[Bin]:
        """Yield subsets that sum to `target`, in descending order of their smallest item.

        This order saves the small items for the last bins.
        """
        if not target:
            yield ()
            return
        sums = self._sums
        while not sums[-1] >> target & 1 and len(sums) <= len(self._sizes):
            self._grow()
        min_num_sizes = bisect_left(
            sums, 1, key=lambda reachable: reachable >> target & 1
        )
        for index in range(
            min_num_sizes - 1, len(self._sizes) if num_sizes is None else num_sizes
        ):
            if index == len(sums):
                self._grow()
            size = self._sizes[index]
            for count in range(1, min(self._counts[size], target // size) + 1):
                if sums[index] >> (remainder := target - count * size) & 1:
                    for larger_items in self.adding_up_to(remainder, index):
                        yield (*larger_items, *[size] * count)

    def _grow(self) -> None:
        size = self._sizes[len(self._sums) - 1]
        reachable = self._sums[-1]
        for _ in range(min(self._counts[size], self._room // size)):
            reachable |= reachable << size
        self._sums.append(reachable & (2 << self._room) - 1)
