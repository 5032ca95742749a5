"""Bin packing by bin completion (Korf, 2002 and 2003), for the items within a single task.

Best-fit decreasing provides the initial incumbent. A branch-and-bound search then fills one bin at
a time, starting from the largest remaining item. It tries only undominated completions, fullest
first, and backtracks once the accumulated waste rules out using fewer bins than the incumbent.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bins = list[list[int]]


def pack_best_fit_decreasing(lengths: Iterable[int], capacity: int) -> Bins:
    """Put each item, longest first, into the fullest bin that has room for it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for length in sorted(lengths, reverse=True):
        if feasible_mask := residual_mask >> length:
            residual = length + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_residual[residual - length].append(target_bin)
        residual_mask |= 1 << residual - length
    return bins


def compute_bin_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    Residual capacity next to a large item counts as waste unless smaller items can fill it.
    """
    counts = Counter(lengths)
    waste = surplus = 0
    for residual in range(1, (capacity + 1) // 2):
        surplus += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-surplus, 0)
        surplus = max(surplus, 0)
    return -(-(sum(lengths) + waste) // capacity)


def pack_by_bin_completion(
    lengths: Sequence[int], capacity: int, max_steps: int
) -> Bins:
    """Return the best packing found within `max_steps`; it is optimal if the search ends sooner."""
    return _BinCompletionSearch(lengths, capacity, max_steps).run()


class _BinCompletionSearch:
    """Depth-first search over unpacked item lengths. Sets of lengths or sums are bitsets."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps = max_steps
        self.total = sum(lengths)
        self.stock = Counter(lengths)
        self.in_stock = sum(1 << length for length in self.stock)
        self.best = pack_best_fit_decreasing(lengths, capacity)
        self.floor = compute_bin_lower_bound(lengths, capacity)

    def run(self) -> Bins:
        bins: Bins = []
        stack = [self._fillings(wasted=0)]
        while stack and len(self.best) > self.floor and self.steps > 0:
            del bins[len(stack) - 1 :]
            completion, wasted = next(stack[-1], (None, 0))
            if completion is None:
                stack.pop()
                continue
            bins.append(completion)
            if self.in_stock:
                stack.append(self._fillings(wasted))
            else:
                self.best = list(bins)
        return min(
            self.best,
            bins + pack_best_fit_decreasing(self.stock.elements(), self.capacity),
            key=len,
        )

    def _fillings(self, wasted: int) -> Iterator[tuple[list[int], int]]:
        """Yield each undominated completion of the next bin, with the cumulative waste.

        A completion's items are removed from `self.stock` until the generator resumes.
        """
        largest = self.in_stock.bit_length() - 1
        self._take(largest, 1)
        residual = self.capacity - largest
        # A single item that fits exactly dominates every other completion.
        lengths = (
            [residual]
            if self.stock[residual]
            else list(filter(self.stock.get, range(1, residual + 1)))
        )
        subset_sums = self._sums(lengths, residual)
        for bin_waste in range(1 if self.stock[residual] else residual + 1):
            if not self._may_improve(wasted + bin_waste):
                break
            for subset in self._subsets(
                lengths,
                subset_sums,
                len(lengths),
                residual - bin_waste,
                wasted + bin_waste,
            ):
                if not self._dominated(subset, bin_waste):
                    yield [largest, *subset], wasted + bin_waste
        self._take(largest, -1)

    def _sums(self, lengths: list[int], max_sum: int) -> list[int]:
        """Return bitsets of the subset sums of unpacked items, up to `max_sum`.

        Entry `n` uses only items of the first `n` lengths.
        """
        subset_sums, range_mask = [1], (2 << max_sum) - 1
        for length in lengths:
            reachable = subset_sums[-1]
            for _ in range(self.stock[length]):
                expanded = (reachable | reachable << length) & range_mask
                if expanded == reachable:
                    break
                reachable = expanded
            subset_sums.append(reachable)
        self.steps -= 1 + len(lengths) // 8
        return subset_sums

    def _subsets(
        self,
        lengths: list[int],
        subset_sums: list[int],
        prefix_size: int,
        target: int,
        wasted: int,
    ) -> Iterator[list[int]]:
        """Yield item subsets from `lengths[:prefix_size]` that sum to `target`, longest items first."""
        if not target and self._may_improve(wasted):
            yield []
        while (
            target
            and subset_sums[prefix_size] >> target & 1
            and self._may_improve(wasted)
        ):
            prefix_size = bisect_right(lengths, target, hi=prefix_size) - 1
            length = lengths[prefix_size]
            for count in range(min(self.stock[length], target // length), 0, -1):
                self.steps -= 1
                if not subset_sums[prefix_size] >> (target - count * length) & 1:
                    continue
                self._take(length, count)
                for rest in self._subsets(
                    lengths, subset_sums, prefix_size, target - count * length, wasted
                ):
                    yield [length] * count + rest
                self._take(length, -count)

    def _may_improve(self, wasted: int) -> bool:
        return (
            self.steps > 0
            and self.total + wasted <= (len(self.best) - 1) * self.capacity
        )

    def _dominated(self, items: list[int], bin_waste: int) -> bool:
        """Return whether one unpacked item can replace a subset of `items` without adding waste."""
        subset_sums, multi_item_sums = 1, 0
        for length in items:
            multi_item_sums |= (subset_sums ^ 1) << length
            subset_sums |= subset_sums << length
        improving_swaps = (
            subset_sums << gain & self.in_stock for gain in range(1, bin_waste + 1)
        )
        return bool(multi_item_sums & self.in_stock) or any(improving_swaps)

    def _take(self, length: int, count: int) -> None:
        self.stock[length] -= count
        self.in_stock = (
            self.in_stock & ~(1 << length) | bool(self.stock[length]) << length
        )
