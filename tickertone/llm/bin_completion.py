"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

Best-fit decreasing provides the initial incumbent. The search then fills one bin at a time, starting
with the largest remaining item and trying only undominated completions. Improving on the incumbent
limits the total wasted capacity, and a branch is pruned once it exceeds that budget.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import combinations

Bins = list[list[int]]

SEARCH_STEPS_PER_ITEM = 50


def pack_bins(
    sizes: Sequence[int],
    capacity: int,
    steps_per_item: int | None = SEARCH_STEPS_PER_ITEM,
) -> Bins:
    """Return the item indexes in each bin, largest item first. Sizes must be from 1 to `capacity`.

    The bin count is optimal if the search finishes within its step budget, and is never worse than
    best-fit decreasing. With `steps_per_item=None` the search runs to completion, which may take
    exponential time. Items of equal size are placed in input order.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    search = _BinCompletionSearch(
        capacity, math.inf if steps_per_item is None else steps_per_item * len(sizes)
    )
    min_bins = lower_bound(sizes, capacity)
    while len(incumbent) > min_bins and (
        improved := search.packing(sizes, len(incumbent) - 1)
    ):
        incumbent = improved

    indexes_by_size: dict[int, list[int]] = {}
    for index in reversed(range(len(sizes))):
        indexes_by_size.setdefault(sizes[index], []).append(index)
    return [
        [indexes_by_size[size].pop() for size in bin_items] for bin_items in incumbent
    ]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Place each item, largest first, in the tightest bin that fits. Return the sizes per bin."""
    bins: Bins = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(residuals, (size, 0))
        if position == len(residuals):
            bins.append([])
            residuals.append((capacity, len(bins) - 1))
        residual, bin_index = residuals.pop(position)
        bins[bin_index].append(size)
        insort(residuals, (residual - size, bin_index))
    return bins


def lower_bound(sizes: Iterable[int] | Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the bin count, from total item size plus unavoidable waste.

    Unavoidable waste is the residual capacity next to large items that no other items can fill.
    `sizes` is either an iterable of sizes or a mapping from size to count.
    """
    counts = Counter(sizes)
    unfilled = waste = 0
    for residual in sorted({min(size, capacity - size) for size in counts}):
        unfilled += residual * (
            counts[capacity - residual] * (2 * residual < capacity) - counts[residual]
        )
        waste = max(waste, unfilled)
    return -(-(sum(size * n for size, n in counts.items()) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first search with a step budget. `_left` holds the unplaced sizes, sorted ascending."""

    def __init__(self, capacity: int, max_steps: float):
        self._capacity = capacity
        self._n_steps = max_steps
        self._left: list[int] = []

    def packing(self, sizes: Sequence[int], max_bins: int) -> Bins | None:
        """Return a packing into at most `max_bins`, or None if infeasible or out of steps."""
        self._left = sorted(sizes)
        bins: Bins = []
        waste_budget = max_bins * self._capacity - sum(sizes)
        branches = [self._fillings(waste_budget)]
        while branches:
            if len(bins) == len(branches):
                waste_budget += self._capacity - sum(bins.pop())
            if (completion := next(branches[-1], None)) is None:
                branches.pop()
                continue
            bins.append(completion)
            waste_budget -= self._capacity - sum(completion)
            if not self._left:
                return bins
            branches.append(self._fillings(waste_budget))
        return None

    def _fillings(self, waste_budget: int) -> Iterator[list[int]]:
        """Yield undominated bins with the largest item, within `waste_budget`, tighter fits first.

        The items of a yielded bin stay removed from `_left` until the generator resumes.
        """
        largest, min_waste = self._left.pop(), 0
        while min_waste <= min(waste_budget, self._capacity - largest):
            max_waste = min(waste_budget, 2 * min_waste)
            for subset in self._subsets(self._capacity - largest, min_waste, max_waste):
                yield [largest, *subset]
            min_waste = max_waste + 1
        self._left.append(largest)

    def _subsets(
        self, residual: int, min_waste: int, max_waste: int
    ) -> Iterator[list[int]]:
        """Yield undominated subsets with waste in [min_waste, max_waste], larger sizes first."""
        remaining = self._left
        selected = []
        limit = residual
        is_new = True
        while self._n_steps > 0:
            self._n_steps -= 1
            if (
                is_new
                and min_waste <= residual <= max_waste
                and not self._dominated(selected, residual)
            ):
                yield selected
            position = bisect_right(remaining, min(limit, residual - min_waste)) - 1
            if is_new := position >= 0:
                selected.append(limit := remaining.pop(position))
                residual -= limit
            elif selected:
                insort(remaining, size := selected.pop())
                residual, limit = residual + size, size - 1
            else:
                return

    def _dominated(self, selected: list[int], waste: int) -> bool:
        """Check whether an unplaced item can be added, or replace one, two or all selected items."""

        def has_size_between(min_size: int, max_size: int) -> bool:
            return bisect_left(self._left, min_size) < bisect_right(
                self._left, max_size
            )

        sums = {sum(pair) for pair in combinations(set(selected), 2)}
        if len(selected) > 1:
            sums.add(sum(selected))
        return any(
            has_size_between(size + 1, size + waste) for size in {0, *selected}
        ) or any(has_size_between(total, total + waste) for total in sums)
