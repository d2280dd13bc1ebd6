"""Suffix sorting with hash-based comparisons.

Two suffixes are compared by binary searching their prefix hashes for the longest common prefix
(LCP), then comparing the next byte. A hash collision can only overestimate the LCP. To keep the
result exact, the final order is verified against the actual bytes, and the sort is retried with
another hash base if verification fails.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from tickertone.llm.text_blocks import concat_ranges, run_starts


class HashedSuffixes:
    """Suffixes truncated to fixed-length byte rows, with a polynomial hash of every prefix."""

    def __init__(self, suffixes: np.ndarray, base: int):
        self.suffixes = suffixes
        self.depth = suffixes.shape[1]
        terms = suffixes * np.cumprod(np.full(self.depth, base, np.uint64))
        self._prefix_hashes = np.cumsum(terms, axis=1, out=terms).ravel()

    def _agree(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        hashes, last = self._prefix_hashes, length - 1
        return hashes[left * self.depth + last] == hashes[right * self.depth + last]

    def common_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, based on their prefix hashes."""
        lcp = np.full(len(left), self.depth)
        unequal = np.flatnonzero(~self._agree(left, right, self.depth))
        left = left[unequal]
        right = right[unequal]
        match_len = np.zeros(len(unequal), np.int64)
        for power in reversed(range(self.depth.bit_length())):
            probe_len = np.minimum(match_len + 2**power, self.depth)
            match_len = np.where(
                self._agree(left, right, probe_len), probe_len, match_len
            )
        lcp[unequal] = match_len
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts before the right, breaking ties by row index."""
        pos = np.minimum(self.common_extensions(left, right), self.depth - 1)
        left_byte = self.suffixes[left, pos]
        right_byte = self.suffixes[right, pos]
        return np.where(left_byte == right_byte, left < right, left_byte < right_byte)


def suffix_array(
    suffixes: np.ndarray, groups: np.ndarray, bases: Iterable[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of `suffixes` within each run of equal `groups`.

    Returns the sorted row indices and the LCP array: the number of leading bytes each row shares
    with the previous one, or -1 at the start of a group. `bases` are the hash bases to try in order.
    """
    is_group_start = run_starts(groups)
    non_starts = np.flatnonzero(~is_group_start)
    for base in bases or _random_bases():
        hashed = HashedSuffixes(suffixes, base)
        order = _merge_sort_groups(hashed, is_group_start)
        left = order[non_starts - 1]
        right = order[non_starts]
        lcp = np.full(len(order), -1)
        lcp[non_starts] = hashed.common_extensions(left, right)
        is_permutation = np.bincount(order, minlength=len(order)).all()
        if is_permutation and _verify_suffix_order(
            suffixes[left], suffixes[right], lcp[non_starts]
        ):
            return order, lcp
    raise ArithmeticError("Every hash base that was given collides on these suffixes")


def _random_bases() -> Iterator[int]:
    rng = np.random.default_rng(0)
    while True:
        yield int(rng.integers(2**62)) * 2 + 1


def _merge_sort_groups(
    hashed: HashedSuffixes, is_group_start: np.ndarray
) -> np.ndarray:
    """Sort all groups at once with a vectorized bottom-up merge sort.

    Two runs are merged by binary searching for each suffix's rank in the other run, so each level
    takes a logarithmic number of array operations. Pairs of runs already in order are skipped.
    """
    group_starts = np.flatnonzero(is_group_start)
    sizes = np.diff(group_starts, append=len(is_group_start))
    group_start = np.repeat(group_starts, sizes)
    size = np.repeat(sizes, sizes)
    order = np.arange(len(is_group_start))
    offset, width = order - group_start, 1
    while width < sizes.max(initial=0):
        other_run = (offset - offset % width) ^ width
        splits = np.flatnonzero(offset % (2 * width) == width)
        splits = splits[hashed.precedes(order[splits], order[splits - 1])]
        to_merge = concat_ranges(
            splits - width, width + np.minimum(width, (size - offset)[splits])
        )
        run_start = (group_start + other_run)[to_merge]
        low = run_start.copy()
        high = np.minimum(run_start + width, (group_start + size)[to_merge])
        suffix = order[to_merge]
        active = np.arange(len(to_merge))
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_after = hashed.precedes(order[middle], suffix[active])
            low[active[is_after]] = middle[is_after] + 1
            high[active[~is_after]] = middle[~is_after]
            active = active[low[active] < high[active]]
        order[to_merge - (offset[to_merge] & width) + low - run_start] = suffix
        width *= 2
    return order


def _verify_suffix_order(left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
    """Return whether adjacent suffixes are in order and their hash-based LCP lengths are exact."""
    mismatches = left != right
    rows = np.arange(len(mismatches))
    pos = mismatches.argmax(axis=1)
    actual_lcp = np.where(mismatches[rows, pos], pos, mismatches.shape[1])
    return bool((actual_lcp == lcp).all() & (left[rows, pos] <= right[rows, pos]).all())
