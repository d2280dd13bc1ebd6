"""Prefix-filter signatures built from token combinations. Any two similar sets share at least one.

Implements the partitioned k-wise scheme of Wang et al., "Local Similarity Search for Unstructured
Text" (SIGMOD 2016). Tokens are sorted in one global order, rarest first, and assigned to classes
by frequency. A rare token is a signature by itself. Tokens of class k form signatures only in
combinations of k, which are far more selective. To compensate, the prefix is extended until a set
sharing no signature would have to miss more of its tokens than the threshold allows.

Frequent classes are hash-partitioned into groups of a few tokens, and combinations stay within a
partition, so their number grows linearly with set size. The partition count depends on the size
band of the smaller set in a pair, so a set emits signatures for every band that could contain a
smaller match.
"""

from dataclasses import dataclass

import numpy as np

from tickertone.llm.text_blocks import concat_ranges, run_starts, mix64


@dataclass(frozen=True)
class PrefixScheme:
    """A signature scheme for a Jaccard similarity of at least `percent` / 100.

    A token's class is 1 plus the number of `class_floors` at or below its frequency.
    """

    percent: int = 80
    class_floors: tuple[int, ...] = (128, 8192)

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be from 1 to 100 percent")

    def min_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with a matching set, which is also that set's minimum size."""
        return -(-sizes * self.percent // 100)

    def classes(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the class of each frequency: the number of such tokens in one signature."""
        return (
            np.searchsorted(self.class_floors, frequencies, side="right") + 1
        ).astype(np.uint8)

    def signatures(
        self,
        sizes: np.ndarray,
        n_shared: np.ndarray,
        tokens: np.ndarray,
        classes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (set index, signature, max match size) arrays for a batch of sets.

        `tokens` concatenates the `n_shared` tokens of each set, rarest first; a set's remaining
        tokens occur in no other set. The max match size is the size of the largest matching set
        for which this can be the first shared signature.
        """
        min_band = _floor_log2(self.min_overlap(sizes))
        max_band = _floor_log2(sizes)
        set_ids = np.repeat(np.arange(len(sizes)), max_band - min_band + 1)
        bands = concat_ranges(min_band, max_band - min_band + 1)
        counts = n_shared[set_ids]
        set_band_ids = np.repeat(np.arange(len(set_ids)), counts)
        token_indices = concat_ranges((np.cumsum(n_shared) - n_shared)[set_ids], counts)

        # Sets can share k - 1 tokens in a class-k partition without sharing a signature. The total
        # over all partitions must stay below the minimum overlap for a match.
        max_undetected = max(1, sum(range(len(self.class_floors) + 1)))
        n_partitions = ((self.min_overlap(2**bands) - 1) // max_undetected)[
            set_band_ids
        ]
        tokens = tokens[token_indices]
        k = np.where(n_partitions > 0, classes[token_indices], 1).astype(np.int64)
        partitions = np.where(
            k > 1, tokens % np.maximum(n_partitions, 1).astype(np.uint64), 0
        )
        order = np.lexsort((partitions, k, set_band_ids))
        boundaries = np.flatnonzero(
            run_starts(set_band_ids[order], k[order], partitions[order])
        )
        partition_start = np.repeat(boundaries, np.diff(boundaries, append=len(order)))

        ends_signature = np.empty(len(order), bool)
        ends_signature[order] = np.arange(len(order)) - partition_start >= k[order] - 1
        n_completed = np.cumsum(ends_signature) - ends_signature
        n_completed -= n_completed[(np.cumsum(counts) - counts)[set_band_ids]]
        size = sizes[set_ids][set_band_ids]
        n_missed = (sizes - n_shared)[set_ids][set_band_ids] + n_completed
        in_prefix = ends_signature & (size - n_missed >= self.min_overlap(size))

        last, signatures = _hash_combinations(
            tokens[order], k[order], partition_start, in_prefix[order]
        )
        last = order[last]
        max_match_size = (size - n_missed)[last] * (
            100 + self.percent
        ) // self.percent - size[last]
        signatures += bands[set_band_ids[last]].astype(np.uint64)
        return set_ids[set_band_ids[last]], signatures.view(np.int64), max_match_size


def _floor_log2(sizes: np.ndarray) -> np.ndarray:
    """Return floor(log2(size)) for each size."""
    return np.frexp(sizes)[1].astype(np.int64) - 1


def _hash_combinations(
    tokens: np.ndarray,
    k: np.ndarray,
    partition_start: np.ndarray,
    in_prefix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each prefix token with every combination of k - 1 earlier tokens in its partition.

    Returns (last token index, hash) arrays with one entry per combination.
    """
    last = earliest = np.flatnonzero(in_prefix)
    hashes = tokens[last]
    for n_chosen in range(1, k.max(initial=1)):
        incomplete = k[last] > n_chosen
        n_choices = np.where(incomplete, earliest - partition_start[last], 1)
        earliest = concat_ranges(partition_start[last], n_choices)
        last, hashes, incomplete = (
            np.repeat(values, n_choices) for values in (last, hashes, incomplete)
        )
        hashes = np.where(incomplete, mix64(hashes) + tokens[earliest], hashes)
    return last, hashes
