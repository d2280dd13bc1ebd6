"""Distributed Lloyd's algorithm (k-means) with subvectors partitioned by their assigned centroid.

The partition key, or owner, is (subspace, centroid, salt). Cluster members are summed locally per
key, and after each update only the subvectors whose nearest centroid changed are shuffled. Large
clusters are salted in proportion to their size to avoid skew.

This uses an RDD of NumPy blocks because unmoved and reassigned subvectors need a partition-wise
union, and a DataFrame loses its partitioning after every Python transformation.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel

from tickertone.llm.text_blocks import run_starts

# Number of vector components a task holds in memory at once. Also the target partition size.
COMPONENTS_PER_TASK = 2**23
MAX_TASKS = 2**15

# Enough keys per partition for hash partitioning to balance the load.
_OWNERS_PER_TASK = 8

# Each task sends a centroid's new members to at most this many salts, to keep blocks large.
_SALTS_PER_SENDER = 4

# Assignments are cached. Checkpointing limits recomputation of a lost partition to this many steps.
_STEPS_PER_CHECKPOINT = 4

_SUBVECTORS_PER_BATCH = 2**12

# Sentinel centroid index for unassigned subvectors.
NO_CENTROID = -1

# A partition key and a matrix of subvectors, whose last column is each row's occurrence count.
Block = tuple[tuple[int, int, int], np.ndarray]


def fit_centroids(
    blocks: RDD, entries: np.ndarray, n_steps: int, n_tasks: int
) -> tuple[np.ndarray, tuple[int, ...]]:
    """Run `n_steps` iterations, updating each centroid to the floored mean of its members.

    `entries` holds the initial centroids, with axes (subspace, centroid, component). Centroids of
    empty clusters are unchanged. Returns the fitted centroids and the number of subvectors
    reassigned after each update except the last.
    """
    sc = blocks.context
    prev_assigned = None
    n_moved = []
    try:
        for step in range(n_steps):
            assign = partial(_assign_to_centroids, entries=sc.broadcast(entries))
            assigned = blocks.mapPartitions(assign, True).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            if step and step % _STEPS_PER_CHECKPOINT == 0:
                assigned.checkpoint()
            count = partial(_count_assignments, shape=entries.shape[:2])
            n_members, n_reassigned = assigned.mapPartitions(count).treeReduce(
                add, _tree_aggregation_depth(assigned)
            )
            if prev_assigned:
                prev_assigned.unpersist()
                n_moved.append(int(n_reassigned.sum()))
            rows_per_salt = math.ceil(n_members.sum() / (n_tasks * _OWNERS_PER_TASK))
            rekey_moved = partial(_movers, n_salts=-(-n_members // rows_per_salt))
            blocks = assigned.mapPartitionsWithIndex(rekey_moved).partitionBy(n_tasks)
            if prev_assigned:
                blocks = assigned.mapPartitions(_keep_unmoved_members, True).union(
                    blocks
                )
            entries, prev_assigned = _means(blocks, entries), assigned
    finally:
        if prev_assigned:
            prev_assigned.unpersist()
    return entries, tuple(n_moved)


def find_nearest_centroids(
    subvectors: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest centroid (first on ties) and exact squared distance."""
    # float64 is by far the fastest option, and is exact for integers below 2 ** 53.
    bound = subvectors.shape[1] * (_max_abs(subvectors) + _max_abs(entries)) ** 2
    dtype = np.float64 if bound < 2**53 else np.int64 if bound < 2**63 else object
    subvectors = subvectors.astype(dtype)
    entries = entries.astype(dtype)
    squared_norms = (entries * entries).sum(axis=1)
    doubled = 2 * entries.T
    labels = np.empty(len(subvectors), np.int16)
    for start in range(0, len(subvectors), _SUBVECTORS_PER_BATCH):
        batch = slice(start, start + _SUBVECTORS_PER_BATCH)
        labels[batch] = (squared_norms - subvectors[batch] @ doubled).argmin(axis=1)
    distances = ((subvectors - entries[labels]) ** 2).sum(axis=1)
    return labels, distances if dtype is object else distances.astype(np.int64)


def unplaced(vectors: np.ndarray, n_parts: int) -> Iterator[Block]:
    """Split vectors into blocks of unassigned subvectors, using the smallest dtype that fits.

    Duplicates are collapsed into one row with a count, so frequent vectors do not cause skew.
    """
    for subspace, subvectors in enumerate(np.hsplit(vectors, n_parts)):
        row_bytes = np.ascontiguousarray(subvectors).view(f"V{subvectors[0].nbytes}")
        _, first_indices, counts = np.unique(
            row_bytes, return_index=True, return_counts=True
        )
        members = np.column_stack([subvectors[first_indices], counts])
        min_dtype = np.min_scalar_type(min(int(members.min()), ~int(members.max())))
        yield (subspace, NO_CENTROID, 0), members.astype(min_dtype)


def _assign_to_centroids(
    blocks: Iterable[Block], entries: Broadcast
) -> Iterator[tuple]:
    """Yield (partition key, members, nearest centroid indices) for each merged block."""
    for key, members in _merge_blocks_by_owner(blocks):
        yield key, members, find_nearest_centroids(
            members[:, :-1], entries.value[key[0]]
        )[0]


def _merge_blocks_by_owner(blocks: Iterable[Block]) -> Iterator[Block]:
    """Concatenate blocks by partition key, flushing whenever the task's buffer is full."""
    blocks, is_full = iter(blocks), True
    while is_full:
        by_key, n_buffered, is_full = defaultdict(list), 0, False
        for key, members in blocks:
            by_key[key].append(members)
            n_buffered += members.size
            if is_full := n_buffered >= COMPONENTS_PER_TASK:
                break
        yield from ((key, np.concatenate(chunks)) for key, chunks in by_key.items())


def _count_assignments(
    assigned: Iterable[tuple], shape: tuple[int, int]
) -> Iterator[np.ndarray]:
    """Count the rows assigned to each centroid and the subvectors newly assigned to it."""
    n_members, n_reassigned = counts = np.zeros((2, *shape), np.int64)
    for (subspace, centroid, _), members, labels in assigned:
        np.add.at(n_members[subspace], labels, 1)
        np.add.at(
            n_reassigned[subspace],
            labels,
            (labels != centroid) * members[:, -1].astype(np.int64),
        )
    yield counts


def _keep_unmoved_members(assigned: Iterable[tuple]) -> Iterator[Block]:
    return ((key, members[labels == key[1]]) for key, members, labels in assigned)


def _movers(
    task: int, assigned: Iterable[tuple], n_salts: np.ndarray
) -> Iterator[Block]:
    """Yield reassigned subvectors, grouped by their new partition key.

    Salts are derived from the subvector and the task index, so task retries are deterministic.
    """
    for (subspace, centroid, _), members, labels in assigned:
        members = members[labels != centroid]
        labels = labels[labels != centroid]
        salt_offsets = members[:, :-1].sum(axis=1, dtype=np.int64) % _SALTS_PER_SENDER
        salts = (task * _SALTS_PER_SENDER + salt_offsets) % n_salts[subspace, labels]
        order = np.lexsort((salts, labels))
        group_starts = np.flatnonzero(run_starts(labels[order], salts[order]))
        for first, group in zip(
            order[group_starts], np.split(members[order], group_starts[1:])
        ):
            yield (subspace, int(labels[first]), int(salts[first])), group


def _means(residents: RDD, entries: np.ndarray) -> np.ndarray:
    """Recompute centroids as floored cluster means, shuffling only the partial sums."""
    partials = residents.mapPartitions(_merge_blocks_by_owner).map(_sum_members)
    updated = entries.copy()
    for key, sums in partials.reduceByKey(
        add, math.isqrt(residents.getNumPartitions())
    ).collect():
        if sums[-1]:
            updated[key] = sums[:-1] // sums[-1]
    return updated


def _sum_members(block: Block) -> tuple[tuple[int, int], np.ndarray]:
    """Return the centroid key and [*component sums, count] as arbitrary-precision integers."""
    (subspace, centroid, _), members = block
    n_subvectors = int(members[:, -1].sum())
    members = members.astype(
        np.int64 if n_subvectors * _max_abs(members) < 2**63 else object
    )
    sums = (members[:, -1] @ members[:, :-1]).tolist()
    return (subspace, centroid), np.array([*sums, n_subvectors], object)


def _tree_aggregation_depth(rdd: RDD) -> int:
    """Return the `treeReduce` depth. One level is enough when there are few partitions."""
    return 1 if rdd.getNumPartitions() <= 256 else 2


def _max_abs(values: np.ndarray) -> int:
    return max(-int(values.min(initial=0)), int(values.max(initial=0)))
