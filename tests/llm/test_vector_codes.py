"""Test product quantization against an exact integer reference. All vectors are synthetic."""

import hashlib
import math
from collections import Counter
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows, read_stored_rows
from tickertone.llm import queries, resident_lloyd
from tickertone.llm.vector_codes import MAX_LONG, Quantizer, train_codebooks
from tickertone.session import run_concurrently

# The last two column names deliberately collide with the operator's internal columns.
SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
        "error": pa.string(),
        "part": pa.string(),
    }
)


def write_vectors(data_dir, rows):
    data_dir.mkdir()
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    pq.write_table(table, data_dir / "embeddings.parquet")
    return str(data_dir)


def assign(parts, entries):
    distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_lloyd(parts, n_centroids, n_iterations):
    """Return the final centroids and the cluster assignments used in each iteration."""
    centroids = parts[:n_centroids].copy()
    history = []
    for _ in range(n_iterations):
        history.append(assignments := assign(parts, centroids)[0])
        for cluster in set(assignments):
            centroids[cluster] = parts[assignments == cluster].sum(axis=0) // int(
                (assignments == cluster).sum()
            )
    return centroids, history


def reference_vector_codes(data_dir):
    rows = [
        row
        for row in read_stored_rows(data_dir, "embeddings")
        if row["embedding"] is not None
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    if not rows:
        return []
    padded_dim = 4 * math.ceil(max(len(row["embedding"]) for row in rows) / 4)
    for row in rows:
        scaled = [math.floor(1024 * x) for x in row["embedding"]] + [0] * padded_dim
        row["vector"] = [max(-(2**63), min(x, MAX_LONG)) for x in scaled[:padded_dim]]
    rows.sort(key=lambda row: (row["vec_id"] is None, row["vec_id"], row["vector"]))
    vectors = np.array([row["vector"] for row in rows], object)
    subspaces = np.hsplit(
        vectors.astype(int) if np.abs(vectors).max() < 2**20 else vectors, 4
    )
    codebooks = [reference_lloyd(subvectors, 256, 4)[0] for subvectors in subspaces]
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    assignments, distances = zip(*map(assign, subspaces, codebooks))
    errors = [min(int(total), MAX_LONG) for total in sum(distances)]
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] = min(
            error_by_label[row["label"]] + error, MAX_LONG
        )
    return [
        (
            row["vec_id"],
            bytes(map(int, code)).hex(),
            error,
            error_by_label[row["label"]],
            digest,
        )
        for row, code, error in zip(rows, zip(*assignments), errors)
    ]


def test_codes_match_brute_force(spark, small_corpus, tmp_path):
    rng = Random(1)
    grid = [-2 / 1024, -1e-9, 0.0, 1 / 1024, 3 / 1024]
    tied_rows = [
        (
            rng.choice([n, n, -n, 7, None]),
            rng.choices(grid, k=8),
            rng.choice([1, 2, None]),
        )
        for n in range(700)
    ]
    invalid_vectors = [None, [0.5, None], [math.nan], [math.inf, 0.0], [-math.inf]]
    tied_rows += [
        (-1000 - n, vector, 1, "x", "y") for n, vector in enumerate(invalid_vectors)
    ] + tied_rows[:300]
    magnitudes = [0.1, 1e4, 1e6, 1e12, 3e38]
    extreme_rows = [
        (n, [rng.uniform(-1, 1) * rng.choice(magnitudes) for _ in range(n % 7)], n % 3)
        for n in range(280)
    ]
    tables = {
        "tied": tied_rows,
        "wild": extreme_rows,
        "few": tied_rows[:3],
        "none": [(1, None, 1)],
        "empty": [],
    }
    data_dirs = [write_vectors(tmp_path / name, rows) for name, rows in tables.items()]

    def check(data_dir):
        assert_rows(
            queries.vector_code_compression(spark, data_dir),
            reference_vector_codes(data_dir),
        )

    run_concurrently(
        spark, *[partial(check, data_dir) for data_dir in [small_corpus, *data_dirs]]
    )


@pytest.mark.parametrize("size", [2**10, 2**28, 2**62])
def test_distances_are_exact_at_any_magnitude(size):
    centroids = np.array(
        [[size, size], [size, size - 1], [size - 1, size], [-size, -size]]
    )
    assignments, distances = resident_lloyd.find_nearest_centroids(
        np.array([[size - 1, size - 1]]), centroids
    )
    assert (assignments.tolist(), distances.tolist()) == ([1], [1])


def test_shuffles_only_reassigned_subvectors_and_splits_skewed_clusters(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    subvectors = np.unique(rng.integers(-500, 500, (2000, 2)), axis=0)
    dense_cluster = 5000 + np.unique(rng.integers(0, 40, (4000, 2)), axis=0)
    subvectors = np.concatenate([rng.permutation(subvectors), dense_cluster])
    original_means = resident_lloyd._means
    original_movers = resident_lloyd._movers
    placements = []
    n_shuffled = spark.sparkContext.accumulator(0)

    def spy_means(blocks_rdd, entries):
        partitions = enumerate(blocks_rdd.glom().collect())
        blocks = [
            ((*key[1:], partition_id), members)
            for partition_id, records in partitions
            for key, members in records
        ]
        placements.append(
            {
                tuple(row[:-1]): placement
                for placement, members in blocks
                for row in members
            }
        )
        return original_means(blocks_rdd, entries)

    def spy_movers(*args, **kwargs):
        for key, members in original_movers(*args, **kwargs):
            n_shuffled.add(len(members))
            yield key, members

    monkeypatch.setattr(resident_lloyd, "_means", spy_means)
    monkeypatch.setattr(resident_lloyd, "_movers", spy_movers)
    rows = enumerate(subvectors.astype(float).tolist())
    vectors = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")
    codebooks = train_codebooks(vectors, Quantizer(1, 16, 6, 1))

    centroids, history = reference_lloyd(subvectors, 16, 6)
    assert codebooks.entries[0].tolist() == centroids.tolist()
    assert codebooks.n_moved == tuple(
        (a != b).sum() for a, b in zip(history, history[1:])
    )
    for before, after in zip(placements, placements[1:]):
        assert all(
            after[v] == placement
            for v, placement in before.items()
            if after[v][0] == placement[0]
        )
        assert len({placement[:2] for placement in after.values()}) == len(
            set(after.values())
        )
    assert len({placements[-1][tuple(subvector)][2] for subvector in dense_cluster}) > 1
    assert n_shuffled.value == len(subvectors) + sum(codebooks.n_moved)

    decoded_df = codebooks.encode(vectors).select(
        "error", codebooks.decode(col("code")), "vec_id"
    )
    for error, vector, vec_id in decoded_df.collect():
        assert ((subvectors[vec_id] - vector) ** 2).sum() == error
