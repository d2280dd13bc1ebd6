"""A quality classifier: kernel ridge regression over document statistics, then calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition
accumulates the normal equations of its labelled rows, Spark aggregates the partial sums, and the
driver solves one small system. All labels are used, and the data collected to the driver does not
grow with their number.

The equations are accumulated per fold. Leaving one fold out then gives out-of-fold scores at no
extra cost, and isotonic regression on those scores calibrates them into probabilities.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, stddev_pop, xxhash64

from tickertone.llm.corpus import get_binary_labels
from tickertone.llm.document_statistics import (
    STATISTICS,
    to_list_array,
    to_matrix,
    compute_document_statistics,
)
from tickertone.workspace import checkpoint, checkpoint_with_metrics

_N_FOLDS = 4
_ROWS_PER_BATCH = 4096
_MIN_STDDEV = 0.01

# Each partition emits a few megabytes of partial sums, so its input should be much larger.
_ROWS_PER_PARTITION = 50_000

# Histogram bins per unit of ridge score, over the range [-1, 2].
_BINS_PER_UNIT = 500


@dataclass(frozen=True)
class KernelRidge:
    """Model hyperparameters. The kernel `bandwidth` is in standard deviations of the statistics."""

    n_features: int = 256
    bandwidth: float = 4.0
    penalty: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def drawn(cls, scales: np.ndarray, settings: KernelRidge) -> "FourierFeatures":
        """Sample random features for inputs whose columns have standard deviations `scales`."""
        rng = np.random.default_rng(settings.seed)
        directions = rng.standard_normal((len(scales), settings.n_features))
        phases = rng.uniform(0, 2 * np.pi, settings.n_features)
        return cls(directions / (settings.bandwidth * scales[:, None]), phases)

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.frequencies + self.phases
        )

    def with_intercept(self, inputs: np.ndarray) -> np.ndarray:
        """Return the features with an intercept column of ones appended."""
        return np.column_stack([self(inputs), np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the knots of a monotonic calibration curve from score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Predict the probability that a document is good from `compute_document_statistics` output."""

        @arrow_udf("DOUBLE")
        def predict_probability(vectors: pa.Array) -> pa.Array:
            ridge_scores = (
                self.features.with_intercept(to_matrix(vectors)) @ self.weights
            )
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return predict_probability(statistics)


def classify_quality(
    documents: DataFrame, labels: DataFrame, settings: KernelRidge = KernelRidge()
) -> DataFrame:
    """Fit a model on `labels` (doc_id, quality) and return (doc_id, score) for every row.

    Texts are read once. A score depends only on the text, so identical texts get identical scores.

    Null text is treated as empty, and texts are never truncated. Rows are scored independently, so
    null and duplicate ids pass through. Null and conflicting labels are dropped; if none remain,
    every score is 0.5. Other columns are ignored, and empty input yields empty output.
    """
    statistics = checkpoint(compute_document_statistics(documents))
    model = fit_quality_model(
        statistics.join(get_binary_labels(labels, "quality"), "doc_id"), settings
    )
    return statistics.select("doc_id", model.score(col("statistics")).alias("score"))


def fit_quality_model(
    labelled: DataFrame, settings: KernelRidge = KernelRidge()
) -> QualityModel:
    """Fit a model on all (statistics, label) rows. Duplicate texts are assigned to the same fold."""
    fold = pmod(xxhash64("statistics"), lit(_N_FOLDS)).alias("fold")
    stddevs = {
        name: stddev_pop(col("statistics")[i]) for i, name in enumerate(STATISTICS)
    }
    labelled, metrics = checkpoint_with_metrics(
        labelled.select("statistics", "label", fold), n_rows=F.count("*"), **stddevs
    )
    scales = np.array([max(metrics[name] or 0.0, _MIN_STDDEV) for name in STATISTICS])
    features = FourierFeatures.drawn(scales, settings)

    n_partitions = 1 + metrics["n_rows"] // _ROWS_PER_PARTITION
    equations = _build_normal_equations(labelled.coalesce(n_partitions), features)
    total = equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve_ridge(total - held_out, settings.penalty) for held_out in equations]
    )
    knots, probabilities = isotonic_fit(
        *_build_score_histogram(labelled, features, out_of_fold_weights)
    )
    return QualityModel(
        features, _solve_ridge(total, settings.penalty), knots, probabilities
    )


def _build_normal_equations(
    labelled: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for each fold's features Z and labels y."""
    n_weights = len(features.phases) + 1

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_N_FOLDS, n_weights, n_weights + 1))
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH)
                design = features.with_intercept(to_matrix(rows["statistics"]))
                design = np.column_stack([design, rows["label"].to_numpy()])
                for fold in range(_N_FOLDS):
                    fold_design = design[rows["fold"].to_numpy() == fold]
                    sums[fold] += fold_design[:, :-1].T @ fold_design
        if sums.any():
            matrix_rows = sums.reshape(-1, n_weights + 1)
            yield pa.record_batch(
                {
                    "line": np.arange(len(matrix_rows)),
                    "terms": to_list_array(matrix_rows),
                }
            )

    partial_sums = labelled.mapInArrow(sum_partition, "line LONG, terms ARRAY<DOUBLE>")
    totals = expr(
        f"array({', '.join(f'sum(terms[{i}])' for i in range(n_weights + 1))})"
    )
    equations = np.zeros((_N_FOLDS * n_weights, n_weights + 1))
    for row_index, terms in partial_sums.groupBy("line").agg(totals).collect():
        equations[row_index] = terms
    return equations.reshape(_N_FOLDS, n_weights, n_weights + 1)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _build_score_histogram(
    labelled: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> np.ndarray:
    """Return ascending out-of-fold score bins, with the row count and positive count of each."""

    @arrow_udf("DOUBLE")
    def binned_score(vectors: pa.Array, folds: pa.Array) -> pa.Array:
        terms = (
            features.with_intercept(to_matrix(vectors))
            * out_of_fold_weights[folds.to_numpy()]
        )
        return pa.array(
            np.round(terms.sum(axis=1).clip(-1, 2) * _BINS_PER_UNIT) / _BINS_PER_UNIT
        )

    bins = labelled.groupBy(binned_score("statistics", "fold")).agg(
        F.count("*"), F.sum("label")
    )
    return np.array(sorted(bins.collect()), float).reshape(-1, 3).T


def isotonic_fit(
    scores: np.ndarray, n_rows: np.ndarray, n_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to ascending `scores` with the pool adjacent violators algorithm.

    Returns both endpoints of each pool and its positive rate at each, ready for interpolation.
    """
    pools: list[tuple[float, float, float, float]] = []
    for score, count, positives in zip(scores, n_rows, n_positive):
        min_score = score
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            min_score, _, prev_count, prev_positives = pools.pop()
            count = count + prev_count
            positives = positives + prev_positives
        pools.append((min_score, score, count, positives))
    fitted = np.array(pools or [(0.0, 0.0, 2.0, 1.0)])
    return fitted[:, :2].ravel(), np.repeat(fitted[:, 3] / fitted[:, 2], 2)
