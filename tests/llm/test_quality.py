"""Tests for the quality rules and quality classifier. Texts and labels built here are synthetic."""

import math
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm import brute_force
from tests.llm.corpora import load_texts
from tests.support import assert_rows, read_stored_rows
from tickertone.llm import quality_rules, queries
from tickertone.llm.corpus import read
from tickertone.llm.document_statistics import STATISTICS
from tickertone.llm.quality_classifier import (
    FourierFeatures,
    KernelRidge,
    fit_quality_model,
    isotonic_fit,
)


def test_rule_statistics_match_brute_force(spark, on_each_corpus):
    def check(corpus_dir):
        verdicts = queries.quality_rules(spark, corpus_dir).toArrow()
        expected = brute_force.compute_rule_statistics(load_texts(corpus_dir))
        assert_rows(verdicts.drop_columns(["kept", "failed_rules"]), expected)
        for row in verdicts.to_pylist():
            assert row["kept"] == (not row["base_failed"] and not row["failed_rules"])

    on_each_corpus(check)


def test_fitted_rules_separate_held_out_documents_by_quality(spark, large_dir):
    documents, labels = (
        read(spark, large_dir, name) for name in ("documents", "labels")
    )
    labelled = documents.join(labels, "doc_id", "left_semi").repartition(8)
    verdicts = quality_rules.evaluate_quality(labelled, labels.filter("doc_id % 5 > 0"))
    held_out = verdicts.join(labels.filter("doc_id % 5 = 0"), "doc_id").filter(
        "NOT base_failed"
    )
    pass_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(n):
        total, k = 0, 0
        while 40 * (total := total + math.comb(n, k) * 19 ** (n - k)) <= 20**n:
            k += 1
        return k - 1

    sizes = [0, 1, 71, 72, 200, 1000, 20_000]
    actual = spark.createDataFrame(zip(sizes), "n LONG").withColumn(
        "k", quality_rules.max_allowed_failures(col("n"), 0.05, 0.025)
    )
    assert_rows(actual, [(n, compute_exact_bound(n)) for n in sizes])


def test_false_rejection_rate_is_bounded_in_all_strata_simultaneously(spark):
    # Symbol counts are uniform up to 1,000 in good documents. Bad ones overlap to encourage over-rejection.
    rng, rows = Random(6), []
    for stratum, n_good in enumerate([20, *[400] * 40]):
        for quality, lower_bound in [(1, 0)] * n_good + [(0, 500)] * 100:
            counts = dict.fromkeys([*quality_rules.STATISTICS, "n_lines"], 1000)
            counts["n_symbols"] = rng.randint(lower_bound + 1, 1000)
            metadata = {
                "doc_id": len(rows),
                "stratum": str(stratum),
                "quality": quality,
            }
            rows.append(counts | metadata | {"base_failed": False})
    statistics = spark.createDataFrame(pa.Table.from_pylist(rows))
    risk_config = quality_rules.RiskConfig(false_rejection=0.6, cost_of_good=0.0)
    cutoffs = quality_rules.fit_cutoffs(statistics, statistics, risk_config).collect()
    assert sorted(int(row.stratum) for row in cutoffs) == list(range(1, 41))
    assert all(row.rule == "symbols" and 0 < 1 - row.cutoff <= 0.6 for row in cutoffs)
    assert all(0 < row.good_rejected <= row.n_allowed for row in cutoffs)


def test_cutoffs_and_verdicts_match_exhaustive_search(spark):
    rng, rows = Random(9), []
    for doc_id in range(900):
        quality, max_count = rng.choice([(0, 300), *[(1, 100)] * 4])
        counts = {
            name: rng.randint(0, max_count) for name, _ in quality_rules.RULES.values()
        }
        metadata = {"doc_id": doc_id, "stratum": "ab"[doc_id % 2], "quality": quality}
        rows.append(
            counts | metadata | {"n_words": 100, "n_lines": 100, "base_failed": False}
        )

    def exceeds_cutoff(row, rule, step):
        return row[quality_rules.RULES[rule][0]] / 100 > 2 ** (step / 8) + 1e-12

    def meets_risk_bound(n, n_rejected):
        terms = (
            math.comb(n, k) * 0.05**k * 0.95 ** (n - k)
            for k in range(4 * n_rejected + 4)
        )
        return sum(terms) <= 0.1 / 2

    best_steps = {}
    for stratum, rule in product("ab", quality_rules.RULES):
        stratum_rows, candidates = [
            row for row in rows if row["stratum"] == stratum
        ], []
        for step in range(-8, 16):
            rejected = Counter(
                row["quality"]
                for row in stratum_rows
                if exceeds_cutoff(row, rule, step)
            )
            if meets_risk_bound(
                sum(row["quality"] for row in stratum_rows), rejected[1]
            ):
                candidates.append((rejected[0] - 10 * rejected[1], step))
        best_steps[stratum, rule] = max(candidates)[1]

    statistics = spark.createDataFrame(pa.Table.from_pylist(rows))
    cutoffs = quality_rules.fit_cutoffs(statistics, statistics)
    assert_rows(
        cutoffs.select("stratum", "rule", "step"),
        [(*key, best_steps[key]) for key in best_steps],
    )
    expected_kept = [
        not any(
            exceeds_cutoff(row, rule, best_steps[row["stratum"], rule])
            for rule in quality_rules.RULES
        )
        for row in rows
    ]
    verdicts = quality_rules.apply_cutoffs(statistics, cutoffs)
    assert_rows(verdicts.select("doc_id", "kept"), enumerate(expected_kept))


def test_missing_language_column_yields_single_stratum(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None)], "doc_id LONG, text STRING")
    assert_rows(
        quality_rules.compute_text_statistics(documents).select("stratum"),
        [("[null]",)] * 2,
    )


def test_distributed_ridge_fit_matches_direct_solution(spark):
    inputs = np.random.default_rng(4).normal(size=(300, len(STATISTICS)))
    labels = (inputs[:, 0] > 0).astype(np.int32)
    config = KernelRidge(n_features=16)
    labelled = spark.createDataFrame(
        pa.table({"statistics": inputs.tolist(), "label": labels})
    )
    model = fit_quality_model(labelled.repartition(3), config)
    design = FourierFeatures.drawn(inputs.std(axis=0), config).with_intercept(inputs)
    weights = np.linalg.solve(
        design.T @ design + config.penalty * np.eye(17), design.T @ labels
    )
    assert model.weights == pytest.approx(weights, abs=1e-9)
    scores = [
        row[0] for row in labelled.select(model.score(col("statistics"))).collect()
    ]
    expected = np.interp(design @ weights, model.knots, model.probabilities)
    assert scores == pytest.approx(expected, abs=1e-6)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3)) * [1, 10, 100]
    scales = np.array([1.0, 10.0, 100.0])
    features = FourierFeatures.drawn(
        scales, KernelRidge(n_features=20_000, bandwidth=2)
    )(points)
    sq_distances = (((points[:, None] - points[None]) / scales) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-sq_distances / (2 * 2**2)), abs=0.03
    )


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = isotonic_fit(
        np.arange(4.0), np.array([2, 1, 3, 2]), np.array([0, 1, 1, 2])
    )
    fitted = np.interp([-5, 0, 0.5, 1, 2, 3, 9], knots, probabilities)
    assert fitted.tolist() == [0, 0, 0.25, 0.5, 0.5, 1, 1]


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(spark, large_dir):
    scored = queries.quality_classifier(spark, large_dir).filter("held_out")
    rows = scored.join(read(spark, large_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.99
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.01


@pytest.mark.parametrize("query", [queries.quality_classifier, queries.toxicity])
def test_every_row_is_scored_using_only_its_text(spark, on_each_corpus, query):
    def check(corpus_dir):
        rows = read_stored_rows(corpus_dir, "documents")
        scored = query(spark, corpus_dir).collect()
        assert sorted(str(row.doc_id) for row in scored) == sorted(
            str(r["doc_id"]) for r in rows
        )
        assert all(0 <= row.score <= 1 and row.held_out is not None for row in scored)
        ids = [row["doc_id"] for row in rows]
        texts = {
            i: text or ""
            for i, text in load_texts(corpus_dir).items()
            if ids.count(i) == 1
        }
        text_scores = {
            (texts[i], round(score, 9)) for i, _, score, _ in scored if i in texts
        }
        assert len(text_scores) == len(set(texts.values()))

    on_each_corpus(check)
