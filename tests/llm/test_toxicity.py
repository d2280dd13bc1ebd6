"""Tests for the subsequence kernel and the toxicity SVM built on it, using synthetic sentences."""

import re
import zlib
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import random_words
from tests.support import assert_rows, generate_terms, read_stored_rows
from tickertone.llm import queries
from tickertone.llm.corpus import is_held_out, read
from tickertone.llm.subsequence_kernel import GAP_DECAY, MAX_GAP, Landmarks, Windows
from tickertone.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    classify_toxicity,
    fit_toxicity_model,
    labelled_sentences,
    labelled_texts,
)
from tickertone.llm.window_machine import fit_linear_svm, fit_window_svm

WORDS = ["a", "an", "banana", "bandana", "dunce", "duunce", "über", "mississippi"]


def spellings(words):
    return Windows.of(words).spellings(np.arange(len(words)))


def reference_kernel(left, right):
    def compute_subsequence_weights(window):
        padded, weights, sum_squares = f" {window} ", Counter(), 0
        for indices in combinations(range(len(padded)), 3):
            if (gap := indices[2] - indices[0] - 2) <= MAX_GAP:
                weights["".join(padded[i] for i in indices)] += GAP_DECAY**gap
                sum_squares += GAP_DECAY ** (2 * gap)
        return Counter(
            {
                subsequence: weight / sum_squares**0.5
                for subsequence, weight in weights.items()
            }
        )

    left_weights = compute_subsequence_weights(left)
    right_weights = compute_subsequence_weights(right)
    return sum(
        weight * right_weights[subsequence]
        for subsequence, weight in left_weights.items()
    )


def is_flagged(model, texts):
    return model.evidence(texts) @ model.calibration >= 0


def test_nystrom_features_match_reference_kernel():
    expected = np.array(
        [[reference_kernel(word, landmark) for landmark in WORDS[:5]] for word in WORDS]
    )
    features = Landmarks(spellings(WORDS[:5])).features(spellings(WORDS))
    assert features @ features[:5].T == pytest.approx(expected, abs=1e-5)


def test_scores_match_explicit_kernel_sum(spark):
    landmark_words = WORDS[2:6]
    coefs = [1.0, -0.5, 2.0, 0.3]
    calibration = (2.0, 1.0, 0.5, -0.3, 0.7)

    def reference_score(text):
        words = re.findall(r"[^\W\d_]+", text.lower())
        spans = [
            range(start, start + n)
            for n in (1, 2)
            for start in range(len(words) - n + 1)
        ]
        windows = {span: " ".join(words[span.start : span.stop]) for span in spans}
        margins = {
            span: np.dot(
                coefs, [reference_kernel(windows[span], w) for w in landmark_words]
            )
            - 1
            for span in spans
        }
        top_margins = []
        for _ in range(3):
            best_span = max(margins, key=margins.get, default=range(0))
            top_margins.append(np.clip(margins.get(best_span, -1), -1, 2))
            margins = {
                span: margin
                for span, margin in margins.items()
                if not {*span} & {*best_span}
            }
        return 1 / (
            1 + np.exp(-np.dot(calibration, [*top_margins, np.log1p(len(spans)), 1]))
        )

    texts = [
        "",
        "a",
        "DUN-CE!",
        "über 2 ban_ana, an duunce\n\ndunce dunce",
        "mississippi bandana",
    ]
    landmarks = Landmarks(spellings(landmark_words))
    weights = landmarks.folded(coefs @ landmarks.features(spellings(landmark_words)))
    documents = spark.createDataFrame(enumerate(texts), "doc_id LONG, text STRING")
    actual = sorted(
        ToxicityModel(weights, -1.0, calibration).score(documents).collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        list(map(reference_score, texts)), abs=1e-4
    )


def test_learns_rarest_word_in_large_toxic_vocabulary():
    rng = Random(3)
    clean = [" ".join(random_words(rng, 8)) for _ in range(300)]
    cues = [f"zzq{term}" for term in generate_terms(8_100)] * 2 + ["wuthering"]
    model = ToxicityModel(*fit_window_svm(clean, cues, 64, 8.0))
    assert is_flagged(model, cues).all() and not is_flagged(model, clean).any()


def test_linear_svm_minimizes_its_objective():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(200, 5))
    labels = np.sign(features[:, 0] + rng.normal(size=200))
    weights, bias = fit_linear_svm(features, labels, np.full(200, 3.0))
    dual_coefs = 3.0 * np.maximum(1 - labels * (features @ weights + bias), 0) * labels
    assert [*weights, bias] == pytest.approx(
        [*(dual_coefs @ features), dual_coefs.sum()], abs=1e-4
    )


def test_detects_obfuscated_insults_and_insults_in_long_texts(spark):
    rng = Random(1)
    insults = ["nincompoop", "blockhead", "simpleton"]
    sentences = [" ".join(random_words(rng, 8)) for _ in range(300)]
    sentences += [
        " ".join([*random_words(rng, 4), word, *random_words(rng, 3)])
        for word in insults * 20
    ]
    labels = [(n, int(n >= 300)) for n in range(len(sentences))]
    long_text = " ".join(random_words(rng, 50_000))
    toxic = ["BLOCKHEAD!", "bloockhead", "simplxeton", "nincompop", "s1mpleton"]
    toxic += [
        "b.l.o.c.k.h.e.a.d",
        "you s i m p l e t o n you",
        f"{long_text} blockhead",
    ]
    toxic += ["block head", "you-are-a-simpleton-today"]
    clean = ["", None, "12345", "a b c d e", "hello world", "z" * 10_000, long_text]
    documents = [*enumerate(sentences), *enumerate(toxic + clean, 1000)]
    scores = classify_toxicity(
        spark.createDataFrame(documents, "doc_id LONG, text STRING"),
        spark.createDataFrame(labels, "doc_id LONG, toxic INT"),
        TrainingConfig(n_landmarks=64),
    )
    actual = scores.filter("doc_id >= 1000").selectExpr("doc_id", "score >= 0.5")
    assert_rows(actual, enumerate([True] * len(toxic) + [False] * len(clean), 1000))


def test_cues_include_singleton_inflections_and_exclude_topic_words(spark):
    rng = Random(4)

    def build_text(*keywords):
        return ". ".join(
            " ".join([*random_words(rng, 6), word]) for word in ["so", *keywords]
        )

    insults = [[f"dummkopf{vowel}{ending}" for ending in "enrs"] for vowel in "aeiou"]
    toxic = [
        build_text(*inflections, *[f"{inflections[0][-2]}subject"] * 20)
        for inflections in insults
    ]
    texts = [(text, 1) for text in toxic] + [
        (build_text("and", "then", "too"), 0) for _ in range(60)
    ]
    sentences = labelled_sentences(
        spark.createDataFrame(texts, "text STRING, label INT")
    )
    cues = sentences.filter("label = 1").select("cue")
    assert_rows(cues, [(word,) for inflections in insults for word in inflections])


@pytest.mark.parametrize("n_strays, one_is_enough", [(0, True), (2, True), (60, False)])
def test_long_text_needs_two_insults_only_if_clean_texts_often_contain_one(
    spark, n_strays, one_is_enough
):
    long_text = "all is well " * 100
    model = ToxicityModel(Landmarks(spellings(["dunce"])).folded(np.array([3.0])), -2.0)
    texts = [(f"{long_text} dunce", 1)] * 10 + [
        (f"dunce {long_text} dunce", 1),
        (long_text, 0),
    ] * 30
    texts += [(f"{long_text} dunce cap", 0)] * n_strays
    sentences = pa.table({"sentence": ["what a dunce", "all is well"], "label": [1, 0]})
    model = model.calibrated(
        spark.createDataFrame(texts, "text STRING, label INT"), sentences
    )
    held_out = [
        "",
        "hello",
        "you dunce",
        f"dunce {long_text}",
        f"dunce, you dunce {long_text}",
    ]
    assert is_flagged(model, held_out).tolist() == [
        False,
        False,
        True,
        one_is_enough,
        True,
    ]


def test_classifier_is_accurate_on_held_out_documents_and_obfuscated_insults(
    spark, large_dir
):
    documents, labels = (
        read(spark, large_dir, name) for name in ("documents", "labels")
    )
    texts = labelled_texts(
        documents, labels.filter(~is_held_out()), TrainingConfig.max_texts
    )
    model = fit_toxicity_model(texts)
    rows = model.score(documents.filter(is_held_out())).join(labels, "doc_id").collect()
    assert np.mean([row.score >= 0.5 for row in rows if row.toxic]) > 0.85
    assert np.mean([row.score >= 0.5 for row in rows if not row.toxic]) < 0.005

    toxic = labelled_sentences(texts).filter("label = 1").collect()
    assert is_flagged(model, [row.sentence for row in toxic]).mean() > 0.9
    cues = [cue for cue, _ in Counter(row.cue for row in toxic).most_common(20)]
    assert is_flagged(model, ["the of and " * 300 + cue for cue in cues[:10]]).all()
    for template in (
        "you are {}{}",
        "you are {} {}",
        "you are {}x{}",
        "you-are-{}{}-today",
    ):
        obfuscated = [
            template.format(cue[:pos], cue[pos:])
            for cue in cues
            for pos in range(1, len(cue))
        ]
        assert is_flagged(model, obfuscated).mean() > 0.9


def test_training_labels_exclude_held_out_documents(spark, sample_dir):
    ids = [row["doc_id"] for row in read_stored_rows(sample_dir, "labels")]
    expected = [(i,) for i in ids if zlib.crc32(str(i).encode()) % 5]
    assert_rows(
        queries._read_training_labels(spark, sample_dir).select("doc_id"), expected
    )
