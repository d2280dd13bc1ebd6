"""A toxicity classifier based on a support vector machine (SVM) with a subsequence string kernel.

The SVM computes a margin for every window of a text, across spaces and punctuation. It is trained
on labelled sentences, with each toxic sentence represented by its cue (most discriminative word).

A text's score is a logistic function of its top margins and its length, fitted to the labels.
An insult that never appears in clean texts gets a high margin and is enough to flag even a long
text. For a word that does appear in clean texts by chance, longer texts need more occurrences.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    lower,
    struct,
    tanh,
    transform,
    xxhash64,
)

from tickertone.llm.corpus import get_binary_labels, let, text_or_empty, words
from tickertone.llm.subsequence_kernel import Windows
from tickertone.llm.text_blocks import decode_texts, slices_by_size, small_batches
from tickertone.llm.window_machine import LETTERS_PER_BATCH, fit_window_svm
from tickertone.operators.joins import lookup_join
from tickertone.workspace import checkpoint, checkpoint_with_metrics

# Sentences end at terminal punctuation or a newline. Those over the length limit are split.
_SENTENCE_PATTERN = r"[^.!?\n]{1,1000}"

# Cue selection assumes an insult is this many times rarer in clean texts than expected by chance.
_CUE_RARITY = 10

# Individual inflections of an insult are too rare to be cues, so words are also counted by a prefix
# of this length. A term's count is capped per toxic text so topic words aren't taken for insults.
_STEM_LETTERS = 5
_USES_PER_TEXT = 2

_N_PEAKS = 3

# Total calibration weight of a class's sentences, as a fraction of the weight of its texts.
_SENTENCE_SHARE = 0.25
_CALIBRATION_PENALTY = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. `max_texts` and `max_sentences` cap the labelled texts and sentences
    sampled per class. `cost` is the SVM's penalty for margin violations.
    """

    max_texts: int = 5000
    max_sentences: int = 60_000
    n_landmarks: int = 512
    cost: float = 8.0


@dataclass(frozen=True)
class ToxicityModel:
    """The SVM decision function, stored as `Landmarks.folded` weights and a bias.

    `calibration` holds the coefficients that map a text's `evidence` to its toxicity log-odds.
    """

    weights: np.ndarray | None
    bias: float
    calibration: tuple[float, ...] = (3.0, 0.0, 0.0, 0.0, 0.0)

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Return (doc_id, score) for every row, in one pass. A score of 0.5 or more is toxic."""
        terms = (
            col("evidence")[index] * coef for index, coef in enumerate(self.calibration)
        )
        score = F.round((1 + tanh(sum(terms) / 2)) / 2, 4).alias("score")
        return self._with_evidence(documents_df, "doc_id").select("doc_id", score)

    def calibrated(self, texts_df: DataFrame, sentences: pa.Table) -> "ToxicityModel":
        """Return the model with `calibration` fitted to `labelled_texts` and their sentences."""
        if self.weights is None:
            return self
        feature_rows = sorted(self._with_evidence(texts_df, "label").collect())
        labels, features = map(np.array, zip(*feature_rows))
        sentence_labels = sentences["label"].to_numpy()
        class_weights = (
            _SENTENCE_SHARE * np.bincount(labels) / np.bincount(sentence_labels)
        )
        calibration = _fit_logistic_regression(
            np.vstack([features, self.evidence(_column_to_strings(sentences))]),
            np.append(labels, sentence_labels),
            np.append(np.ones(len(labels)), class_weights[sentence_labels]),
        )
        return replace(self, calibration=tuple(calibration.tolist()))

    def evidence(self, texts: Sequence[str]) -> np.ndarray:
        """Return a feature vector per text: the top margins of non-overlapping windows, clipped
        to [-1, 2], followed by log(1 + window count) and a constant 1 for the intercept.
        """
        features = np.tile([-1.0] * _N_PEAKS + [0.0, 1.0], (len(texts), 1))
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        for batch in (
            slices_by_size(sizes, LETTERS_PER_BATCH) if self.weights is not None else ()
        ):
            windows = Windows.of(texts[batch])
            batch_features = features[batch]
            margins = windows.evaluate(self.weights) + self.bias
            candidates = np.flatnonzero(margins > -1)
            for peak in range(_N_PEAKS):
                best = windows.best(margins, candidates)
                batch_features[windows.owners[best], peak] = np.minimum(
                    margins[best], 2
                )
                candidates = windows.clear_of(best, candidates)
            batch_features[:, _N_PEAKS] = np.log1p(
                np.bincount(windows.owners, minlength=len(batch_features))
            )
        return features

    def _with_evidence(self, df: DataFrame, key: str) -> DataFrame:
        """Return (key, evidence) per row. Requires a `text` column and an integer `key` column."""
        weights_bc = df.sparkSession.sparkContext.broadcast(self.weights)
        bias = self.bias

        def extract_features(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                features = ToxicityModel(weights_bc.value, bias).evidence(
                    decode_texts(batch["text"])
                )
                yield pa.record_batch({key: batch[key], "evidence": features.tolist()})

        texts_df = df.select(col(key).cast("long"), text_or_empty().alias("text"))
        return texts_df.mapInArrow(
            extract_features, f"{key} LONG, evidence ARRAY<DOUBLE>"
        )


def classify_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train an SVM on `labels_df` (doc_id, toxic) and return (doc_id, score) for every document.

    A score depends only on the text, so identical texts score the same. Null and empty texts have
    no windows, and long texts are never truncated. Rows are scored independently, so null and
    duplicate ids pass through. Null and conflicting labels are dropped, and nothing is classified
    as toxic unless the training data has both toxic and clean sentences. Other columns are
    ignored, and empty input produces empty output.
    """
    texts_df = labelled_texts(documents_df, labels_df, config.max_texts)
    return fit_toxicity_model(texts_df, config).score(documents_df)


def labelled_texts(
    documents_df: DataFrame, labels_df: DataFrame, max_texts: int
) -> DataFrame:
    """Return distinct, lowercased (text, label) rows for at most `max_texts` ids per class."""
    sample_df = broadcast(
        _sample_per_label(get_binary_labels(labels_df, "toxic"), "doc_id", max_texts)
    )
    texts_df = documents_df.select("doc_id", "text").join(sample_df, "doc_id")
    return checkpoint(
        texts_df.select(lower(text_or_empty()).alias("text"), "label").distinct()
    )


def labelled_sentences(texts_df: DataFrame) -> DataFrame:
    """Derive (sentence, label, cue) rows from `labelled_texts`, which may already be sentences.

    All sentences of a clean text are labelled clean. A toxic text may contain clean sentences, so
    each sentence is scored by its `cue`: the word that, whole or stemmed, best separates toxic
    from clean texts. A sentence is labelled toxic if it is the entire text, or if its cue is
    significant given the number of terms tested and scores at least half the text's best cue.
    """
    segments = F.filter(
        words(col("text"), _SENTENCE_PATTERN), lambda s: s.rlike(r"\p{L}")
    )
    sentences_df = texts_df.select(
        xxhash64("text").alias("text_id"), "label", segments.alias("pieces")
    )
    sentences_df = sentences_df.select(
        "text_id", "label", explode("pieces").alias("sentence")
    )
    sentences_df = sentences_df.withColumn("sentence_id", xxhash64("sentence"))
    candidates_df = checkpoint(sentences_df.filter("label = 1").distinct())
    exploded_words = explode(_distinct_words("sentence")).alias("cue")
    terms_df = candidates_df.dropDuplicates(["sentence_id"]).select(
        "sentence_id", exploded_words
    )
    terms_df = terms_df.withColumn("form", explode(_words_and_stems(array("cue"))))

    scores_df, metrics = checkpoint_with_metrics(
        _term_log_likelihood_ratios(texts_df, terms_df), n_forms=count("*")
    )
    best_cue = F.max(struct("evidence", "cue")).alias("best")
    cues_df = (
        lookup_join(terms_df, scores_df, ["form"], "inner")
        .groupBy("sentence_id")
        .agg(best_cue)
    )
    with_cues_df = candidates_df.join(cues_df, "sentence_id").select(
        "text_id", "sentence", "best.*"
    )
    text_window = Window.partitionBy("text_id")
    threshold = greatest(
        F.max("evidence").over(text_window) / 2, lit(math.log(metrics["n_forms"] + 1))
    )
    is_toxic = (count("*").over(text_window) == 1) | (col("evidence") >= threshold)
    toxic_df = with_cues_df.select(
        "sentence", is_toxic.cast("int").alias("label"), "cue"
    ).filter("label = 1")
    clean_df = sentences_df.filter("label = 0").select("sentence", "label")
    return toxic_df.unionByName(clean_df, allowMissingColumns=True).distinct()


def _sample_per_label(labelled_df: DataFrame, key: str, n: int) -> DataFrame:
    """Sample up to `n` rows per label, taking those with the lowest key hashes."""
    clean_df, toxic_df = (labelled_df.filter(col("label") == label) for label in (0, 1))
    return (
        clean_df.orderBy(xxhash64(key))
        .limit(n)
        .union(toxic_df.orderBy(xxhash64(key)).limit(n))
    )


def _distinct_words(column: str) -> Column:
    return array_distinct(words(col(column), r"\p{L}+"))


def _words_and_stems(listed: Column) -> Column:
    """Return the distinct words and stems of an array of words."""
    return array_union(
        listed, transform(listed, lambda word: word.substr(1, _STEM_LETTERS))
    )


def _term_log_likelihood_ratios(texts_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Return (form, evidence): each word or stem's log-likelihood ratio of insult versus chance.

    A term's toxic count is capped at its number of distinct sentences in `terms_df`, so
    near-duplicate texts contribute little.
    """
    toxic_rate = texts_df.agg(avg("label")).first()[0] or 1.0
    exploded_terms = explode(let(_distinct_words("text"), _words_and_stems)).alias(
        "form"
    )
    text_counts = texts_df.select("label", exploded_terms).groupBy("form")
    text_counts = text_counts.agg(
        F.sum("label").alias("n_toxic"), count("*").alias("n_texts")
    )
    sentence_counts = terms_df.groupBy("form").agg(
        count_distinct("sentence_id").alias("n_sentences")
    )
    capped_count = least(_USES_PER_TEXT * col("n_toxic"), "n_sentences")
    toxic_score = (
        math.log((1 - (1 - toxic_rate) / _CUE_RARITY) / toxic_rate) * capped_count
    )
    clean_score = math.log(_CUE_RARITY) * (col("n_texts") - col("n_toxic"))
    return text_counts.join(sentence_counts, "form").select(
        "form", (toxic_score - clean_score).alias("evidence")
    )


def fit_toxicity_model(
    texts_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the SVM on a bounded sample of sentences from `labelled_texts`, then calibrate it."""
    sample_df = _sample_per_label(
        checkpoint(labelled_sentences(texts_df)), "sentence", config.max_sentences
    )
    sentences = sample_df.toArrow().sort_by("sentence")
    clean, toxic = (sentences.filter(pc.field("label") == label) for label in (0, 1))
    cues = _column_to_strings(toxic, "cue")
    svm_params = fit_window_svm(
        _column_to_strings(clean), cues, config.n_landmarks, config.cost
    )
    return ToxicityModel(*svm_params).calibrated(texts_df, sentences)


def _column_to_strings(sentences: pa.Table, column: str = "sentence") -> list[str]:
    return decode_texts(sentences[column].combine_chunks())


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression using Newton's method."""

    def loss(coefs: np.ndarray) -> float:
        sample_losses = np.logaddexp(0, (1 - 2 * labels) * (features @ coefs))
        return weights @ sample_losses + _CALIBRATION_PENALTY * coefs @ coefs / 2

    coefs, penalty = np.zeros(features.shape[1]), _CALIBRATION_PENALTY * np.eye(
        features.shape[1]
    )
    while True:
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = (weights * (probs - labels)) @ features + penalty @ coefs
        hessian = (features.T * weights * probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs = coefs - step
        if np.abs(step).max() < 1e-6:
            return coefs
