"""Extractive summarization: select the most representative sentences of each article."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    crc32,
    explode,
    get,
    lit,
    log,
    nullif,
    split,
    transform,
    when,
)

from tickertone.functions.arrow_text import tokenize_batch
from tickertone.functions.text import collapse_space, is_blank, tokens

# Terms are hashed into buckets by CRC-32, which caps the broadcast at 16 MB.
TERM_HASH_BUCKETS = 2**22

_SENTENCE_BREAK = r""" (?<=[.!?]["'”’)]? )(?=["'“‘(]?[\p{Lu}\d])"""


def summarize(corpus: DataFrame, n_sentences: int = 2) -> DataFrame:
    """Return (article_id, dt, href, summary) per article; `summary` is null if it has no text.

    Sentences are scored by how often their terms recur in the rest of the article, weighted by
    inverse document frequency, with a small boost for appearing early. Terms in a selected
    sentence are then zeroed out to reduce redundancy. Sentences are selected from the full body
    and returned untruncated, in their original order. Articles without a body fall back to the
    synopsis.
    """
    source = when(is_blank(col("news")), col("synopsis")).otherwise(col("news"))
    texts = corpus.select(
        "article_id", "dt", "href", coalesce(source, lit("")).alias("text")
    )
    idf_broadcast = corpus.sparkSession.sparkContext.broadcast(_idf_weights(texts))

    @arrow_udf("ARRAY<INT>")
    def select_sentence_indices(articles: pa.Array) -> pa.Array:
        return _top_sentence_indices(articles, idf_broadcast.value, n_sentences)

    selected = transform(array_distinct("places"), lambda idx: get("sentences", idx))
    summary = nullif(array_join(selected, " "), lit(""))
    return (
        texts.withColumn(
            "sentences", split(collapse_space(col("text")), _SENTENCE_BREAK)
        )
        .withColumn("places", select_sentence_indices("sentences"))
        .select("article_id", "dt", "href", summary.alias("summary"))
    )


def _idf_weights(texts: DataFrame) -> np.ndarray:
    """Compute the inverse document frequency of each term hash bucket, scaled to [0, 1]."""
    n_texts = texts.count() + 1
    buckets = transform(
        array_distinct(tokens(col("text"))), lambda t: crc32(t) % TERM_HASH_BUCKETS
    )
    doc_freqs = (
        texts.select(explode(array_distinct(buckets)).alias("slot"))
        .groupBy("slot")
        .count()
    )
    idf = log(n_texts / col("count")) / log(lit(n_texts))
    idf_table = doc_freqs.select("slot", idf.alias("weight")).toArrow()
    weights = np.ones(TERM_HASH_BUCKETS, np.float32)
    weights[idf_table["slot"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _top_sentence_indices(
    articles: pa.ListArray, weights: np.ndarray, n_sentences: int
) -> pa.Array:
    """Return the sorted indices of the selected sentences for each article (a sentence list)."""
    article_idx = pc.list_parent_indices(articles).to_numpy()
    offsets = np.searchsorted(article_idx, np.arange(len(articles)))
    position = np.arange(len(article_idx)) - offsets[article_idx]

    # Group the (sentence, term) pairs by (article, term) to count the sentences with each term.
    sentence_idx, term_idx, idf = _sentence_term_pairs(articles.flatten(), weights)
    _, article_term_idx, term_freqs = np.unique(
        article_idx[sentence_idx] * len(idf) + term_idx,
        return_inverse=True,
        return_counts=True,
    )
    salience = np.log(term_freqs[article_term_idx] + 0.1) * idf[term_idx]
    scale = (1 + 1 / (position + 1)) / np.sqrt(
        1 + np.bincount(sentence_idx, minlength=len(position))
    )

    selected = []
    for _ in range(n_sentences):
        scores = scale * np.bincount(sentence_idx, salience, len(position))
        best_idx = np.lexsort((-scores, article_idx))[offsets]
        salience[
            np.isin(article_term_idx, article_term_idx[np.isin(sentence_idx, best_idx)])
        ] = 0
        selected.append(position[best_idx])
    return pa.array(np.sort(np.column_stack(selected)).tolist(), pa.list_(pa.int32()))


def _sentence_term_pairs(
    sentences: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (sentence, term) pairs as two index arrays, plus each term's weight."""
    words, sentence_idx = tokenize_batch(sentences)
    is_word = pc.not_equal(words, "")
    terms = words.filter(is_word).dictionary_encode()
    n_terms = len(terms.dictionary)
    pairs = pc.unique(
        sentence_idx.filter(is_word).to_numpy() * n_terms + terms.indices.to_numpy()
    )
    hashes = map(zlib.crc32, terms.dictionary.cast(pa.binary()).to_pylist())
    buckets = np.fromiter(hashes, np.int64, n_terms) % TERM_HASH_BUCKETS
    return *np.divmod(pairs.to_numpy(), n_terms), weights[buckets]
