"""Twelve language-agnostic statistics that describe the surface features of a document."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickertone.llm.corpus import text_or_empty
from tickertone.llm.text_blocks import (
    TextBlock,
    occurrence_counts,
    concat_ranges,
    rolling_hashes,
    mix64,
    text_blocks,
)

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:?",
    "symbols": "#*$%&|<>!^~=_\\{}[]",
}
STATISTICS = (
    "log_words",
    "log_word_bytes",
    "log_line_words",
    "repeated_words",
    "doubled_words",
    "repeated_phrases",
    "repeated_lines",
    "long_words",
    *_BYTE_CLASSES,
)

_PHRASE_WORDS = 3
_LONG_WORD_BYTES = 20
_HASH_BASE = 0xD1342543DE82EF95


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Return (doc_id, statistics) with the `STATISTICS` of each full text, treating null as empty."""

    def compute_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.record_batch(
                {
                    "doc_id": block.ids,
                    "statistics": to_list_array(_compute_block_statistics(block)),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(compute_batches, "doc_id LONG, statistics ARRAY<DOUBLE>")


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(statistics: pa.Array) -> np.ndarray:
    """Convert the `statistics` column from `compute_document_statistics` to a matrix."""
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_block_statistics(block: TextBlock) -> np.ndarray:
    words = block.words()
    doc_indices = np.arange(len(block.ids))

    def mean_per_doc(values: np.ndarray, item_docs: np.ndarray) -> np.ndarray:
        counts = np.bincount(item_docs, minlength=len(doc_indices))
        return np.bincount(item_docs, values, len(doc_indices)) / np.maximum(counts, 1)

    def duplicate_ratio(hashes: np.ndarray, item_docs: np.ndarray) -> np.ndarray:
        """Return the fraction of items that repeat an earlier item in the same document."""
        return mean_per_doc(
            1 - 1 / occurrence_counts(hashes + mix64(doc_indices)[item_docs]), item_docs
        )

    word_hashes = block.hashes(words.starts, words.lengths)
    word_docs = np.repeat(doc_indices, words.counts)
    is_same_doc = word_docs[1:] == word_docs[:-1]
    n_phrases = np.maximum(words.counts - _PHRASE_WORDS + 1, 0)
    phrase_hashes = rolling_hashes(word_hashes, _PHRASE_WORDS, _HASH_BASE)[
        concat_ranges(words.firsts, n_phrases)
    ]

    newlines = np.flatnonzero(block.data == ord("\n"))
    line_starts = np.sort(np.append(block.bounds[:-1], newlines + 1))
    line_bytes = np.sort(np.append(block.bounds[1:], newlines)) - line_starts
    line_starts = line_starts[line_bytes > 0]
    line_bytes = line_bytes[line_bytes > 0]
    line_docs = np.searchsorted(block.bounds, line_starts, side="right") - 1
    n_lines = np.maximum(np.bincount(line_docs, minlength=len(doc_indices)), 1)

    class_ratios = []
    for characters in _BYTE_CLASSES.values():
        class_mask = block.data.tobytes().translate(
            bytes(chr(b) in characters for b in range(256))
        )
        cumulative_counts = np.searchsorted(
            np.flatnonzero(np.frombuffer(class_mask, bool)), block.bounds
        )
        class_ratios.append(
            np.diff(cumulative_counts) / np.maximum(np.diff(block.bounds), 1)
        )

    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(mean_per_doc(words.lengths, word_docs)),
            np.log1p(words.counts / n_lines),
            duplicate_ratio(word_hashes, word_docs),
            mean_per_doc(
                (word_hashes[1:] == word_hashes[:-1])[is_same_doc],
                word_docs[1:][is_same_doc],
            ),
            duplicate_ratio(phrase_hashes, np.repeat(doc_indices, n_phrases)),
            duplicate_ratio(block.hashes(line_starts, line_bytes), line_docs),
            mean_per_doc(words.lengths > _LONG_WORD_BYTES, word_docs),
            *class_ratios,
        ]
    )
