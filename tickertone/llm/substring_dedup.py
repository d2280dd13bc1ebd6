"""Deduplicate passages using Rabin-Karp hashes of fixed-length word windows.

Every window in the corpus is hashed and grouped by hash. All but the first occurrence in a group
are duplicates, and each document's duplicates are merged into maximal spans. Tasks mark duplicates
locally before the shuffle to limit skew: even a passage found in a third of all documents reaches
its bucket once per text block rather than once per document.

Windows are considered equal when their 96-bit hashes match. For the 10 ** 13 windows of a 100 TB
corpus, the probability of any collision is below 1%.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, flatten, get, size, when

from tickertone.llm.corpus import WHITE_SPACE, WORD, Corpus, nest_rows, let, words
from tickertone.llm.records import Records, by_key_until_settled, make_records
from tickertone.llm.spans import (
    SPAN_DTYPE,
    slice_between_spans,
    merge_spans_by_document,
    with_spans,
)
from tickertone.llm.text_blocks import (
    TextBlock,
    occurrence_counts,
    concat_ranges,
    rolling_hashes,
    run_starts,
    text_blocks,
)

WINDOW_WORDS = 20

# `key` and `check` are independent hashes. `settled` flags a window as a known duplicate.
_WINDOW = np.dtype(
    [
        ("key", "u8"),
        ("check", "u4"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("settled", "?"),
    ]
)
_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
_BYTES_PER_WORD = 6


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove duplicate passages from each text and return (doc_id, text, spans, n_removed).

    A word is removed if it is part of `window` consecutive words that also occur earlier, either
    in a document with a smaller id or at an earlier position in the same document. `spans` holds
    the removed intervals as word offsets. Whitespace between the remaining words is preserved.

    Null texts stay null, and texts shorter than a window are unchanged. Texts of any length are
    processed in full. See `Corpus.of` for how null and duplicate ids are handled. Other columns
    are ignored, and empty input produces an empty result.
    """
    rewritten = _rewrite_texts(Corpus.of(documents), window)
    return rewritten.select("doc_id", "row.text", "spans", "n_removed")


def strip_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate `text` as in `remove_repeated_passages`, preserving all input columns.

    Documents that lose all their words are dropped. Documents that had no words are kept.
    """
    rewritten = _rewrite_texts(Corpus.of(documents), window)
    is_fully_removed = get("spans", 0)["start"].eqNullSafe(0) & (col("row.text") == "")
    return rewritten.filter(~is_fully_removed).select("row.*")


def repeated_spans(corpus: Corpus, window: int = WINDOW_WORDS) -> DataFrame:
    """Return (doc_id, spans) for documents with duplicate windows, as merged word intervals."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    n_windows = corpus.n_bytes / _BYTES_PER_WORD
    windows = Records.read(corpus.texts, text_blocks).map(
        partial(_hash_windows, width=window)
    )
    marked = windows.regroup(
        _WINDOW, by_key_until_settled, n_windows, combine=_mark_duplicate_windows
    )
    return merge_spans_by_document(
        marked.map(partial(_duplicate_window_spans, width=window)), n_windows
    )


def _rewrite_texts(corpus: Corpus, window: int) -> DataFrame:
    df = with_spans(nest_rows(corpus.documents), repeated_spans(corpus, window))
    text = col("row.text")
    segments = let(
        words(text, f"{WHITE_SPACE}*{WORD}{WHITE_SPACE}*"),
        lambda tokens: slice_between_spans(
            col("spans"), size(tokens), partial(F.slice, tokens)
        ),
    )
    deduped = when(col("n_removed") > 0, array_join(flatten(segments), "")).otherwise(
        text
    )
    return df.withColumn("row", col("row").withField("text", deduped))


def _hash_windows(block: TextBlock, width: int) -> np.ndarray:
    tokens = block.words()
    counts = np.maximum(tokens.counts - width + 1, 0)
    positions = concat_ranges(tokens.firsts, counts)
    key, check = (
        rolling_hashes(block.hashes(tokens.starts, tokens.lengths, seed), width, base)[
            positions
        ]
        for seed, base in enumerate(_BASES)
    )
    doc_ids = np.repeat(block.doc_ids, counts)
    return make_records(
        _WINDOW,
        key=key,
        check=check >> 32,
        doc_id=doc_ids,
        start=concat_ranges(0, counts),
    )


def _mark_duplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Mark all but each window's first occurrence as `settled` and zero their unneeded hashes."""
    candidates = np.flatnonzero(
        (occurrence_counts(windows["key"]) > 1) & ~windows["settled"]
    )
    key, check, doc_id, start = (
        windows[name][candidates] for name in _WINDOW.names[:4]
    )
    order = np.lexsort((start, doc_id, check, key))
    dupes = candidates[order[~run_starts(key[order], check[order])]]
    windows["settled"][dupes], windows["key"][dupes], windows["check"][dupes] = (
        True,
        0,
        0,
    )
    return windows


def _duplicate_window_spans(windows: np.ndarray, width: int) -> np.ndarray:
    dupes = windows.compress(windows["settled"])
    starts = dupes["start"]
    return make_records(
        SPAN_DTYPE, doc_id=dupes["doc_id"], start=starts, end=starts + width
    )
