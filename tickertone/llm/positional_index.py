"""A positional inverted index stored as a table, with phrase and proximity search.

The index is sharded by document, as in a search engine: each task indexes its own texts, so the
build needs no shuffle, and the posting list of a very frequent term is spread over all shards.

A search starts from the posting list of each phrase's rarest term, shifted back by that term's
offset. It looks up the second rarest term only in those documents and intersects the two lists. The
few remaining candidates are verified against their texts. A search therefore scans the postings
twice: once for term frequencies, and once for the posting lists of the rare terms.

Terms are stored as 64-bit hashes. A false positive would require a hash collision between a phrase
term and the document term at the corresponding position.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tickertone.functions.text import ascii_lower
from tickertone.llm.corpus import text_or_empty, words
from tickertone.operators.columns import with_column_once
from tickertone.operators.joins import filter_by_ids, lookup_join
from tickertone.workspace import checkpoint

# A term consists of digits, ASCII letters and non-ASCII characters. Separators are enumerated
# because Java's regex engine tests a character list in one step, but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
TERM = f"[^{_SEPARATORS}]+"


def extract_terms(text: Column) -> Column:
    """Tokenize text into ordered, ASCII-lowercased terms. Null yields an empty array."""
    return words(coalesce(ascii_lower(text), lit("")), TERM)


def postings(texts: DataFrame) -> DataFrame:
    """Return (term, doc_id, position) for every term occurrence in (doc_id, text).

    Postings are emitted unsorted, so a task holds the terms of one text at a time. Sorting would
    not reduce I/O for a search with many phrases, as its hashed terms are scattered across a shard.

    A posting with a null term marks the end of each text. These markers are computed in separate
    shards, so document lengths can be read without scanning the other postings.
    """
    tokens = texts.select(
        "doc_id", posexplode(extract_terms(col("text"))).alias("position", "word")
    )
    term_postings = tokens.select(xxhash64("word").alias("term"), "doc_id", "position")
    end_markers = texts.select(
        "doc_id", size(words(text_or_empty(), TERM)).alias("position")
    )
    return term_postings.unionByName(end_markers, allowMissingColumns=True)


@dataclass(frozen=True)
class PositionalIndex:
    """A search index over the stored `postings` of `texts`, reusable across searches."""

    postings: DataFrame
    texts: DataFrame

    def lengths(self) -> DataFrame:
        """Return (doc_id, n_words) for every document."""
        end_markers = self.postings.filter(col("term").isNull())
        return end_markers.select(
            "doc_id", col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return (phrase_id, doc_id, start, length, exact) for every match of (phrase_id, terms).

        A phrase matches at `start` if its first term occurs there, and every other term occurs at
        its own offset or up to `slop` positions later, which allows for inserted words. `exact`
        flags matches with every term at its own offset. Phrase ids must be unique, and an empty
        phrase matches nothing.
        """
        if slop < 0:
            raise ValueError("The slop cannot be negative")
        phrases = checkpoint(
            phrases.select("phrase_id", _hash_terms(col("terms")).alias("phrase"))
        )
        candidates = checkpoint(self._intersected(self._rarest_pairs(phrases), slop))
        texts = filter_by_ids(
            self.texts, candidates.select("doc_id").distinct(), "doc_id"
        )
        texts = texts.select(
            "doc_id", _hash_terms(extract_terms(col("text"))).alias("text")
        )

        length = size("phrase")
        window = col("stretch")
        joined = lookup_join(
            lookup_join(candidates, phrases, ["phrase_id"]), texts, ["doc_id"]
        ).select(
            "phrase_id", "doc_id", "phrase", "text", explode("starts").alias("start")
        )
        window_expr = F.slice("text", col("start") + 1, length + slop)
        joined = with_column_once(joined, "stretch", window_expr).withColumn(
            "length", length
        )
        within_slop = transform(
            "phrase",
            lambda term, offset: array_contains(
                F.slice(window, offset + 1, slop + 1), term
            ),
        )
        is_match = (get(window, 0) == get("phrase", 0)) & array_min(within_slop)
        is_exact = (F.slice(window, 1, length) == col("phrase")).alias("exact")
        return joined.filter(is_match).select(
            "phrase_id", "doc_id", "start", "length", is_exact
        )

    def _rarest_pairs(self, phrases: DataFrame) -> DataFrame:
        """Return (phrase_id, rarest, second): each phrase's two rarest terms and their offsets.

        A single-term phrase uses that term twice. Phrases with an unindexed term are dropped.
        """
        phrase_terms = phrases.select(
            "phrase_id", posexplode("phrase").alias("offset", "term")
        )
        term_postings = filter_by_ids(
            self.postings, phrase_terms.select("term").distinct(), "term"
        )
        term_counts = lookup_join(
            phrase_terms, term_postings.groupBy("term").count(), ["term"]
        )
        by_frequency = sort_array(collect_list(struct("count", "term", "offset")))
        ranked = term_counts.groupBy("phrase_id").agg(by_frequency.alias("slots"))
        rarest = get("slots", 0)
        pair = rarest.alias("rarest"), coalesce(get("slots", 1), rarest).alias("second")
        return checkpoint(
            ranked.filter(rarest["count"].isNotNull()).select("phrase_id", *pair)
        )

    def _intersected(self, pairs: DataFrame, slop: int) -> DataFrame:
        """Intersect both terms' offset-adjusted posting lists into (phrase_id, doc_id, starts)."""

        def get_starts(term_col: str) -> Column:
            offset = col(f"{term_col}.offset")
            shifted = transform(
                "positions", lambda pos: sequence(pos - offset - slop, pos - offset)
            )
            return flatten(shifted)

        rare_terms = pairs.select(
            explode(array("rarest.term", "second.term")).alias("term")
        )
        grouped = filter_by_ids(self.postings, rare_terms.distinct(), "term").groupBy(
            "term", "doc_id"
        )
        posting_lists = checkpoint(
            grouped.agg(collect_list("position").alias("positions"))
        )
        candidates = lookup_join(
            posting_lists, pairs.select("*", "rarest.term"), ["term"], "inner"
        ).select(
            "phrase_id",
            "doc_id",
            "second",
            "second.term",
            get_starts("rarest").alias("starts"),
        )
        starts = F.filter(
            array_intersect("starts", get_starts("second")), lambda start: start >= 0
        )
        joined = lookup_join(
            candidates, posting_lists, ["term", "doc_id"], "inner"
        ).withColumn("starts", starts)
        return joined.select("phrase_id", "doc_id", "starts").filter(
            array_size("starts") > 0
        )


def _hash_terms(terms: Column) -> Column:
    return transform(terms, lambda term: xxhash64(term))
