"""Detect benchmark contamination in training documents using a positional index.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    transform,
    unhex,
)

from tickertone.llm.corpus import Corpus, let
from tickertone.llm.positional_index import PositionalIndex, postings, extract_terms
from tickertone.operators.joins import lookup_join
from tickertone.workspace import ScratchDirectory, checkpoint


@dataclass(frozen=True)
class OverlapConfig:
    """N-gram overlap thresholds for contamination detection.

    A document is contaminated if exact matches of benchmark n-grams cover at least one word and at
    least `percent` percent of its words. N-grams are `window` words long; a shorter item is a single
    n-gram. Near matches with up to `slop` inserted words are reported but do not affect the flag.
    """

    window: int = 13
    percent: int = 5
    slop: int = 2


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids, n_near_matches, contaminated) for every document.

    `benchmark` has columns (item_id, text). `n_hit` counts each matched word once, even if several
    n-grams cover it. `item_ids` is the sorted list of items with an exact n-gram match.

    Null and blank texts in either table have no words and match nothing. Texts are never truncated.
    Duplicate item rows count once. Items with a null id count towards `n_hit` but are not listed.
    Null and duplicate document ids are handled by `Corpus.of`, and other columns are ignored.
    An empty corpus returns no rows; an empty benchmark flags no documents.
    """
    return _build_contamination_report(Corpus.of(documents), benchmark, config)


def drop_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(slop=0),
) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the rest unchanged."""
    corpus = Corpus.of(documents)
    return corpus.without(
        _build_contamination_report(corpus, benchmark, config).filter("contaminated")
    )


def extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return (item_id, phrase_id, terms) for the distinct n-grams of each benchmark item."""
    if ngram_size < 1:
        raise ValueError("A window needs at least one word")
    ngrams = let(
        extract_terms(col("text")),
        lambda terms: transform(
            sequence(lit(1), greatest(size(terms) - ngram_size + 1, lit(1))),
            lambda start: F.slice(terms, start, ngram_size),
        ),
    )
    exploded_df = benchmark.select("item_id", explode(ngrams).alias("terms"))
    phrase_id = unhex(md5(array_join("terms", " "))).alias("phrase_id")
    return (
        exploded_df.filter(size("terms") > 0)
        .distinct()
        .select("item_id", phrase_id, "terms")
    )


def _build_contamination_report(
    corpus: Corpus, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    with ScratchDirectory(benchmark.sparkSession) as scratch:
        index = PositionalIndex(scratch.table(postings(corpus.texts)), corpus.texts)
        return checkpoint(find_contamination_in_index(index, benchmark, config))


def find_contamination_in_index(
    index: PositionalIndex,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Build the `find_contamination` report from a stored positional index."""
    ngrams = checkpoint(extract_benchmark_ngrams(benchmark, config.window))
    matches = checkpoint(index.search(ngrams.drop("item_id").distinct(), config.slop))
    exact_matches = matches.filter("exact")

    phrase_items = ngrams.select("phrase_id", "item_id")
    item_matches = lookup_join(
        exact_matches.select("doc_id", "phrase_id").distinct(),
        phrase_items,
        ["phrase_id"],
        "inner",
    )
    items = item_matches.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    near_match_counts = (
        matches.filter("NOT exact")
        .groupBy("doc_id")
        .agg(count("*").alias("n_near_matches"))
    )

    report = index.lengths()
    for doc_stats in (_count_covered_words(exact_matches), items, near_match_counts):
        report = report.join(doc_stats, "doc_id", "left")
    n_hit = col("n_hit")
    return report.fillna(0, ["n_hit", "n_near_matches"]).withColumns(
        {
            "item_ids": coalesce(
                "item_ids", array().cast(items.schema["item_ids"].dataType)
            ),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= config.percent * col("n_words")),
        }
    )


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """Return (doc_id, n_hit): the number of words covered by matches, counting overlaps once."""
    end = F.max(col("start") + col("length")).alias("end")
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    n_new_words = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_rows)), lit(0)
    )
    longest_spans = (
        matches.groupBy("doc_id", "start").agg(end).withColumn("added", n_new_words)
    )
    return longest_spans.groupBy("doc_id").agg(F.sum("added").alias("n_hit"))
