"""Test phrase search and benchmark overlap against brute-force references, using synthetic text."""

from random import Random

from tests.llm import brute_force
from tests.llm.corpora import load_texts
from tests.support import (
    assert_rows,
    get_final_plan,
    collect_rows,
    get_scan_metrics,
    read_stored_rows,
)
from tickertone.llm import positional_index, queries
from tickertone.operators import joins
from tickertone.workspace import ScratchDirectory, checkpoint


def test_contamination_matches_brute_force(spark, on_each_corpus):
    def check(data_dir):
        items = [
            (row["item_id"], row["text"])
            for row in read_stored_rows(data_dir, "benchmark")
        ]
        actual = queries.benchmark_decontamination(spark, data_dir).drop(
            "n_near_matches"
        )
        assert_rows(
            actual, brute_force.compute_contamination(load_texts(data_dir), items)
        )

    on_each_corpus(check)


def test_phrase_and_proximity_search_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0)
    rng, slop = Random(7), 2
    texts = [rng.choices("aaabbcde", k=rng.randrange(60)) for _ in range(30)]
    phrases = [
        [],
        ["a", "never"],
        *[rng.choices("abcde", k=1 + n % 5) for n in range(15)],
    ]
    expected = [
        (
            phrase_id,
            doc_id,
            start,
            len(phrase),
            text[start : start + len(phrase)] == phrase,
        )
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
        if phrase[:1] == [text[start]]
        and all(
            term in text[pos : pos + slop + 1] for pos, term in enumerate(phrase, start)
        )
    ]
    documents = spark.createDataFrame(
        enumerate(map(" ".join, texts)), "doc_id LONG, text STRING"
    )
    postings = checkpoint(positional_index.postings(documents))
    index = positional_index.PositionalIndex(postings, documents)
    phrases_df = spark.createDataFrame(
        enumerate(phrases), "phrase_id INT, terms ARRAY<STRING>"
    )
    assert {row[-1] for row in expected} == {True, False}
    assert_rows(index.search(phrases_df, slop), expected)


def test_lengths_scan_skips_term_postings(spark):
    documents = spark.range(100, numPartitions=1).selectExpr(
        "id doc_id", "repeat('a ', 3000) text"
    )
    with ScratchDirectory(spark) as scratch:
        postings = scratch.table(positional_index.postings(documents))
        lengths = positional_index.PositionalIndex(postings, documents).lengths()
        assert get_scan_metrics(lengths)["numOutputRows"] < postings.count() / 10
        assert_rows(lengths, [(doc_id, 3000) for doc_id in range(100)])


def test_postings_plan_has_no_sort_aggregate_or_shuffle(spark):
    documents = spark.range(100).selectExpr("id doc_id", "repeat('a b ', id) text")
    plan = get_final_plan(positional_index.postings(documents))
    assert not any(operator in plan for operator in ("Sort", "Aggregate", "Exchange"))


def test_postings_handle_edge_case_texts_and_null_or_duplicate_ids(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    cases = [
        (1, None, []),
        (2, "", []),
        (3, " _-\n", []),
        (4, "".join(map(chr, range(129))), ["0123456789", letters, letters, "\x80"]),
        (5, "ÉtÉ, B2B\u00a0x 😀", ["ÉtÉ", "b2b\u00a0x", "😀"]),
        (5, "Up up", ["up", "up"]),
        (None, "down", ["down"]),
    ]
    documents = spark.createDataFrame(
        [case[:2] for case in cases], "doc_id LONG, text STRING"
    )
    expected_rows = [
        (word, doc_id, position)
        for doc_id, _, terms in cases
        for position, word in enumerate([*terms, None])
    ]
    expected = spark.createDataFrame(
        expected_rows, "word STRING, doc_id LONG, position INT"
    ).selectExpr("if(word IS NULL, NULL, xxhash64(word))", "doc_id", "position")
    assert_rows(positional_index.postings(documents), collect_rows(expected))
    assert positional_index.postings(documents.limit(0)).isEmpty()
