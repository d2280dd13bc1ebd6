"""Tests for the filter audit and trie-based deduplication, using synthetic texts."""

import re
from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, repeat, spark_partition_id

from tests.llm import brute_force
from tests.llm.corpora import load_texts
from tests.support import assert_rows, generate_terms, read_stored_rows
from tickertone.llm import queries, text_tries
from tickertone.llm.filter_audit import audit_filters, compute_failure_masks
from tickertone.llm.text_tries import (
    RadixTrie,
    flag_duplicates,
    sample_range_boundaries,
)

LABELS_SCHEMA = "doc_id LONG, quality INT, toxic INT"
SIMILAR_TEXTS = st.lists(st.sampled_from([b"a", b"b", b"\0", b"a" * 30])).map(b"".join)


def find_failed_filters(texts):
    seen, failed_filters = set(), {}
    for doc_id in sorted(texts):
        text = texts[doc_id] or ""
        words = brute_force.words(text)
        conditions = [
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text),
            text in seen,
        ]
        failed_filters[doc_id] = {
            name for name, fails in zip("ABCDE", conditions) if fails
        }
        seen.add(text)
    return failed_filters


def reference_audit(texts, sources, labels):
    failed_filters = find_failed_filters(texts)
    ids_by_source = defaultdict(set)
    rows = []
    total_removed = Counter()
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[index] == 1} for index in (1, 2)
    )
    for doc_id in texts:
        ids_by_source[sources.get(doc_id) or ""].add(doc_id)
    for source, doc_ids in ids_by_source.items():
        for order in map("".join, permutations("ABCDE")):
            remaining = doc_ids
            for step, name in enumerate(order, 1):
                failing = {i for i in doc_ids if name in failed_filters[i]}
                exclusive = {i for i in failing if failed_filters[i] == {name}}
                removed = remaining & failing
                remaining = remaining - failing
                id_sets = (
                    remaining,
                    removed,
                    failing - removed,
                    exclusive,
                    removed & good_ids,
                    removed & toxic_ids,
                )
                rows.append((source, order, step, *map(len, id_sets)))
                total_removed[source, name] += len(removed)
    return [(*row, total_removed[row[0], row[1][row[2] - 1]]) for row in rows]


def test_audit_matches_brute_force_for_every_filter_order(spark, on_each_corpus):
    def check(corpus_dir):
        sources = {
            row["doc_id"]: row.get("source")
            for row in read_stored_rows(corpus_dir, "documents")
        }
        labels = [
            (r["doc_id"], r["quality"], r["toxic"])
            for r in read_stored_rows(corpus_dir, "labels")
        ]
        expected = reference_audit(load_texts(corpus_dir), sources, labels)
        assert_rows(queries.filter_interaction_audit(spark, corpus_dir), expected)

    on_each_corpus(check)


def test_audit_handles_threshold_boundaries_and_cross_source_duplicates(spark):
    terms = generate_terms(100)
    edge_cases = [" ".join(terms[:n]) for n in (49, 50)] + [
        "\v".join(terms[:49]) + "\u00a0x "
    ]
    edge_cases += [" ".join(terms[:n] + terms[: 100 - n]) for n in (64, 65)]
    edge_cases += ["A" + "😀" * n for n in (18, 19)] + ["É" * 9, None, ""]
    texts = dict(enumerate(edge_cases * 3))
    sources = {doc_id: [None, "", "web"][doc_id % 3] for doc_id in texts}
    rows = [(doc_id, text, sources[doc_id], 1, 2) for doc_id, text in texts.items()]
    schema = "doc_id LONG, text STRING, source STRING, part INT, mask INT"
    labels = [(0, 1, 0), (0, 1, 1), (11, None, 1), (99, 1, 1), (None, 1, 1)]
    input_dfs = spark.createDataFrame(rows, schema), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )
    assert_rows(audit_filters(*input_dfs), reference_audit(texts, sources, labels))


def test_audit_supports_custom_conditions(spark):
    rows = [(1, "a", "de"), (2, "a", "de"), (3, "a", "en"), (4, "b", None)]
    documents = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING")
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    audit = audit_filters(documents, labels, {"L": col("lang") != "en"})
    actual = audit.select("filter_order", "step", "kept", "removed", "shapley")
    expected = [
        (order, *rest)
        for order in ("LE", "EL")
        for rest in ((1, 2, 2, 3), (2, 1, 1, 3))
    ]
    assert_rows(actual, expected)
    with pytest.raises(ValueError, match="letters other than E"):
        compute_failure_masks(documents, {"E": lit(True)})


@settings(deadline=None)
@given(st.lists(SIMILAR_TEXTS), st.randoms())
def test_trie_keeps_smallest_id_per_text(texts, rng):
    ids = rng.sample(range(-5, len(texts)), len(texts))
    trie = RadixTrie()
    for text, doc_id in zip(texts, ids):
        trie.insert(text, doc_id)
    min_ids = {text: doc_id for doc_id, text in sorted(zip(ids, texts), reverse=True)}
    assert sorted(trie.firsts()) == sorted(min_ids.values())


def test_hot_key_and_long_common_prefix_do_not_skew_partitions(spark, monkeypatch):
    monkeypatch.setattr(text_tries, "MAX_TASKS", 8)
    rng = Random(2)
    template = "All rights reserved. " * 20
    texts = ["the same"] * 2000 + [
        f"{template}{rng.randrange(1500)}" for _ in range(2000)
    ]
    texts += ["".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(2000)]
    rows = list(zip(rng.sample(range(len(texts)), len(texts)), texts))
    flagged = flag_duplicates(
        spark.createDataFrame(rows, "doc_id LONG, text STRING"), 40_000
    )
    actual = flagged.withColumn("task", spark_partition_id()).collect()

    min_ids = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    assert sorted(row[:2] for row in actual) == sorted(
        (i, i != min_ids[text]) for i, text in rows
    )
    assert max(Counter(row.task for row in actual).values()) < 1.5 * len(rows) / 8


def test_flags_duplicates_across_blocks_within_a_task(spark):
    text = concat(repeat(lit("é"), 400_000), (col("id") % 3).cast("string"))
    documents = spark.range(20, numPartitions=1).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    assert_rows(flag_duplicates(documents, 5 * 2**20), [(n, n >= 3) for n in range(20)])


def test_range_boundaries_extend_past_common_prefixes(spark):
    texts = [f"{letter} text" for letter in "abcdefgh"]
    texts += [f"the start {n} is long" for n in range(8)]
    boundaries = sample_range_boundaries(
        spark.createDataFrame(zip(texts), "text STRING"), 2**20, 4
    )
    assert boundaries == [b"e", b"t", b"the start 4"]
