"""Test substring and suffix array deduplication and their record shuffle, using synthetic text."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import random_words, load_texts
from tests.support import assert_rows
from tickertone.llm import queries, records, substring_dedup, suffix_dedup
from tickertone.llm.suffix_sort import suffix_array
from tickertone.llm.text_blocks import text_block


def make_documents_df(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING")


def test_substring_dedup_matches_brute_force(spark, on_each_corpus):
    def check(data_dir):
        expected = brute_force.substring_dedup(load_texts(data_dir))
        assert_rows(queries.substring_dedup(spark, data_dir), expected)

    on_each_corpus(check)


def test_suffix_array_dedup_matches_brute_force(spark, on_each_corpus):
    def check(data_dir):
        expected = brute_force.suffix_dedup(load_texts(data_dir))
        assert_rows(queries.suffix_array_dedup(spark, data_dir), expected)

    on_each_corpus(check)


def test_substring_dedup_preserves_whitespace_in_remaining_text(spark):
    texts = {
        1: "a b c",
        2: "\tx\n\na b  c y\n z ",
        3: None,
        4: "q q q q q",
        5: " a\tb c ",
    }
    actual = substring_dedup.remove_repeated_passages(
        make_documents_df(spark, texts), window=3
    )
    assert_rows(
        actual.select("doc_id", "text", "spans.start", "spans.end"),
        [
            (1, "a b c", [], []),
            (2, "\tx\n\ny\n z ", [1], [4]),
            (3, None, [], []),
            (4, "q ", [1], [5]),
            (5, "", [0], [3]),
        ],
    )
    deduped_df = substring_dedup.strip_repeated_passages(
        make_documents_df(spark, texts | {6: ""}), window=3
    )
    assert_rows(deduped_df.select("doc_id"), zip([1, 2, 3, 4, 6]))


def test_dedup_matches_brute_force_with_multiple_shuffles_and_split_anchors(
    spark, monkeypatch
):
    monkeypatch.setattr(records, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(records, "MAX_TASKS", 2)
    rng = Random(5)
    ids = rng.sample(range(1000), 80)
    texts = {i: "".join(rng.choices("ab \0", k=rng.randrange(300))) for i in ids}
    documents = make_documents_df(spark, texts)

    byte_deduped_df = suffix_dedup.remove_repeated_bytes(
        documents, length=9, max_anchor_count=30
    )
    digests = byte_deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "sha2(kept, 256)"
    )
    assert_rows(digests, brute_force.suffix_dedup(texts, 9))

    word_deduped_df = substring_dedup.remove_repeated_passages(documents, window=3)
    expected = [
        (row[0], row[2], row[4]) for row in brute_force.substring_dedup(texts, 3)
    ]
    assert_rows(
        word_deduped_df.selectExpr("doc_id", "n_removed", "size(spans)"), expected
    )


@pytest.mark.parametrize(("room", "least_listed"), [(100, 4), (40, 32), (10, 64)])
def test_frequent_key_overflow_causes_no_false_positives(
    spark, monkeypatch, room, least_listed
):
    monkeypatch.setattr(records, "MAX_FREQUENT_KEYS", room)
    # All keys map to the same slot, and the key at index n occurs n times.
    keys = np.arange(64, dtype=np.uint64) << 58
    counts = np.arange(64)
    blocks = records.Records(
        spark.range(1, numPartitions=1), lambda _: [np.repeat(keys, counts)]
    )
    actual = records.FrequentKeys.among(blocks, 4).magnitude(keys)
    assert actual.tolist() == [
        n.bit_length() - 1 if n >= least_listed else 0 for n in range(64)
    ]


def test_hot_passage_is_deduplicated_before_shuffle():
    text = " ".join(random_words(Random(1), 50))
    block = text_block(pa.record_batch({"doc_id": range(500), "text": [text] * 500}))
    windows = substring_dedup._mark_duplicate_windows(
        substring_dedup._hash_windows(block, 20)
    )
    assert windows["doc_id"][~windows["settled"]].tolist() == [0] * 31
    assert len(set(records.by_key_until_settled(windows))) == 31 + 499


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2), st.lists(st.integers(0, 2), min_size=6, max_size=6)
        )
    )
)
def test_suffix_array_returns_sort_order_and_lcp_array(rows):
    rows.sort(key=lambda row: row[0])
    suffixes = np.array([suffix for _, suffix in rows], np.uint8).reshape(-1, 6)
    order, lcp = suffix_array(suffixes, np.array([group for group, _ in rows]))
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)
    for prev, curr, prefix_length in zip(order, order[1:], lcp[1:]):
        matches = [*(suffixes[prev] == suffixes[curr]), False]
        assert prefix_length == (
            matches.index(False) if rows[prev][0] == rows[curr][0] else -1
        )


def test_suffix_array_detects_hash_collision_and_retries_with_next_base():
    # With base 1, a prefix hashes to the sum of its bytes, so these three suffixes collide.
    suffixes = np.array([[3, 1], [2, 2], [1, 3]], np.uint8)
    groups = np.zeros(3)
    with pytest.raises(ArithmeticError):
        suffix_array(suffixes, groups, bases=[1])
    order, lcp = suffix_array(suffixes, groups, bases=[1, 257])
    assert (order.tolist(), lcp.tolist()) == ([2, 1, 0], [-1, 0, 0])
