"""Tests token counting and packing against the `tokenizers` library, using synthetic texts."""

import math
import os
from collections import defaultdict
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import load_texts
from tests.support import assert_rows, get_final_plan, read_stored_rows
from tickertone.llm import packing, queries, transducer
from tickertone.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from tickertone.llm.token_counts import count_tokens, token_counts

EDGE_CASE_FRAGMENTS = [
    *[
        "'",
        "'s",
        "'r",
        "'re",
        "'l",
        "'LL",
        "''t",
        "e",
        "l",
        "the",
        "ing",
        "aaaa",
        "!",
        "...",
        "12",
    ],
    *[
        " ",
        "\n",
        "\u00a0",
        "\u2003",
        "\x85",
        "\x1c",
        "\0",
        "İ",
        "Σ",
        "ẞ",
        "ǅ",
        "Ⅷ",
        "²",
        "😀",
        "指数",
    ],
    *[
        "\u0301",
        "\u0338",
        "e\u0301",
        "\u1100\u1161",
        "\u212b",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
    *["<|ENDOFTEXT|>", "<|endof", "</w>"],
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)
).map("".join)


def read_tokenizer_definition(filename="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")


@pytest.fixture(scope="module")
def assert_as_library():
    tokenizer = brute_force.load_tokenizer()
    encoder = packing.Encoder(read_tokenizer_definition())
    bpe_transducer = transducer.Transducer(read_tokenizer_definition())

    def check(texts, width=64):
        expected_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert token_counts(bpe_transducer, texts, width).tolist() == list(
            map(len, expected_ids)
        )
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert [
            np.frombuffer(buffer, "<u4").tolist() for buffer in encoded
        ] == expected_ids

    return check


@settings(deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXTS, max_size=30), width=st.integers(1, 9))
def test_tokenization_matches_library_at_any_chunk_width(
    assert_as_library, texts, width
):
    assert_as_library(texts, width)


def test_concatenated_tokens_match_library_when_transition_table_is_full(
    assert_as_library, monkeypatch
):
    monkeypatch.setattr(transducer, "_MAX_TRANSITIONS", 1000)
    rng = Random(1)
    tokens = sorted(
        token.removesuffix("</w>") for token in brute_force.load_tokenizer().get_vocab()
    )
    words = ["".join(rng.choices(tokens, k=3)) for _ in range(5000)]
    assert_as_library([*words, "b" + "a" * 3000, "".join(words[:300]) * 60])


def test_counts_tokens_for_every_row_without_a_shuffle(spark, on_each_corpus):
    def check(corpus_dir):
        rows = read_stored_rows(corpus_dir, "documents")
        counts = brute_force.token_counts(
            {n: row["text"] for n, row in enumerate(rows)}
        )
        actual = queries.token_counts(spark, corpus_dir)
        assert_rows(
            actual, [(row["doc_id"], *rest) for row, (_, *rest) in zip(rows, counts)]
        )
        assert "Exchange" not in get_final_plan(actual)

    on_each_corpus(check)


def test_byte_level_bpe_is_rejected_for_counting_but_supported_for_packing(spark):
    filename = "byte_bpe_50k.json"
    text = "Two  Words\n"
    documents = spark.createDataFrame([(1, text)], "doc_id LONG, text STRING")
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], filename))
    (ids,) = packing.Encoder(read_tokenizer_definition(filename)).encode(
        pa.array([text])
    )
    assert (
        np.frombuffer(ids, "<u4").tolist()
        == brute_force.load_tokenizer(filename).encode(text).ids
    )


def test_packing_matches_library_token_ids_and_minimizes_sequence_count(
    spark, on_each_corpus
):
    def check(corpus_dir):
        packed = queries.best_fit_packing(spark, corpus_dir).toArrow()
        chunks = packed.select(["doc_id", "piece", "start", "length", "ids_crc32"])
        assert_rows(chunks, brute_force.chunk_texts(load_texts(corpus_dir)))
        sequence_lengths = defaultdict(int)
        for chunk in packed.sort_by("offset").to_pylist():
            assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
            sequence_lengths[chunk["sequence_id"]] += chunk["length"]
        assert max(sequence_lengths.values(), default=0) <= 4096
        assert len(sequence_lengths) == math.ceil(sum(sequence_lengths.values()) / 4096)

    on_each_corpus(check)


def test_documents_round_trip_through_sharded_packing(spark, small_corpus):
    documents = spark.read.parquet(f"{small_corpus}/documents.parquet")
    chunks = packing.chunk_documents(documents, capacity=256)
    packed = packing.pack_chunks(chunks, capacity=256, pieces_per_shard=200)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    restored = defaultdict(list)
    for chunk in sorted(packed.drop("ids").collect()):
        sequence = sequences[chunk.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert chunk.offset in sequence.offsets and len(ids) == sequence.n_tokens <= 256
        restored[chunk.doc_id] += ids[chunk.offset : chunk.offset + chunk.length]
    tokenizer = brute_force.load_tokenizer()
    assert restored == {
        i: [*tokenizer.encode(t).ids, 1] for i, t in load_texts(small_corpus).items()
    }


def test_shard_remainders_are_repacked_and_unbounded_search_is_optimal(spark):
    def pack_and_measure_gap(lengths, capacity, **pack_kwargs):
        rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
        chunks = spark.createDataFrame(rows, "doc_id LONG, piece INT, length LONG")
        packed = packing.pack_chunks(chunks, capacity, **pack_kwargs)
        sequence_lengths = defaultdict(int)
        for chunk in packed.toArrow().sort_by("offset").to_pylist():
            assert (
                chunk["offset"]
                == sequence_lengths[chunk["sequence_id"]]
                <= capacity - chunk["length"]
            )
            sequence_lengths[chunk["sequence_id"]] += chunk["length"]
        assert sum(sequence_lengths.values()) == sum(lengths)
        n_sequences, bound = packing.compute_packing_gap(packed, capacity)
        assert n_sequences == len(sequence_lengths)
        return n_sequences - bound

    assert (
        pack_and_measure_gap(
            Random(7).choices(range(1, 20), k=3000), 200, pieces_per_shard=100
        )
        == 0
    )
    assert [
        pack_and_measure_gap([4, 4, 3, 3, 3, 3] * 6, 10, steps_per_item=steps)
        for steps in (0, None)
    ] == [2, 0]


@cache
def fewest_bins(sizes, rooms, capacity):
    if not sizes:
        return len(rooms)
    candidates = [
        (*rooms, capacity),
        *[(*rooms[:i], *rooms[i + 1 :], r) for i, r in enumerate(rooms)],
    ]
    return min(
        fewest_bins(
            sizes[1:], tuple(sorted([*other_bins, free_space - sizes[0]])), capacity
        )
        for *other_bins, free_space in candidates
        if free_space >= sizes[0]
    )


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, n_improved = Random(4), 0
    for _ in range(150):
        sizes = [rng.randint(*rng.choice([(4, 10)] * 5 + [(1, 20)])) for _ in range(9)]
        bins = pack_bins(sizes, 20, steps_per_item=None)
        assert sorted(sum(bins, [])) == list(range(len(sizes)))
        assert all(sum(sizes[i] for i in bin_items) <= 20 for bin_items in bins)
        min_bins = fewest_bins(tuple(sorted(sizes, reverse=True)), (), 20)
        assert lower_bound(sizes, 20) <= len(bins) == min_bins
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 20))
    assert n_improved > 0


def test_zero_search_budget_falls_back_to_best_fit():
    sizes = [4, 4, 3, 3, 3, 3] * 500
    assert (
        len(pack_bins(sizes, 10, steps_per_item=0))
        == len(best_fit_decreasing(sizes, 10))
        > 1000
    )
    assert len(pack_bins(sizes, 10)) == 1000
