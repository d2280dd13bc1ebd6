"""Tests that the Jaccard similarity join has no false negatives or positives, using synthetic texts."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import random_words, load_texts
from tests.support import assert_rows
from tickertone.llm import jaccard_join, queries
from tickertone.llm.jaccard_join import near_duplicate_groups, find_similar_classes
from tickertone.llm.prefix_signatures import PrefixScheme

# Frequency thresholds low enough for small inputs to contain tokens of every class.
LOW_CLASS_THRESHOLDS = (4, 12)


@pytest.fixture(scope="module")
def drifting_texts():
    """Generate texts by successive small edits, so the similarity graph has chains, not just stars."""
    rng = Random(2)
    versions = [random_words(rng, n) for n in (8, 20, 40, 70, 140)]
    for _ in range(250):
        edited = list(rng.choice(versions))
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(3)] = random_words(rng, rng.randrange(3))
        versions.append(edited)
    sampled = rng.sample(versions, 170)
    return dict(zip(rng.sample(range(1000), len(sampled)), map(" ".join, sampled)))


def test_groups_match_brute_force(spark, on_each_corpus):
    def check(corpus_dir):
        expected = brute_force.find_near_duplicate_groups(load_texts(corpus_dir))
        assert_rows(
            queries.ngram_jaccard_join(spark, corpus_dir).drop("class_id"), expected
        )

    on_each_corpus(check)


def test_grouping_is_transitive_and_threshold_is_inclusive(spark, drifting_texts):
    texts = drifting_texts | {1010 - n: " ".join("abcdefghi"[:n]) for n in (9, 8, 7)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING")
    groups = near_duplicate_groups(
        documents, scheme=PrefixScheme(80, LOW_CLASS_THRESHOLDS)
    )
    expected = brute_force.find_near_duplicate_groups(texts)
    assert expected[-3:] == [(1001, 5, 1001), (1002, 4, 1001), (1003, 3, 1003)]
    assert_rows(groups.drop("class_id"), expected)


def test_finds_all_similar_pairs_with_rounded_frequencies(
    spark, drifting_texts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "MAX_COUNTED_FREQUENCY", 8)
    documents = spark.createDataFrame(
        list(drifting_texts.items()), "doc_id LONG, text STRING"
    )
    members, similar_pairs = find_similar_classes(
        documents, 3, PrefixScheme(65, LOW_CLASS_THRESHOLDS)
    )
    shingles = {
        i: brute_force.build_shingles(text, 3) for i, text in drifting_texts.items()
    }
    class_ids = {
        i: min(j for j in shingles if shingles[j] == shingles[i]) for i in shingles
    }
    assert_rows(members, class_ids.items())
    expected = brute_force.links(
        {i: drifting_texts[i] for i in class_ids.values()}, 3, 65
    )
    assert_rows(
        similar_pairs, [(*pair, similarity) for pair, similarity in expected.items()]
    )


def test_few_candidates_reach_verification_for_templated_texts(spark, monkeypatch):
    def overlaps_spy(batches):
        return original_overlaps(
            n_fetched.add(len(batch)) or batch for batch in batches
        )

    original_overlaps = jaccard_join._overlaps
    n_fetched = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(jaccard_join, "_overlaps", overlaps_spy)
    rng = Random(3)
    paragraphs = [" ".join(random_words(rng, 60)) for _ in range(30)]
    texts = {n: "\n".join(rng.sample(paragraphs, 10)) for n in range(300)}
    texts |= {-n: f"{texts[n]} and more" for n in range(1, 6)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING")
    groups = near_duplicate_groups(documents).drop("class_id")
    assert_rows(groups, brute_force.find_near_duplicate_groups(texts))
    assert 5 <= n_fetched.value < 0.001 * len(texts) ** 2 / 2


@pytest.mark.parametrize("percent", [30, 50, 80, 95, 100])
@pytest.mark.parametrize("n_tokens", [4, 12, 40, 150])
def test_similar_sets_share_a_signature_within_size_bounds(percent, n_tokens):
    rng = Random(percent)
    scheme = PrefixScheme(percent, LOW_CLASS_THRESHOLDS)
    vocabulary = sorted(
        (rng.choice([2, 5, 20]), rng.getrandbits(64)) for _ in range(n_tokens)
    )
    sample_rates = [rng.uniform(percent / 120, 1.02) for _ in range(60)]
    sets = [
        subset
        for p in sample_rates
        if (subset := [t for t in vocabulary if rng.random() < p])
    ] * 2
    sizes = np.array([len(tokens) for tokens in sets])
    frequencies, tokens = np.array(sum(sets, []), np.uint64).T
    size_bounds = defaultdict(dict)
    postings = scheme.signatures(sizes, sizes, tokens, scheme.classes(frequencies))
    for set_id, signature, size_bound in zip(*postings):
        size_bounds[set_id][signature] = size_bound

    for a, b in combinations(range(len(sets)), 2):
        if 100 * len({*sets[a]} & {*sets[b]}) >= percent * len({*sets[a], *sets[b]}):
            shared = size_bounds[a].keys() & size_bounds[b].keys()
            assert any(
                size_bounds[a][s] >= sizes[b] and size_bounds[b][s] >= sizes[a]
                for s in shared
            )


def test_singleton_tokens_count_toward_prefix_length():
    tokens = np.arange(1, 83, dtype=np.uint64)
    _, _, size_bounds = PrefixScheme().signatures(
        np.array([100]), np.array([82]), tokens, np.ones(82)
    )
    assert sorted(size_bounds) == [80, 82, 84]


def test_token_combinations_shorten_posting_lists_of_frequent_tokens():
    rng = Random(1)
    scheme = PrefixScheme()
    sizes = np.full(300, 100)
    vocabulary = [rng.getrandbits(64) for _ in range(1000)]
    tokens = np.array(
        [sorted(rng.sample(vocabulary, 100)) for _ in sizes], np.uint64
    ).ravel()
    max_list_lengths = []
    for k in (1, 2, 3):
        _, signatures, _ = scheme.signatures(
            sizes, sizes, tokens, np.full(len(tokens), k)
        )
        assert len(signatures) < len(tokens)
        max_list_lengths.append(max(Counter(signatures).values()))
    assert max_list_lengths[0] > 3 * max_list_lengths[1] > 3 * max_list_lengths[2]
