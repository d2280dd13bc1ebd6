"""Shared data directory fixtures for the corpus tests."""

import os
from functools import partial

import pytest

from tests.llm.corpora import build_edge_case_tables, write_corpus
from tickertone.session import run_concurrently


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), **build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def small_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def on_each_corpus(spark, small_corpus, odd_corpus, empty_corpus):
    """Return a helper that runs a check concurrently on the sample, edge-case and empty corpora."""
    data_dirs = small_corpus, odd_corpus, empty_corpus
    return lambda check: run_concurrently(
        spark, *[partial(check, path) for path in data_dirs]
    )
