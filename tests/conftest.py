"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests import awkward
from tests.support import write_tables
from tickertone.models import pretrained
from tickertone.session import overriding, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # A fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def n_texts_scored(tmp_path, monkeypatch):
    """Return a callable that counts the texts sent to pretrained models so far in this test."""
    original_classifier = pretrained.WindowedClassifier
    call_log = tmp_path / "calls"

    def make_counting_classifier(*args):
        classify = original_classifier(*args)

        def count_and_classify(texts):
            with call_log.open("a") as log:
                log.write("." * len(texts))
            return classify(texts)

        return count_and_classify

    monkeypatch.setattr(pretrained, "WindowedClassifier", make_counting_classifier)
    return lambda: len(call_log.read_text())


@pytest.fixture
def many_partitions(spark):
    """Keep small inputs spread across many partitions to simulate a large dataset."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, conf_overrides):
        yield
