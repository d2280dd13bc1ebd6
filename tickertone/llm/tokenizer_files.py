"""Helpers to load a tokenizer definition and broadcast it to the executors."""

import os
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from tickertone.sources.files import local_path

WORD_BPE = "word_bpe_49k.json"

Built = TypeVar("Built")


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read a `tokenizers` JSON file, defaulting to `WORD_BPE` in the `TOKENIZER_DIR` directory.

    Local paths are read on the driver and all others through Spark, so executors need no copy.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)
    if (local_file := local_path(path)) is not None:
        return local_file.read_text(encoding="utf-8")
    return spark.read.text(path, wholetext=True).first()[0]


def cache_per_worker(
    spark: SparkSession, definition: str, factory: Callable[[str], Built]
) -> Callable[[], Built]:
    """Return a getter that tasks call to lazily build and cache `factory(definition)`.

    The result is cached in a broadcast value, which each worker reuses across the tasks of a job.
    """
    cache_bc = spark.sparkContext.broadcast({"definition": definition})

    def get_or_build() -> Built:
        if "built" not in cache_bc.value:
            cache_bc.value["built"] = factory(cache_bc.value["definition"])
        return cache_bc.value["built"]

    return get_or_build
