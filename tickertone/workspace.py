"""Utilities for the cluster's shared directory, used for checkpoints and as the default output location."""

import tempfile
import uuid
from posixpath import normpath
from typing import Any, Self
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickertone.session import overriding

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    A single machine may fall back on a temporary folder. A cluster must name one that outlives
    its executors.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or normpath(urlsplit(configured_dir).path) not in unquote(current_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickertone-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if provided, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return `df` and an attached `Observation` that collects `metrics` during the next action."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *metric_cols), observation


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and collect aggregate metrics in the same pass."""
    df, observation = observe_metrics(df, **metrics)
    return checkpoint(df), observation.get


class ScratchDirectory:
    """A temporary directory for a job's intermediate tables, deleted when the `with` block exits.

    Any result needed afterwards must be checkpointed or written out before the block exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize `df` as Parquet to truncate its lineage, and clean up upstream shuffle files.

        Iterative self-joins need this. A checkpoint retains the optimizer's size estimate, which
        each self-join squares until query planning stalls, whereas a table reports its actual size.
        `df` may come from any Spark session; the result belongs to this directory's session.
        """
        path = f"{self._path}/{uuid.uuid4().hex}"
        with overriding(df.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
            df.write.parquet(
                path, partitionBy=list(partition_by) or None, compression="zstd"
            )
        return self._spark.read.schema(df.schema).parquet(path)
