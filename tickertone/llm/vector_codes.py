"""Product quantization (Jegou et al., 2011): encode a vector as one byte per subvector.

Each subspace has a codebook, which `resident_lloyd` trains on all vectors.
All arithmetic is on integers, so the result does not depend on how the rows are partitioned.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    count,
    floor,
    forall,
    lit,
    size,
    transform,
)

from tickertone.llm.resident_lloyd import (
    COMPONENTS_PER_TASK,
    MAX_TASKS,
    fit_centroids,
    find_nearest_centroids,
    unplaced,
)
from tickertone.workspace import get_shared_dir

MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class Quantizer:
    """Quantization settings. Each component x is first converted to floor(`scale` * x)."""

    n_parts: int = 4
    n_entries: int = 256
    n_steps: int = 4
    scale: int = 1024

    def __post_init__(self):
        if (
            min(self.n_parts, self.scale) < 1
            or self.n_steps < 0
            or not 0 < self.n_entries <= 256
        ):
            raise ValueError(
                f"Parts and scale must be positive, and entries 1 to 256: {self}"
            )


@dataclass(frozen=True)
class Codebooks:
    """Trained codebooks. `entries` has axes (subspace, centroid, component).

    `n_moved` counts the subvectors that were reassigned, and so shuffled, after each update.
    """

    entries: np.ndarray
    scale: int
    n_moved: tuple[int, ...] = ()

    @property
    def sha256(self) -> str:
        """The digest of all components, serialized as comma-separated decimal integers."""
        serialized = ",".join(map(str, self.entries.ravel().tolist()))
        return hashlib.sha256(serialized.encode()).hexdigest()

    def encode(self, vectors: DataFrame, column: str = "embedding") -> DataFrame:
        """Replace each valid vector with its `code` and squared `error` in a single pass.

        Existing columns with those names are overwritten. Components beyond the codebooks'
        dimension are ignored.
        """
        n_parts, _, subvector_dim = self.entries.shape
        broadcast_codebooks = vectors.sparkSession.sparkContext.broadcast(self.entries)

        @arrow_udf("code BINARY, error LONG")
        def encode_udf(batch: pa.Array) -> pa.Array:
            subvectors = _as_matrix(batch, n_parts * subvector_dim).reshape(
                -1, n_parts, subvector_dim
            )
            nearest = [
                find_nearest_centroids(subvectors[:, i], codebook)
                for i, codebook in enumerate(broadcast_codebooks.value)
            ]
            indexes, distances = (np.column_stack(arrays) for arrays in zip(*nearest))
            codes = pa.array(list(map(bytes, indexes.astype(np.uint8))), pa.binary())
            errors = np.minimum(distances.astype(object).sum(axis=1), MAX_LONG)
            return pa.StructArray.from_arrays(
                [codes, errors.astype(np.int64)], ["code", "error"]
            )

        encoded = encode_udf(
            _to_fixed_point(col(column), self.scale, n_parts * subvector_dim)
        )
        encoded_df = vectors.filter(is_valid_vector(col(column))).withColumn(
            column, encoded
        )
        fields = {name: col(column)[name] for name in ("code", "error")}
        return encoded_df.withColumns(fields).drop(column)

    def decode(self, code: Column) -> Column:
        """Reconstruct the approximate vector from a code."""
        centroids = self.entries / self.scale

        @arrow_udf("ARRAY<DOUBLE>")
        def decode_udf(codes: pa.Array) -> pa.Array:
            vectors = [
                (
                    None
                    if code_bytes is None
                    else centroids[range(len(centroids)), list(code_bytes)].ravel()
                )
                for code_bytes in codes.to_pylist()
            ]
            return pa.array(vectors, pa.list_(pa.float64()))

        return decode_udf(code)


def compress_vectors(
    vectors: DataFrame, quantizer: Quantizer = Quantizer(), column: str = "embedding"
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on all (vec_id, `column`) rows and `encode` the rows with them.

    Rows whose vector is null, or has a null, infinite or NaN component, are dropped. Vectors are
    zero-padded to the maximum length, rounded up to a multiple of `n_parts`, so an empty vector
    becomes the zero vector. Distance ties go to the first centroid. Components and errors are
    clamped to the int64 range. Null and duplicate ids pass through, as do all other columns. Input
    with no valid rows returns no rows and empty codebooks.
    """
    codebooks = train_codebooks(vectors, quantizer, column)
    return codebooks.encode(vectors, column), codebooks


def is_valid_vector(vector: Column) -> Column:
    """Check that the vector is non-null and all its components are finite."""
    return forall(vector, lambda component: F.abs(component.cast("double")) < math.inf)


def train_codebooks(
    vectors: DataFrame, quantizer: Quantizer = Quantizer(), column: str = "embedding"
) -> Codebooks:
    """Run `n_steps` k-means iterations, initialized from the vectors with the smallest ids.
    Each centroid is updated to its cluster's mean, rounded down. Empty clusters keep their centroid.
    """
    spark = vectors.sparkSession
    valid_df = vectors.filter(is_valid_vector(col(column)))
    n_vectors, max_dim = valid_df.agg(count("*"), F.max(size(column))).first()
    subvector_dim = math.ceil(max(max_dim or 0, 1) / quantizer.n_parts)
    dim = subvector_dim * quantizer.n_parts
    fixed_point = _to_fixed_point(col(column), quantizer.scale, dim)
    training_df = valid_df.select("vec_id", fixed_point.alias("vector"))
    seeds = training_df.orderBy(asc_nulls_last("vec_id"), "vector").take(
        quantizer.n_entries
    )
    centroids = np.array([seed.vector for seed in seeds], np.int64)
    centroids = (
        centroids.reshape(-1, quantizer.n_parts, subvector_dim)
        .transpose(1, 0, 2)
        .copy()
    )
    if not (n_vectors and quantizer.n_steps):
        return Codebooks(centroids, quantizer.scale)

    get_shared_dir(spark)
    n_tasks = min(math.ceil(n_vectors * dim / COMPONENTS_PER_TASK), MAX_TASKS)
    n_tasks = max(n_tasks, spark.sparkContext.defaultParallelism)
    blocks = _to_matrix_rdd(training_df, dim).flatMap(
        partial(unplaced, n_parts=quantizer.n_parts)
    )
    centroids, n_moved = fit_centroids(blocks, centroids, quantizer.n_steps, n_tasks)
    return Codebooks(centroids, quantizer.scale, n_moved)


def _to_matrix_rdd(df: DataFrame, dim: int) -> RDD:
    """Convert each Arrow batch of vectors to one matrix to avoid per-row pickling."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {"matrix": [_as_matrix(batch["vector"], dim).tobytes()]}
            )

    packed_df = df.select("vector").mapInArrow(pack_batches, "matrix BINARY")
    return packed_df.rdd.map(
        lambda row: np.frombuffer(row.matrix, np.int64).reshape(-1, dim)
    )


def _to_fixed_point(vector: Column, scale: int, dim: int) -> Column:
    scaled = transform(
        vector, lambda component: floor(component.cast("double") * scale)
    )
    padding = array_repeat(lit(0).cast("long"), dim - size(vector))
    return F.slice(concat(scaled, padding), 1, dim)


def _as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dim)
