"""Hash-bucketed append tables that support key lookups without a full scan.

Within a partition, rows are bucketed by the leading bits of their key's hash. Each write picks the
number of bits needed to meet a target bucket size, so the bucket count grows with the table while
bucket size stays fixed. Within a bucket, Bloom filters on the hashes prune row groups for small
lookups.
"""

import posixpath
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when, xxhash64
from pyspark.sql.types import StructType

from tickertone.operators import joins
from tickertone.sources.files import Folder, bloom_filter_options, write_parquet
from tickertone.sources.partitioned import (
    TableSnapshot,
    FileSizeConfig,
    PartitionedTable,
    scan_parquet,
)

# Lookups enumerate the buckets they need, so cap the count at about a million per partition.
MAX_BITS = 20

_HASH_COLUMN = "key_hash"
_ROW_GROUP_BYTES = 8 * 2**20


class HashPartitionedTable(PartitionedTable):
    """A table optimized for lookups on the `key` column.

    `partition` is the name and expression of a low-cardinality partition column with path-safe
    values. Each write counts its rows first, so checkpoint inputs that are expensive to compute.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        base_path: str | None,
        serial: str,
        partition: tuple[str, Column],
        key: str,
        rows_per_bucket: int,
        sizes: FileSizeConfig = FileSizeConfig(),
    ):
        super().__init__(spark, path, schema, base_path, serial, partition[0], sizes)
        self._partition_value = partition[1]
        self._key = key
        self._rows_per_bucket = rows_per_bucket
        self._folders = (partition[0], "bits", "bucket")

    def narrowed_to(self, keys_df: DataFrame, n_keys: int) -> DataFrame:
        """Return all rows matching the keys in `keys_df`, which has at most `n_keys` rows.

        Hash collisions can produce false positives, so follow this with an exact join.
        """
        snapshots = self._all_contents()
        df = self._scan(
            *[path for snapshot in snapshots for path in snapshot.unpartitioned()]
        )
        if segments := [
            path for snapshot in snapshots for path in self._segments(snapshot)
        ]:
            df = df.union(
                self._in_buckets(segments, keys_df, n_keys <= joins.MAX_LISTED_IDS)
            )
        return joins.prefilter_by_keys(df, keys_df, self._key, n_keys)

    def _segments(self, snapshot: TableSnapshot) -> list[str]:
        """List segment directories, one per write and partition, such as `kind=article/bits=3`."""
        compacted = [
            Folder(self.spark, p).matching("bits=*") for p in snapshot.merged_folders()
        ]
        return sum(compacted, snapshot.in_batches(f"{self._partition}=*/bits=*"))

    def _in_buckets(
        self, segments: list[str], keys_df: DataFrame, is_small_lookup: bool
    ) -> DataFrame:
        n_bits = 64 if is_small_lookup else max(map(_parse_hash_bits, segments))
        prefix = xxhash64(self._key).bitwiseAND(-(1 << (64 - max(n_bits, 1))))
        hashes = defaultdict(set)
        for value, key_hash in (
            keys_df.select(self._partition_value, prefix).distinct().collect()
        ):
            hashes[f"{self._partition}={value}"].add(key_hash)
        paths = [
            path
            for segment in segments
            for path in self._buckets(segment, hashes[segment.split("/")[-2]])
        ]
        df = scan_parquet(
            self.spark, StructType([*self.schema]).add(_HASH_COLUMN, "long"), paths
        )
        if is_small_lookup:
            df = df.filter(joins.isin_ids(_HASH_COLUMN, set().union(*hashes.values())))
        return df.drop(_HASH_COLUMN)

    def _buckets(self, segment: str, hashes: Collection[int]) -> list[str]:
        folder = Folder(self.spark, segment)
        n_bits = _parse_hash_bits(segment)
        bucket_names = {
            f"bucket={key_hash % 2**64 >> (64 - n_bits)}" for key_hash in hashes
        }
        if 2 * len(bucket_names) > 2**n_bits:
            return [segment]
        return [folder.child(name) for name in bucket_names if folder.has(name)]

    def _arranged(self, df: DataFrame) -> DataFrame:
        output_df = df.withColumn(self._partition, self._partition_value)
        bits = lit(0)
        for value, n_rows in output_df.groupBy(self._partition).count().collect():
            n_bits = min(((n_rows - 1) // self._rows_per_bucket).bit_length(), MAX_BITS)
            bits = when(col(self._partition) == value, n_bits).otherwise(bits)
        bucket = expr(f"shiftright(shiftrightunsigned({_HASH_COLUMN}, 1), 63 - bits)")
        output_df = output_df.withColumns(
            {_HASH_COLUMN: xxhash64(self._key), "bits": bits}
        )
        return output_df.withColumn("bucket", bucket).hint("rebalance", *self._folders)

    def _write_rows(self, df: DataFrame, path: str) -> None:
        options = bloom_filter_options(_HASH_COLUMN) | {
            "parquet.block.size": str(_ROW_GROUP_BYTES)
        }
        write_parquet(
            df, path, *self._folders, options=options, file_bytes=self._sizes.file_bytes
        )


def _parse_hash_bits(segment: str) -> int:
    return int(posixpath.basename(segment).removeprefix("bits="))
