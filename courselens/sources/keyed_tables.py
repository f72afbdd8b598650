"""Hash-bucketed tables that support incremental upserts by key.

Each commit is partitioned by a hash bucket of the key. A lookup reads only the buckets of the requested keys, and an
upsert compacts only the buckets it writes to, which saves work as long as a batch has fewer keys than the table has
buckets. The bucket count is fixed to the number of shuffle partitions when the table is created.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from courselens.operators.joins import lookup_join
from courselens.settings import SHUFFLE_PARTITIONS
from courselens.sources import commits, storage
from courselens.sources.scratch import materialize
from courselens.sources.tables import empty_table

_BUCKETS_MARKER = "_buckets-"
# Marks a commit that holds a full snapshot of each of its buckets.
_COMPACTED_MARKER = "_compacted"
_VERSIONS_BEFORE_COMPACTION = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    Attributes:
        bucket_by: the key columns used for bucketing and lookups.
        insert_only: whether each key is written at most once, which lets readers skip deduplication.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    key: Sequence[str]
    bucket_by: Sequence[str]
    insert_only: bool = False

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``among``: materialized keys that must include ``bucket_by``."""
        if among is None:
            return self._latest(self._scan(self.versions()))
        bucket_rows = self._scan(self.versions(self._buckets_of(among)))
        return self._latest(lookup_join(bucket_rows, among, among.columns, "left_semi"))

    def read_buckets(self, keys: DataFrame) -> DataFrame:
        """Read all current rows of the buckets that the materialized ``keys`` hash to."""
        return self._latest(self._scan(self.versions(self._buckets_of(keys))))

    def replace(self, df: DataFrame, sliced: bool = False) -> None:
        """Replace the table's contents with the given rows.

        Args:
            sliced: whether the rows come from :func:`~courselens.operators.grouping.aggregate_in_slices`, sliced by
                ``bucket_by``. Each slice then falls in one bucket of a new table and is written without a shuffle.
        """
        with commits.commit(self.spark, self.folder, replace=True) as path:
            self._write(df if sliced else materialize(df), path, sliced)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Atomically upsert the rows and return them materialized."""
        df = materialize(df)
        buckets = self._buckets_of(df)
        if buckets:
            with commits.commit(self.spark, self.folder) as path:
                self._write(df, path)
            self._compact(buckets)
        return df

    def versions(self, buckets: Collection[int] | None = None) -> dict[int, list[str]]:
        """Return the live version paths of each given bucket (all buckets by default), newest first."""
        paths_by_bucket = {
            bucket: []
            for bucket in (range(self._bucket_count()) if buckets is None else buckets)
        }
        pending_buckets = set(paths_by_bucket)
        for commit in reversed(commits.list_live_commits(self.spark, self.folder)):
            if not pending_buckets:
                break
            names = set(storage.list_names(self.spark, commit))
            commit_buckets = {
                bucket for bucket in pending_buckets if f"bucket={bucket}" in names
            }
            for bucket in commit_buckets:
                paths_by_bucket[bucket].append(f"{commit}/bucket={bucket}")
            if _COMPACTED_MARKER in names:
                pending_buckets -= commit_buckets
        return paths_by_bucket

    def _compact(self, buckets: Collection[int]) -> None:
        to_compact = {
            bucket: paths
            for bucket, paths in self.versions(buckets).items()
            if len(paths) > _VERSIONS_BEFORE_COMPACTION
        }
        if to_compact:
            with commits.commit(self.spark, self.folder) as path:
                self._write(self._latest(self._scan(to_compact)), path)
                storage.create_marker(self.spark, f"{path}/{_COMPACTED_MARKER}")

    def _write(self, df: DataFrame, path: str, sliced: bool = False) -> None:
        """Write rows by bucket. Range partitioning limits the file count and splits buckets skewed by a hot course."""
        marker = f"{self.folder}/{_BUCKETS_MARKER}{self._bucket_count()}"
        if not storage.exists(self.spark, marker):
            storage.create_marker(self.spark, marker)
        df = df.withColumn("bucket", self._bucket())
        if not sliced:
            sort_cols = ["bucket", *self.bucket_by, *self.key]
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        df.write.partitionBy("bucket").parquet(path)

    def _scan(self, versions: dict[int, list[str]]) -> DataFrame:
        paths = [path for bucket_paths in versions.values() for path in bucket_paths]
        if not paths:
            return empty_table(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.folder)
            .parquet(*paths)
            .drop("bucket")
        )
        return (
            df.drop("commit")
            if self.insert_only or max(map(len, versions.values())) == 1
            else df
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        if "commit" not in df.columns:
            return df
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(col("commit").cast("long").desc())
        )
        return (
            df.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("commit", "_age")
        )

    def _buckets_of(self, df: DataFrame) -> list[int]:
        return [bucket for (bucket,) in df.select(self._bucket()).distinct().collect()]

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.bucket_by), self._bucket_count())

    def _bucket_count(self) -> int:
        markers = [
            name
            for name in storage.list_names(self.spark, self.folder)
            if name.startswith(_BUCKETS_MARKER)
        ]
        return (
            int(markers[0].removeprefix(_BUCKETS_MARKER))
            if markers
            else SHUFFLE_PARTITIONS.of(self.spark)
        )
