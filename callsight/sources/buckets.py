"""A table stored in buckets of its key, of which a change replaces only those it touches.

Each write adds files for some buckets and then a new version of the table's list of buckets,
which says where each one lies. Readers follow the newest list, so they see a change as a
whole or not at all, and earlier lists still give earlier states. Nothing is deleted. One
writer works at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.sources.snapshots import folders, latest_snapshot, write_snapshot

BUCKET = "_bucket"


class BucketedTable:
    """The table under ``root``, dealt by the hash of ``key``.

    Choose ``n_buckets`` at the first write so that one bucket is a small part of the table and still
    fills some files. Later writes keep the number.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, n_buckets: int = 64):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        stored = self.locations()
        self.n_buckets = len(stored) or n_buckets

    def locations(self) -> dict[int, str | None]:
        """Where each bucket lies; None for an empty one."""
        newest = latest_snapshot(self.spark, f"{self.root}/buckets")
        return {} if newest is None else {row[0]: row[1] for row in self.spark.read.parquet(newest).collect()}

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(self.n_buckets)).cast("int"))

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Rows of the whole table, or of some buckets."""
        found = self.locations()
        paths = [path for bucket, path in found.items() if path and (buckets is None or bucket in buckets)]
        schema = self.spark.read.parquet(f"{self.root}/columns").schema
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, buckets: list[int] | None = None) -> None:
        """Put ``rows`` in the place of all buckets, or of those given, to which they must belong."""
        found = self.locations()
        if not found:
            rows.limit(0).write.parquet(f"{self.root}/columns")
        path = f"{self.root}/rows/{uuid.uuid4().hex}"
        # Spark deals the rows by bucket and splits what is too large for one task.
        self.with_bucket(rows).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
        written = {int(name.partition("=")[2]) for name in folders(self.spark, path) if name.startswith(BUCKET)}
        changed = range(self.n_buckets) if buckets is None else buckets
        found = {bucket: None for bucket in range(self.n_buckets)} | found
        found |= {bucket: f"{path}/{BUCKET}={bucket}" if bucket in written else None for bucket in changed}
        listed = self.spark.createDataFrame(list(found.items()), "bucket int, path string")
        write_snapshot(listed.coalesce(1), f"{self.root}/buckets")
