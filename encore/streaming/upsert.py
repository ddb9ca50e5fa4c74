"""A keyed table that streaming micro-batches upsert into.

Rows lie in buckets by a hash of their key.  A micro-batch writes new versions
of the buckets that its keys fall into, under ``<root>/rows/batch=<id>``, and
then appends a line naming them to a small commit log.  All other buckets stay
as they are, so a batch costs what it touches, not what the table holds.

Readers take the newest committed version of each bucket.  A batch that stops
half-way is never visible, and a replayed batch (same id after a restart)
rewrites the same buckets from the same predecessors: the sink is idempotent,
which together with the query checkpoint gives exactly-once results.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sources.tables import missing_path

_LOG_SCHEMA = "batch_id long, n_buckets int, buckets array<int>"


class VersionedTable:
    """``buckets`` is fixed by the first batch; choose it such that a task can
    rewrite one bucket of the table at its full size."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], *, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets

    def _versions(self, before: int | None = None) -> dict[int, int]:
        """The newest committed batch of each bucket, of those before a given
        one if there is any."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException as error:
            if missing_path(error):
                return {}
            raise
        first = log.agg(F.first("n_buckets", ignorenulls=True)).first()[0]
        self.buckets = first or self.buckets
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        # One row per bucket.
        newest = log.select("batch_id", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.max("batch_id").alias("b"))
        return {r.bucket: r.b for r in newest.collect()}

    def _paths(self, versions: dict[int, int]) -> list[str]:
        return [f"{self.root}/rows/batch={b}/bucket={k}" for k, b in sorted(versions.items())]

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Replace the rows of the keys in ``updates`` and keep the others."""
        # Stored first, as they are used twice and a stateful micro-batch must
        # run only once.
        received = f"{self.root}/received/batch={batch_id}"
        updates.write.mode("overwrite").parquet(received)
        updates = self.spark.read.schema(updates.schema).parquet(received)
        versions = self._versions(before=batch_id)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        touched = sorted(r.bucket for r in updates.select(bucket.alias("bucket")).distinct().collect())
        if not touched:
            return
        new = updates
        old_paths = self._paths({k: versions[k] for k in touched if k in versions})
        if old_paths:
            old = self.spark.read.schema(updates.schema).parquet(*old_paths)
            changed = updates.select(*[F.col(k).alias(f"_{k}") for k in self.keys])
            same = reduce(lambda a, b: a & b, [old[k].eqNullSafe(changed[f"_{k}"]) for k in self.keys])
            new = old.join(changed, same, "left_anti").unionByName(updates)
        (new.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite")
         .partitionBy("bucket").parquet(f"{self.root}/rows/batch={batch_id}"))
        self.spark.createDataFrame([(int(batch_id), self.buckets, touched)], _LOG_SCHEMA).coalesce(1) \
            .write.mode("append").json(f"{self.root}/_commits")

    def read(self, schema: T.StructType | str) -> DataFrame:
        """The committed rows; none before the first batch."""
        paths = self._paths(self._versions())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
