"""Streaming ingest of catalogue rows keeping the first row per track id.

"First" is the lowest ``row_id``, whatever order rows arrive in: a streaming
aggregation keeps ``min(struct(row_id, ...))`` per track id, so a late row
with a lower ``row_id`` replaces the kept one.  Each micro-batch upserts the
changed track ids into a versioned table (see :mod:`encore.streaming.upsert`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.coerce import nullify_tokens
from encore.plans.schemas import TRACK_ROWS
from encore.streaming.upsert import VersionedTable


def first_row_stream(rows: DataFrame) -> DataFrame:
    """The stateful part, usable on any streaming or static frame of rows."""
    cols = [c for c in TRACK_ROWS.fieldNames() if c != "track_id"]
    kept = nullify_tokens(rows).groupBy("track_id").agg(F.min(F.struct(*cols)).alias("k"))
    return kept.select(*[F.col(f"k.{c}") if c != "track_id" else F.col("track_id")
                         for c in TRACK_ROWS.fieldNames()])


def run_catalogue_dedup(spark: SparkSession, source: str, state_dir: str, *,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every catalogue file under ``source`` (a folder or glob) and
    return the kept-row table."""
    reader = spark.readStream.schema(TRACK_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = VersionedTable(spark, f"{state_dir}/kept", ["track_id"])
    query = (first_row_stream(reader.parquet(source))
             .writeStream.outputMode("update")
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .foreachBatch(lambda df, batch_id: table.upsert(df, batch_id))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return table.read(TRACK_ROWS)
