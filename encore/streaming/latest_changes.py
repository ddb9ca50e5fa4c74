"""Streaming job: the latest change per award entry from the change feed.

The feed is read as a file stream.  Repeated deliveries are removed with a
streaming de-duplication on ``change_id`` (its state remembers every id, so
a copy arriving much later is still recognised), then a streaming
aggregation keeps, per award id, the number of distinct changes and the
change with the greatest ``(changed_at, change_id)`` -- a max, so late rows
simply win or lose on their own timestamps and nothing is dropped.  Each
micro-batch upserts the updated entries into a versioned table; the query
checkpoint and the idempotent sink make a restart neither lose nor
double-count changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.coerce import nullify_tokens
from encore.plans.schemas import AWARD_CHANGES
from encore.streaming.upsert import VersionedTable

OUTPUT_SCHEMA = "award_id bigint, change_id bigint, op string, changed_at timestamp, n_changes bigint"


def latest_change_stream(changes: DataFrame) -> DataFrame:
    """The stateful part, usable on any streaming or static change frame."""
    unique = nullify_tokens(changes).dropDuplicates(["change_id"])
    return (unique.groupBy("award_id")
            .agg(F.max(F.struct("changed_at", "change_id", "op")).alias("l"),
                 F.count(F.lit(1)).alias("n_changes"))
            .select("award_id", "l.change_id", "l.op", "l.changed_at", "n_changes"))


def run_latest_changes(spark: SparkSession, source: str, state_dir: str, *,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every change file under ``source`` (a folder or glob) and
    return the latest-state table.  Rerunning with the same ``state_dir``
    resumes from the checkpoint and only reads new files."""
    reader = spark.readStream.schema(AWARD_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = VersionedTable(spark, f"{state_dir}/latest", ["award_id"])
    query = (latest_change_stream(reader.parquet(source))
             .writeStream.outputMode("update")
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .foreachBatch(lambda df, batch_id: table.upsert(df, batch_id))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return table.read(OUTPUT_SCHEMA)
