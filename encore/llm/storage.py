"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str, *, rows_held: int | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder shared by all executors and read it back.

    What follows no longer depends on the tasks that made the rows, so a lost
    executor costs only the reads that were running on it.  A task writes and
    reads whole row groups; ``rows_held`` bounds their rows, for tables whose rows
    are megabytes each.
    """
    path = new_work_dir(df.sparkSession, purpose)
    writer = df.write.option("compression", "zstd")
    if rows_held is not None:
        writer = writer.option("parquet.block.row.count.limit", rows_held)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_keys(docs: DataFrame, purpose: str) -> DataFrame:
    """``key, row``: every row of ``docs`` with a number of its own, stored so
    that it keeps it.  Whole rows in one column can't clash with the key."""
    row = F.struct(*[docs[c] for c in docs.columns])
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), row.alias("row")), purpose)
