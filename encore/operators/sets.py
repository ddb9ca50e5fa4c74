"""Set comparisons of key columns between two tables.

Both sides are reduced to distinct keys (hash aggregates with map-side
combine) before they meet in one full outer join, so each key is shuffled
once per side however often it repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_sides(left: DataFrame, left_key: Column, right: DataFrame, right_key: Column) -> DataFrame:
    """Distinct keys of both sides with flags ``in_left`` and ``in_right``."""
    a = left.select(left_key.alias("key")).distinct().withColumn("in_left", F.lit(True))
    b = right.select(right_key.alias("key")).distinct().withColumn("in_right", F.lit(True))
    both = a.join(b, a["key"].eqNullSafe(b["key"]), "full_outer")
    return both.select(F.coalesce(a["key"], b["key"]).alias("key"),
                       F.coalesce("in_left", F.lit(False)).alias("in_left"),
                       F.coalesce("in_right", F.lit(False)).alias("in_right"))


def key_overlap(sides: DataFrame) -> DataFrame:
    """Distinct keys per side, keys on both, and the share of right-side keys
    found on the left (null when the right side is empty)."""
    return sides.agg(
        F.count_if("in_left").alias("track_keys"),
        F.count_if("in_right").alias("award_keys"),
        F.count_if(F.col("in_left") & F.col("in_right")).alias("shared"),
    ).select(
        F.col("track_keys").cast("bigint"), F.col("award_keys").cast("bigint"),
        F.col("shared").cast("bigint"),
        F.try_divide(F.col("shared").cast("double"), F.col("award_keys").cast("double")).alias("match_rate"))


def keys_intersect(sides: DataFrame, k: int | None = None) -> DataFrame:
    """Keys on both sides in ascending order, optionally the first ``k``."""
    out = sides.where(F.col("in_left") & F.col("in_right")).select("key").orderBy("key")
    return out.limit(k) if k is not None else out


def keys_except(sides: DataFrame) -> DataFrame:
    """Right-side keys absent from the left side."""
    return sides.where(F.col("in_right") & ~F.col("in_left")).select("key")
