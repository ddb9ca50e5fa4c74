"""Row-level cleaning operators: ordered de-duplication and null filling.

Both de-duplications reduce data before the shuffle: the keep-first window
gets a partial ``WindowGroupLimit`` on the map side, and the full-row
de-duplication is a hash aggregate with map-side combine.  A key or a group
of copies holding a large share of the rows is therefore cut down to one row
per map task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.joins import _by_key_bits


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_col: str = "row_id") -> DataFrame:
    """Keep, for each key, the row that comes first by ``order_col``.

    ``order_col`` stands for input (file) order and must be unique, so the
    kept row is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc_nulls_last())
    return (df.withColumn("_encore_rn", F.row_number().over(w))
            .where(F.col("_encore_rn") == 1)
            .drop("_encore_rn"))


def dedup_rare_repeats(df: DataFrame, keys: Sequence[str], order_col: str = "row_id") -> DataFrame:
    """:func:`dedup_keep_first` for wide rows, most of which have keys of their
    own: these stay where they are.  Only a hash of each row's keys is shuffled, and
    the rows whose keys may occur again."""
    hashed = df.withColumn("_encore_hash", F.xxhash64(*keys))
    repeated = hashed.groupBy("_encore_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    again, single = _by_key_bits(hashed, repeated, "_encore_hash")
    return dedup_keep_first(again, keys, order_col).unionByName(single).drop("_encore_hash")


def dedup_rows(df: DataFrame, compare_cols: Sequence[str], order_col: str = "row_id") -> DataFrame:
    """Remove rows that repeat another row in ``compare_cols`` (nulls compare
    equal), keeping the lowest ``order_col``.  Columns outside
    ``compare_cols`` and ``order_col`` are dropped."""
    kept = df.groupBy(*compare_cols).agg(F.min(order_col).alias(order_col))
    return kept.select(order_col, *compare_cols)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a constant per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def fill_fallback(primary: Column | str, *fallbacks: Column | str | object) -> Column:
    """First non-null of a column, other columns, then a constant.

    Strings name columns; pass text constants as ``F.lit(...)``.  Other
    Python values are taken as literals."""
    cols = [F.col(c) if isinstance(c, str) else c if isinstance(c, Column) else F.lit(c)
            for c in (primary, *fallbacks)]
    return F.coalesce(*cols)


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows that are null in any of ``subset``."""
    return df.na.drop(subset=list(subset))
