"""Exact, interpolated quantiles that scale past one task's memory.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer and merges them in one task.  Here the values are first
counted per (group, value) with map-side combine, the distinct values are
sorted across the cluster with a weighted running total
(:func:`~encore.operators.ordering.add_positions`), and each quantile is then
a conditional ``min`` over the value ranges -- all ordinary aggregations.

Interpolation is linear at position ``p * (n - 1)`` of the ascending values
(0-based), the convention of pandas' ``describe`` and ``quantile``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.ordering import add_positions

_G = "_encore_group"


def _lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation in the numerically symmetric form numpy uses."""
    diff = b - a
    return F.when(t >= 0.5, b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t)


def grouped_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Mapping[str, float],
    *,
    weight_col: str | None = None,
) -> DataFrame:
    """One row per group with one double column per entry of ``probs``.

    Nulls in ``value_col`` are ignored.  With ``weight_col`` each input row
    stands for that many values.  The group table is broadcast: it has one
    row per group, so callers keep the number of groups small (statuses,
    column names).  Groups without values are absent.
    """
    groups = list(group_cols) or [_G]
    base = df if group_cols else df.withColumn(_G, F.lit(0))
    weight = F.col(weight_col).cast(T.LongType()) if weight_col else F.lit(1).cast(T.LongType())
    counts = (base.where(F.col(value_col).isNotNull())
              .groupBy(*groups, value_col).agg(F.sum(weight).alias("_w"))
              .where(F.col("_w") > 0))
    placed = add_positions(counts, [*groups, value_col], "_start", weight_col="_w")
    stats = placed.groupBy(*groups).agg(F.min("_start").alias("_gstart"), F.sum("_w").alias("_n"))
    ranged = placed.join(F.broadcast(stats), groups).withColumn(
        "_end", F.col("_start") - F.col("_gstart") + F.col("_w") - 1)

    aggs, finals = [], []
    v = F.col(value_col).cast(T.DoubleType())
    for name, p in probs.items():
        h = F.lit(float(p)) * (F.col("_n") - 1).cast(T.DoubleType())
        lo, hi = F.floor(h), F.ceil(h)
        aggs += [F.min(F.when(F.col("_end") >= lo, v)).alias(f"_{name}_lo"),
                 F.min(F.when(F.col("_end") >= hi, v)).alias(f"_{name}_hi"),
                 F.first(h - lo).alias(f"_{name}_t")]
        finals.append(_lerp(F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_t")).alias(name))
    out = ranged.groupBy(*groups).agg(F.first("_n").alias("_n"), *aggs)
    result = out.select(*groups, *finals)
    return result if group_cols else result.drop(_G)
