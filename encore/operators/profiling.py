"""Data-profiling operators: shape, nulls, summaries, frequencies and
distribution figures, each answered by one or two aggregations.

Per-column figures are computed in one wide aggregation and unpivoted
afterwards, so a table is scanned once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.coerce import round_half_even
from encore.operators.quantiles import grouped_quantiles


def _stack(wide: DataFrame, keep: Sequence[str], pairs: Sequence[tuple[str, str]], names: tuple[str, str]) -> DataFrame:
    """Unpivot ``pairs`` of (label, column) of a one-row frame into rows."""
    body = ", ".join(f"'{label}', `{col}`" for label, col in pairs)
    return wide.selectExpr(*[f"`{k}`" for k in keep],
                           f"stack({len(pairs)}, {body}) AS ({names[0]}, {names[1]})")


def profile_schema(df: DataFrame, table_name: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column: declared type and non-null count, with the table's row and
    column counts repeated."""
    fields = [f for f in df.schema.fields if f.name not in exclude]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    long = _stack(wide, ["_rows"], [(f.name, f"c{i}") for i, f in enumerate(fields)],
                  ("column_name", "non_null"))
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(fields)],
        "column_name string, data_type string, _pos int")
    return (long.join(F.broadcast(types), "column_name")
            .orderBy("_pos")
            .select(F.lit(table_name).alias("table_name"), "column_name", "data_type",
                    F.col("non_null").cast("bigint").alias("non_null"),
                    F.col("_rows").cast("bigint").alias("n_rows"),
                    F.lit(len(fields)).cast("int").alias("n_columns")))


def profile_nulls(df: DataFrame, table_name: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Null count per column, listing only columns that have nulls."""
    cols = [c for c in df.columns if c not in exclude]
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    long = _stack(wide, [], [(c, f"c{i}") for i, c in enumerate(cols)], ("column_name", "null_count"))
    return (long.where(F.col("null_count") > 0)
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("null_count").cast("bigint").alias("null_count")))


def profile_numeric(df: DataFrame, cols: Sequence[str], places: int = 3) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of
    each column over its non-null values; all but the count rounded to
    ``places`` decimals with halves to even."""
    moments = df.agg(*[
        F.struct(F.count(c).alias("n"), F.avg(F.col(c).cast("double")).alias("mean"),
                 F.stddev_samp(F.col(c).cast("double")).alias("std"),
                 F.min(F.col(c).cast("double")).alias("min"),
                 F.max(F.col(c).cast("double")).alias("max")).alias(c)
        for c in cols])
    stats = moments.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("m")) for c in cols])).alias("s")
    ).select("s.column_name", "s.m.*")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("s")).select("s.column_name", "s.value")
    quarts = grouped_quantiles(long, ["column_name"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    def r(c: str):
        return round_half_even(c, places)

    return (stats.join(quarts, "column_name", "left").join(F.broadcast(order), "column_name")
            .orderBy("_pos")
            .select("column_name", F.col("n").cast("bigint").alias("n"), r("mean").alias("mean"),
                    F.when(F.col("n") >= 2, r("std")).alias("std"), r("min").alias("min"),
                    r("q25").alias("q25"), r("q50").alias("q50"), r("q75").alias("q75"),
                    r("max").alias("max")))


def top_values(df: DataFrame, col: str, k: int = 15, count_name: str = "n") -> DataFrame:
    """The ``k`` commonest non-null values, ties broken by value."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col(col).asc()).limit(k))


def top_groups_by_mean(df: DataFrame, group: str, value: str, k: int = 15, out: str = "mean") -> DataFrame:
    """The ``k`` non-null groups with the highest unrounded mean."""
    return (df.where(F.col(group).isNotNull()).groupBy(group).agg(F.avg(value).alias(out))
            .orderBy(F.col(out).desc_nulls_last(), F.col(group).asc()).limit(k))


def value_distribution(df: DataFrame, col: str) -> DataFrame:
    """Count of every distinct value, null included."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def rows_per_value(df: DataFrame, value: "F.Column", name: str) -> DataFrame:
    """Rows per non-null derived value, ascending."""
    return (df.select(value.alias(name)).where(F.col(name).isNotNull())
            .groupBy(name).agg(F.count(F.lit(1)).alias("n")).orderBy(name))


def zero_share(df: DataFrame, col: str) -> DataFrame:
    """Rows equal to zero and their share of all rows (nulls included in the
    denominator); the share is null on an empty table."""
    return df.agg(F.count_if(F.col(col) == 0).alias("zero_rows"),
                  F.count(F.lit(1)).alias("_rows")).select(
        F.col("zero_rows").cast("bigint").alias("zero_rows"),
        F.try_divide(F.col("zero_rows").cast("double"), F.col("_rows").cast("double")).alias("zero_share"))


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max (last bin closed), empty bins kept.

    Only the two bounds travel to the driver; counting stays distributed and
    the bin table has ``bins`` rows.
    """
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "bin int, bin_start double, bin_end double, n bigint"
    if bounds is None or bounds.lo is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(bounds.lo), float(bounds.hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    def start(b):
        return F.lit(lo) + (b - F.lit(1)).cast("double") * F.lit(width)

    guess = (F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1).cast("int")
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    fixed = (F.when(F.col("v") < start(guess), guess - 1)
             .when((guess < bins) & (F.col("v") >= start(guess + 1)), guess + 1)
             .otherwise(guess))
    counts = values.select(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).alias("bin")) \
        .groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", start(F.col("bin")).alias("bin_start"),
                    (F.lit(lo) + F.col("bin").cast("double") * F.lit(width)).alias("bin_end"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            .orderBy("bin"))


def boxplot_stats(df: DataFrame, col: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR of the box,
    and the number of values beyond the whiskers."""
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    q = grouped_quantiles(values, [], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}).first()
    schema = ("q1 double, median double, q3 double, iqr double, whisker_low double, "
              "whisker_high double, n_outliers bigint")
    if q is None:
        return spark.createDataFrame([], schema)
    iqr = q.q3 - q.q1
    low_fence, high_fence = q.q1 - 1.5 * iqr, q.q3 + 1.5 * iqr
    whiskers = values.agg(F.min(F.when(F.col("v") >= low_fence, F.col("v"))).alias("wl"),
                          F.max(F.when(F.col("v") <= high_fence, F.col("v"))).alias("wh")).first()
    wl, wh = whiskers.wl, whiskers.wh
    out = values.agg(F.count_if((F.col("v") < F.lit(wl)) | (F.col("v") > F.lit(wh))).alias("n_outliers"))
    return out.select(
        F.lit(q.q1).cast("double").alias("q1"), F.lit(q.median).cast("double").alias("median"),
        F.lit(q.q3).cast("double").alias("q3"), F.lit(iqr).cast("double").alias("iqr"),
        F.lit(wl).cast("double").alias("whisker_low"), F.lit(wh).cast("double").alias("whisker_high"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"))
