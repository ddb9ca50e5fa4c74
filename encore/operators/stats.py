"""Correlation and least-squares fitting as single-pass aggregations.

Pairwise statistics use Spark's ``regr_*`` aggregates, which skip a row when
either value is null and update co-moments incrementally (numerically
stable, mergeable across partitions).  Only the small summary -- one row --
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.session import checkpoint_root


class CollinearFeatures(ValueError):
    """The design matrix has no unique least-squares solution."""


class SeparableClasses(ValueError):
    """No finite coefficients maximise the likelihood."""


def correlation_matrix(df: DataFrame, cols: Sequence[str], *, target: str | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``, computed over
    the rows where both are non-null; null with fewer than two such rows or
    a constant column.  Each unordered pair is computed once, so the matrix
    is exactly symmetric; the diagonal is 1 unless null.  With ``target`` only
    the pairs that include that column are computed.

    Each row is expanded into one (pair, a, b) entry per unordered pair and
    the entries are aggregated per pair: three small aggregates per group
    stay inside generated code, and the partial aggregation leaves one row
    per pair and task before the shuffle.
    """
    pairs = [p for p in combinations_with_replacement(cols, 2) if target is None or target in p]
    entries = F.explode(F.array(*[
        F.struct(F.lit(i).alias("p"), F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
        for i, (a, b) in enumerate(pairs)]))
    stats = (df.select(entries.alias("e")).select("e.*")
             .groupBy("p").agg(F.regr_sxy("a", "b").alias("sxy"), F.regr_sxx("a", "b").alias("sxx"),
                               F.regr_syy("a", "b").alias("syy")))
    names = df.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                                            "p int, col_a string, col_b string")
    r = F.when(F.col("col_a") == F.col("col_b"), F.when(F.col("sxx") > 0, F.lit(1.0))).otherwise(
        F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    # One row per unordered pair: a bounded table.
    upper = F.broadcast(names).join(stats, "p", "left").select("col_a", "col_b", r.alias("r"))
    lower = upper.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r")
    return upper.unionByName(lower)


def rank_correlations(matrix: DataFrame, target: str) -> DataFrame:
    """Other columns ranked by signed correlation with ``target``."""
    row = matrix.where((F.col("col_a") == target) & (F.col("col_b") != target))
    ranked = row.select(F.col("col_b").alias("feature"), "r")
    # At most one row per column of the matrix: a bounded, single-task sort.
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("feature").asc())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")


def linear_fit(df: DataFrame, target: str, features: Sequence[str], *, cond_limit: float = 1e12) -> DataFrame:
    """Ordinary least squares of ``target`` on ``features`` with an intercept.

    Two aggregation passes: means, then the centred cross-product matrix
    (``k*(k+1)/2`` sums, one row).  The ``k x k`` normal equations are solved
    on the driver; a third pass sums squared residuals for ``r2``.  Raises
    :class:`CollinearFeatures` when the centred features are (numerically)
    linearly dependent.  Rows with a null in any used column are skipped.
    """
    spark: SparkSession = df.sparkSession
    cols = [target, *features]
    data = df.select([F.col(c).cast("double").alias(c) for c in cols]).na.drop()
    means_row = data.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = int(means_row["_n"])
    k = len(features)
    if n < k + 1:
        raise CollinearFeatures(f"{n} rows cannot determine {k + 1} coefficients")
    mu = {c: float(means_row[c]) for c in cols}
    centred = {c: F.col(c) - F.lit(mu[c]) for c in cols}
    prods = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            prods.append(F.sum(centred[a] * centred[b]).alias(f"{a}__{b}"))
    sums = data.agg(*prods).first()

    def s(a: str, b: str) -> float:
        key = f"{a}__{b}" if cols.index(a) <= cols.index(b) else f"{b}__{a}"
        return float(sums[key])

    xtx = np.array([[s(a, b) for b in features] for a in features])
    xty = np.array([s(a, target) for a in features])
    scale = np.sqrt(np.diag(xtx))
    if np.any(scale == 0):
        raise CollinearFeatures("a feature is constant over the rows")
    corr = xtx / np.outer(scale, scale)
    if np.linalg.cond(corr) > cond_limit:
        raise CollinearFeatures("features are collinear over the rows")
    beta = np.linalg.solve(xtx, xty)
    intercept = mu[target] - float(np.dot(beta, [mu[f] for f in features]))
    fitted = F.lit(intercept)
    for b, f in zip(beta, features):
        fitted = fitted + F.lit(float(b)) * F.col(f)
    rss = data.agg(F.sum((F.col(target) - fitted) ** 2).alias("rss")).first()["rss"]
    tss = s(target, target)
    r2 = None if tss == 0 else 1.0 - float(rss) / tss
    rows = [("intercept", intercept)] + [(f, float(b)) for f, b in zip(features, beta)]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType()),
                           T.StructField("r2", T.DoubleType()), T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame([(t, c, r2, n) for t, c in rows], schema)


def _logistic_sums(data: DataFrame, beta: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and information matrix at ``beta``, summed per
    task and then over the tasks.  The first column of ``data`` is the label."""
    k = len(beta)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + k + k * k)
        for batch in batches:
            y, *x = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            x = np.column_stack([np.ones(len(y)), (np.column_stack(x) - centre) / scale])
            z = x @ beta
            p = 0.5 * (1 + np.tanh(z / 2))
            total[0] -= np.logaddexp(0, np.where(y > 0, -z, z)).sum()
            total[1:k + 1] += x.T @ (y - p)
            total[k + 1:] += (x.T @ (x * (p * (1 - p))[:, None])).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    sums = np.zeros(1 + k + k * k)
    # One row per cell of the matrix, however many rows the data has.
    for cell, value in data.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        sums[cell] = value
    return sums[0], sums[1:k + 1], sums[k + 1:].reshape(k, k)


def logistic_fit(df: DataFrame, label: str, features: Sequence[str], *, max_steps: int = 50, cond_limit: float = 1e12) -> DataFrame:
    """Unpenalised logistic regression of a boolean ``label`` on ``features``
    by Newton's method: ``term, coefficient, log_loss, n_rows, n_positive``.

    Each step is one pass that returns a matrix as wide as the features.  Rows
    with a null in any used column are skipped.  Raises
    :class:`CollinearFeatures` or :class:`SeparableClasses` when the
    coefficients of greatest likelihood aren't unique and finite.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    data = df.select(F.col(label).cast("double").alias("_label"), *[F.col(c).cast("double").alias(c) for c in features]).na.drop().checkpoint()
    summary = data.agg(F.count(F.lit(1)), F.sum("_label"), *[F.avg(c) for c in features], *[F.stddev_pop(c) for c in features]).first()
    n, positive, k = summary[0], int(summary[1] or 0), len(features)
    if positive in (0, n):
        raise SeparableClasses("all rows have the same label")
    centre, scale = np.array(summary[2:2 + k], float), np.array(summary[2 + k:], float)
    if np.any(scale == 0):
        raise CollinearFeatures("a feature is constant over the rows")
    beta = np.zeros(k + 1)
    fit, slope, information = _logistic_sums(data, beta, centre, scale)
    if np.linalg.cond(information) > cond_limit:
        raise CollinearFeatures("features are collinear over the rows")
    for _ in range(max_steps):
        try:
            step = np.linalg.solve(information, slope)
        except np.linalg.LinAlgError:
            break
        moved = _logistic_sums(data, beta + step, centre, scale)
        while moved[0] < fit - 1e-9 * abs(fit) and np.abs(step).max() > 1e-12:
            step = step / 2
            moved = _logistic_sums(data, beta + step, centre, scale)
        beta, (fit, slope, information) = beta + step, moved
        if np.abs(step).max() < 1e-9:
            coefficients = beta[1:] / scale
            values = [beta[0] - float(coefficients @ centre), *coefficients]
            return spark.createDataFrame([(t, float(c), float(-fit / n), n, positive) for t, c in zip(["intercept", *features], values)],
                                         "term string, coefficient double, log_loss double, n_rows bigint, n_positive bigint")
    raise SeparableClasses("the features separate the classes")
