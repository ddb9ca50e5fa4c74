"""Declarative table constraints checked as Spark aggregations.

Each rule becomes a count of violating rows.  All single-table rules of a
table are answered by one aggregation over it.  A referenced key and all that
refers to it are counted together, per key, which answers the key's own
``primary_key`` rule too; a key that many rows share moves once per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """A table breaks one of its declared rules."""


def _rule_expr(rule: str, column: str) -> Column:
    c = F.col(column)
    rows = F.count(F.lit(1))
    if rule == "primary_key":
        return rows - F.count_distinct(c)
    if rule == "unique":
        return rows - F.count_distinct(c)
    if rule == "not_null":
        return F.count_if(c.isNull())
    if rule.startswith("max_length_"):
        limit = int(rule.rsplit("_", 1)[1])
        return F.count_if(F.length(c) > F.lit(limit))
    raise ValueError(f"unknown rule {rule}")


def check_constraints(
    tables: Mapping[str, DataFrame],
    rules: Sequence[tuple[str, str, str, tuple[str, str] | None]],
) -> DataFrame:
    """One row per rule: ``table_name, rule, column_name, violations``.

    Rules are ``(table, rule, column, reference)`` with rule one of
    ``primary_key`` and ``unique`` (rows minus distinct non-null values, so each
    null counts), ``not_null``, ``max_length_<n>`` or
    ``foreign_key`` (non-null values missing from ``reference = (table,
    column)``; null references pass).
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    references: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for table, rule, column, ref in rules:
        if rule == "foreign_key":
            references.setdefault(ref, []).append((table, column))
    for table, rule, column, _ in rules:
        if rule != "foreign_key" and not (rule == "primary_key" and (table, column) in references):
            by_table.setdefault(table, []).append((rule, column))
    for key, users in references.items():
        sides = [tables[table].select(F.col(column).alias("_key"), F.lit(i).alias("_side")) for i, (table, column) in enumerate([key, *users])]
        per_key = reduce(DataFrame.union, sides).groupBy("_key").agg(*[F.count_if(F.col("_side") == i).alias(f"n{i}") for i in range(len(sides))])
        known = F.col("_key").isNotNull()
        counted = [("foreign_key", *user, F.sum(F.when(known & (F.col("n0") == 0), F.col(f"n{i}")))) for i, user in enumerate(users, 1)]
        if any((table, rule, column) == (key[0], "primary_key", key[1]) for table, rule, column, _ in rules):
            counted.append(("primary_key", *key, F.sum("n0") - F.count_if(known & (F.col("n0") > 0))))
        wide = per_key.agg(*[F.coalesce(n, F.lit(0)).cast("bigint").alias(f"v{i}") for i, (*_, n) in enumerate(counted)])
        stacked = ", ".join(f"'{table}', '{rule}', '{column}', v{i}" for i, (rule, table, column, _) in enumerate(counted))
        parts.append(wide.selectExpr(f"stack({len(counted)}, {stacked}) AS (table_name, rule, column_name, violations)"))
    for table, table_rules in by_table.items():
        aggs = [_rule_expr(rule, column).cast("bigint").alias(f"v{i}")
                for i, (rule, column) in enumerate(table_rules)]
        wide = tables[table].agg(*aggs)
        stacked = ", ".join(f"'{rule}', '{column}', v{i}" for i, (rule, column) in enumerate(table_rules))
        parts.append(wide.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(table_rules)}, {stacked}) AS (rule, column_name, violations)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
