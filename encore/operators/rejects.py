"""Telling sound rows from those that fail a check.

A row's failures are an array computed beside its columns, so that both the
accepted and the rejected rows come from plain filters that run where the rows
are read: no shuffle, and no row is lost between the two.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING = "missing"
UNREADABLE = "unreadable"


@dataclass(frozen=True)
class Check:
    """When a column's value counts as missing, and when as unreadable.  A
    condition that is null doesn't hold."""

    column: str
    missing: Column | None = None
    unreadable: Column | None = None

    def reason(self) -> Column:
        found = F.lit(None).cast("string")
        if self.unreadable is not None:
            found = F.when(self.unreadable, F.lit(UNREADABLE)).otherwise(found)
        return found if self.missing is None else F.when(self.missing, F.lit(MISSING)).otherwise(found)


def _failures(checks: Sequence[Check]) -> Column:
    entries = [F.struct(F.lit(c.column).alias("column_name"), c.reason().alias("reason"),
                        F.col(f"`{c.column}`").cast("string").alias("value")) for c in checks]
    return F.filter(F.array(*entries), lambda failure: failure["reason"].isNotNull())


def accepted_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """The rows that pass every check, unchanged."""
    return df.where(F.size(_failures(checks)) == 0)


def rejected_rows(df: DataFrame, checks: Sequence[Check], table_name: str, key: str = "row_id") -> DataFrame:
    """One row per rejected row and failing column, with the reason and the
    column's text as it was read."""
    return (df.select(F.lit(table_name).alias("table_name"), key, F.explode(_failures(checks)).alias("failure"))
            .select("table_name", key, "failure.*"))
