"""Lenient type coercion and rounding as native Spark column expressions.

Spark runs with ANSI mode on, where ``cast('tbd' as int)`` raises.  These
helpers use ``try_cast`` and pattern checks so that dirty values become null
or a default instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.text import _col, strip_ws

# Cell values that a CSV reader with pandas-style default missing-value rules
# reads as missing.  They are matched against the whole cell, case as written.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A decimal number with optional sign, fraction and exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def null_if_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the whole cell equals one of the missing-value tokens."""
    col = _col(c)
    return F.when(col.isin(list(tokens)), F.lit(None).cast(T.StringType())).otherwise(col)


def nullify_tokens(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Apply :func:`null_if_token` to every string column of a frame."""
    tokens = list(tokens)
    return df.withColumns(
        {f.name: null_if_token(f.name, tokens)
         for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    )


def parse_bool(c: Column | str, true_text: str = "True", false_text: str = "False") -> Column:
    """Exactly ``true_text`` gives true, exactly ``false_text`` false, anything
    else null.  Boolean columns pass through unchanged."""
    col = _col(c)
    return (F.when(F.typeof(col) == "boolean", col.cast("string") == "true")
            .when(col.cast("string") == true_text, F.lit(True))
            .when(col.cast("string") == false_text, F.lit(False)))


def flag_or_false(c: Column | str) -> Column:
    """A flag read like :func:`parse_bool`, with anything else as false."""
    return F.coalesce(parse_bool(c), F.lit(False))


def parse_decimal_int(c: Column | str) -> Column:
    """Read text as a decimal number (surrounding white space ignored) and
    truncate toward zero; null when null, unreadable or out of int range."""
    text = strip_ws(_col(c).cast(T.StringType()))
    as_double = F.when(text.rlike(_DECIMAL), text.try_cast(T.DoubleType()))
    return F.when(F.abs(as_double) < 2147483648.0, as_double.try_cast(T.IntegerType()))


def int_or_zero(c: Column | str) -> Column:
    """:func:`parse_decimal_int` with null or junk becoming 0."""
    return F.coalesce(parse_decimal_int(c), F.lit(0))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero in decimal arithmetic, returned as double.

    Rounding a double directly can land on the wrong side of a half
    (201 / 200 at two places); going through a wide decimal keeps the
    exact mean's digits.
    """
    return F.round(_col(c).cast(T.DecimalType(38, 12)), places).cast(T.DoubleType())


def round_half_even(c: Column | str, places: int) -> Column:
    """Round halves to even the way numpy does: scale by ``10**places`` in
    double arithmetic, round the product to the nearest even integer on a
    tie, and scale back (so 0.07050000000000001 gives 0.07)."""
    scale = float(10 ** places)
    return F.bround(_col(c).cast(T.DoubleType()) * F.lit(scale), 0) / F.lit(scale)


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null values in decimal arithmetic (18 fractional
    digits), so that it can be rounded without double error; null when there
    are none.  An aggregate expression."""
    col = _col(c)
    return F.try_divide(F.sum(col.cast(T.DecimalType(38, 18))),
                        F.count(col).cast(T.DecimalType(20, 0)))


def rounded_mean(c: Column | str, places: int) -> Column:
    """Mean of non-null values rounded half away from zero, as double.
    An aggregate expression."""
    return F.round(exact_mean(c), places).cast(T.DoubleType())
