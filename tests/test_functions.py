"""Value-level cases of the scalar column functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.functions.coerce import (
    int_or_zero, null_if_token, parse_bool, parse_decimal_int, round_half_up, rounded_mean,
)
from encore.functions.text import contains_separator, match_key, match_key_loose, primary_entity


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("r")).collect()]


def test_primary_entity(spark):
    assert _one(spark, primary_entity, ["A ;B", ";B", None, "　Ada Vale "]) == ["A", "", "", "Ada Vale"]


def test_match_key_collapses_unicode_white_space(spark):
    assert _one(spark, match_key, ["\tA \u001fB\n", "  ADA  VALE ", None, "Cy-Lo"]) == ["a b", "ada vale", "", "cy-lo"]


def test_match_key_loose(spark):
    assert _one(spark, match_key_loose, ["Jay-O'Neil", "- A", None, 'Bo "B" Finch']) == ["jayoneil", " a", "", "bo b finch"]


def test_parse_bool(spark):
    assert _one(spark, parse_bool, ["True", "False", "yes", "true", None]) == [True, False, None, None, None]


def test_parse_decimal_int(spark):
    assert _one(spark, int_or_zero, ["2019", "2019.0", "2019.7", "tbd", None, " 2019 ", "-3.9", "1e3"]) == \
        [2019, 2019, 2019, 0, 0, 2019, -3, 1000]
    assert _one(spark, parse_decimal_int, ["n/a", "99999999999"]) == [None, None]


def test_null_tokens(spark):
    assert _one(spark, null_if_token, ["N/A", "None", "null", "", "NULL ", "Null"]) == [None, None, None, None, "NULL ", "Null"]


def test_contains_separator(spark):
    assert _one(spark, contains_separator, ["a;b", "ab", None]) == [True, False, False]


def test_round_half_up_in_decimal(spark):
    df = spark.createDataFrame([(1,)] * 199 + [(2,)], "p int")
    assert df.agg(rounded_mean("p", 2)).first()[0] == 1.01
    assert _one(spark, lambda c: round_half_up(c, 1), [0.25, -0.25, 2.45], "double") == [0.3, -0.3, 2.5]
