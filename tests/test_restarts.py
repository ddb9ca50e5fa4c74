"""Stopped and repeated runs end where uninterrupted ones end, and small
rules that once gave wrong values."""

from __future__ import annotations

import pytest

from encore.functions.coerce import flag_or_false
from encore.operators.constraints import check_constraints
from encore.operators.stats import linear_fit
from encore.plans import load
from encore.plans.schemas import STAR_SCHEMAS
from encore.sources.csv import scan_csv
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tests import fixture_tables as fx


@pytest.mark.parametrize("stage", ["raw", "clean", "merged", "export"])
def test_resume_never_reads_an_earlier_load(spark, scratch, stage):
    whole = load.LoadInputs(fx.track_rows(spark), fx.award_rows(spark))
    first = whole.track_rows.agg(F.min("row_id")).first()[0]
    fewer = load.LoadInputs(whole.track_rows.where(F.col("row_id") <= first + 1), whole.award_rows)
    layout, plain = load.LoadLayout(f"{scratch}/resumed"), load.LoadLayout(f"{scratch}/plain")
    load.star_schema_load(spark, whole, layout)
    load.star_schema_load(spark, fewer, layout, stop_after=stage)
    resumed, expected = load.star_schema_load(spark, fewer, layout, resume=True), load.star_schema_load(spark, fewer, plain)
    assert resumed.counts == expected.counts
    assert spark.read.option("header", True).option("multiLine", True).csv(layout.merged_csv).count() == expected.counts["merged"]


def test_creating_star_tables_keeps_stored_rows(spark, scratch):
    layout = load.LoadLayout(scratch)
    load.star_schema_load(spark, load.LoadInputs(fx.track_rows(spark), fx.award_rows(spark)), layout)
    before = {name: df.count() for name, df in load.read_star(spark, layout.warehouse).as_dict().items()}
    assert not load.create_star_tables(spark, layout.warehouse)
    assert {name: df.count() for name, df in load.read_star(spark, layout.warehouse).as_dict().items()} == before
    assert load.query_star(spark, layout.warehouse, "SELECT count(*) AS n FROM fact_music").first().n == before["fact_music"]
    assert load.create_star_tables(spark, f"{layout.warehouse}-new")
    assert set(before) == set(STAR_SCHEMAS)


def test_whole_numbers_with_a_decimal_point_are_read(spark, scratch):
    with open(f"{scratch}/t.csv", "w") as f:
        f.write("n,m\n55.0,1\n7,\n5.5,2\nx,3\n")
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("m", T.IntegerType())])
    assert sorted(((r.n, r.m) for r in scan_csv(spark, f"{scratch}/t.csv", schema).collect()), key=str) == sorted([(55, 1), (7, None), (None, 2), (None, 3)], key=str)


def test_nulls_break_uniqueness_and_keys_once(spark):
    t = spark.createDataFrame([(1,), (1,), (None,), (None,), (3,), (4,), (4,)], "k int")
    ref = spark.createDataFrame([(1,), (3,)], "k int")
    rules = [("t", "unique", "k", None), ("t", "primary_key", "k", None), ("t", "foreign_key", "k", ("ref", "k"))]
    found = {r.rule: r.violations for r in check_constraints({"t": t, "ref": ref}, rules).collect()}
    assert found == {"unique": 4, "primary_key": 4, "foreign_key": 2}


def test_flags_and_the_smallest_linear_fit(spark):
    t = spark.createDataFrame([("True", True), ("yes", False), ("maybe", None), (None, True)], "a string, b boolean")
    assert [tuple(r) for r in t.select(flag_or_false("a"), flag_or_false("b")).collect()] == [(True, True), (False, False), (False, False), (False, True)]
    line = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0)], "x double, y double")
    fit = {r.term: r.coefficient for r in linear_fit(line, "y", ["x"]).collect()}
    assert fit["x"] == pytest.approx(2) and fit["intercept"] == pytest.approx(1)
