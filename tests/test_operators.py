"""Generic operators checked against brute-force results on small inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators.cleaning import dedup_rare_repeats
from encore.operators.constraints import check_constraints
from encore.operators.joins import _by_key_bits, with_keys_in, without_keys_in
from encore.operators.ordering import add_positions, with_surrogate_key
from encore.operators.quantiles import grouped_quantiles
from encore.operators.stats import CollinearFeatures, correlation_matrix, linear_fit
from encore.plans.star import place_tracks


def test_positions_match_a_sorted_enumeration(spark):
    rows = [(i, f"k{(i * 7919) % 97:03d}", (i * 31) % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k string, w long")
    got = {r.id: r.pos for r in add_positions(df, ["k", "id"], "pos", num_partitions=7).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert got == {r[0]: i for i, r in enumerate(order)}
    weighted = {r.id: r.pos for r in add_positions(df, ["k", "id"], "pos", weight_col="w",
                                                    num_partitions=5).collect()}
    total, want = 0, {}
    for r in order:
        want[r[0]] = total
        total += r[2]
    assert weighted == want


def test_surrogate_keys_are_dense_and_sorted(spark):
    names = ["b", "a", "ä", "B", " a", "z"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [tuple(r) for r in with_surrogate_key(df, ["name"], "id", num_partitions=3).orderBy("id").collect()]
    assert got == [(i + 1, n) for i, n in enumerate(sorted(names, key=lambda s: s.encode("utf-8")))]


def test_grouped_quantiles_interpolate_like_pandas(spark):
    import pandas as pd
    rows = [("a", v) for v in [1.0, 2.0, 3.0, 10.0]] + [("b", v) for v in [5.0, None, 5.0, 7.5, 1.0, 2.0, 2.0]]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q1, r.q2, r.q3) for r in grouped_quantiles(df, ["g"], "v", {"q1": .25, "q2": .5, "q3": .75}).collect()}
    assert got["a"] == (1.75, 2.5, 4.75)
    s = pd.Series([5.0, 5.0, 7.5, 1.0, 2.0, 2.0])
    assert got["b"] == pytest.approx(tuple(s.quantile([.25, .5, .75])))


def test_correlation_pairwise_nulls_and_constant(spark):
    rows = [(1.0, 1.0, 3.0), (2.0, 5.0, 3.0), (None, 9.0, 3.0), (7.0, 3.0, 3.0), (4.0, None, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    m = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert m[("a", "b")] == pytest.approx(0.155543, abs=1e-6)
    assert m[("a", "b")] == m[("b", "a")]
    assert m[("c", "a")] is None and m[("c", "c")] is None and m[("a", "a")] == 1.0


def test_linear_fit_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3))
    y = 2.0 + x @ np.array([1.5, -0.5, 0.25]) + rng.normal(scale=0.1, size=300)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)] + [(None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    fit = {r.term: r for r in linear_fit(df, "y", ["a", "b", "c"]).collect()}
    design = np.column_stack([np.ones(300), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    for term, b in zip(["intercept", "a", "b", "c"], beta):
        assert fit[term].coefficient == pytest.approx(b, rel=1e-9, abs=1e-9)
    resid = y - design @ beta
    assert fit["a"].r2 == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())))
    assert fit["a"].n_rows == 300


def test_linear_fit_reports_collinearity(spark):
    df = spark.range(50).select(F.col("id").cast("double").alias("a"), (F.col("id") * 2.0).alias("b"),
                                (F.col("id") % 7).cast("double").alias("y"))
    with pytest.raises(CollinearFeatures):
        linear_fit(df, "y", ["a", "b"])


def test_tracks_know_whether_their_artist_has_awards(spark):
    tracks = spark.createDataFrame([(1, "t1", "Ana", "ana"), (2, "t2", "Bo", "bo"), (3, "t3", "ANA", "ana")],
                                   "row_id long, track_id string, artist_primary string, artist_key string")
    awards = spark.createDataFrame([("ana",), ("ana",), ("cy",)], "artist_key string")
    artists = spark.createDataFrame([(1, "ANA"), (2, "Ana"), (3, "Bo")], "artist_id long, artist_name string")
    placed = {tuple(r) for r in place_tracks(tracks, awards, artists).select("track_id", "artist_id", "_has_awards", "_base").collect()}
    assert placed == {("t1", 2, True, 0), ("t2", 3, False, 2), ("t3", 1, True, 3)}


def test_references_and_their_keys_are_counted_together(spark):
    keys = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long")
    users = spark.createDataFrame([(1, 2), (3, 2), (3, None), (None, 4)], "a long, b long")
    rules = [("keys", "primary_key", "id", None), ("keys", "not_null", "id", None), ("users", "foreign_key", "a", ("keys", "id")),
             ("users", "foreign_key", "b", ("keys", "id")), ("users", "primary_key", "a", None)]
    report = check_constraints({"keys": keys, "users": users}, rules)
    assert sorted(map(tuple, report.collect())) == [
        ("keys", "not_null", "id", 1), ("keys", "primary_key", "id", 2), ("users", "foreign_key", "a", 2),
        ("users", "foreign_key", "b", 1), ("users", "primary_key", "a", 2)]
    # Rows that share a key are counted before they move, not joined one by one.
    assert "Join" not in report._jdf.queryExecution().executedPlan().toString()


def test_rare_repeats_are_dropped_without_moving_single_rows(spark):
    rows = [(f"k{i % 900}", i) for i in range(1000)] + [(None, 1001), (None, 1000)]
    df = spark.createDataFrame(rows, "k string, row_id long").repartition(3, "row_id").withColumn("part", F.spark_partition_id())
    df = df.localCheckpoint()
    kept = dedup_rare_repeats(df, ["k"])
    assert sorted(r.row_id for r in kept.collect()) == [*range(900), 1000]
    # 800 keys occur once; their rows are still in the partitions that they came from.
    stayed = kept.groupBy("part", F.spark_partition_id().alias("now")).count().orderBy(F.desc("count")).limit(3)
    assert sum(r["count"] for r in stayed.collect()) >= 800


def test_rows_are_parted_by_keys_without_moving_the_others(spark):
    rows = [(f"k{i % 4000}", i) for i in range(8000)] + [(None, -1)]
    df = spark.createDataFrame(rows, "k string, i long")
    keys = [f"k{i}" for i in range(0, 6000, 40)]
    table = spark.createDataFrame([(k,) for k in [*keys, keys[0], None]], "k string")
    held = set(keys)
    assert sorted(r.i for r in with_keys_in(df, table, "k").collect()) == sorted(i for k, i in rows if k in held)
    assert sorted(r.i for r in without_keys_in(df, table, "k").collect()) == sorted(i for k, i in rows if k not in held)
    assert without_keys_in(df, table.limit(0), "k").count() == len(rows)
    may_be, others = _by_key_bits(df, table, "k")
    assert may_be.count() + others.count() == len(rows) and may_be.count() < 220
