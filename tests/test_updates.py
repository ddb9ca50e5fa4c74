"""Updates of the stored star tables, and queries over their inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore import jobs
from encore.operators.stats import CollinearFeatures, SeparableClasses, logistic_fit
from encore.plans import load, matching, updates
from encore.plans.schemas import AWARD_CHANGES
from tests import fixture_tables as fx

# A made-up feed: an award moves to another artist, one goes, one is new.
FEED = [(1, 3, "update", 2019, "C62", "Best New Act", "Song D", "Eve Moss", True), (2, 6, "delete", None, None, None, None, None, None),
        (3, 50, "insert", 2021, "C64", "Best Song", "Song E", "Ada Vale", False)]


def _facts(star):
    """Facts by names instead of ids."""
    named = (star.fact_music.join(star.dim_artist, "artist_id").join(star.dim_time, "time_id", "left").join(star.dim_award, "award_id", "left")
             .join(star.dim_track.select("track_id", "genre"), "track_id"))
    return sorted(map(tuple, named.drop("fact_id", "artist_id", "time_id", "award_id").collect()), key=repr)


def test_an_update_keeps_out_what_the_load_did(spark, scratch):
    # Without an artist, a track and an award would match by their placeholder.
    layout, tracks = load.LoadLayout(scratch), fx.track_rows(spark)
    load.star_schema_load(spark, load.LoadInputs(tracks.where("track_id != 't4'"), fx.award_rows(spark)), layout, never_match=["", "unknown artist"])
    n_awards = load.read_star(spark, layout.warehouse).dim_award.count()
    updates.update_star(spark, layout, tracks, spark.createDataFrame([], AWARD_CHANGES))
    star = load.read_star(spark, layout.warehouse)
    assert tuple(star.fact_music.where("track_id = 't4'").select("award_id", "is_winner").first()) == (None, False)
    assert star.dim_award.count() == n_awards == 3


def test_reports_follow_changed_source_files(spark, scratch):
    fx.award_rows(spark).write.parquet(f"{scratch}/award_rows.parquet")
    for part in ("track_id < 't5'", "track_id >= 't5'"):
        fx.track_rows(spark).where(part).write.mode("append").parquet(f"{scratch}/track_rows.parquet")
        n = spark.read.parquet(f"{scratch}/track_rows.parquet").select("track_id").distinct().count()
        assert jobs.stored_star(spark, scratch).dim_track.count() == n


def test_spelling_candidates_equal_brute_force(spark):
    # Made-up names, many of them a few edits apart.
    rng = np.random.default_rng(3)
    names = sorted({"".join(rng.choice(list("ab é"), rng.integers(1, 9))) for _ in range(150)})
    tracks = spark.createDataFrame([(n,) for n in names[::2]], "artist_key string")
    awards = spark.createDataFrame([(n,) for n in names[1::2]], "artist_key string")
    both = tracks.select(F.col("artist_key").alias("t")).join(awards.select(F.col("artist_key").alias("a")), F.levenshtein("t", "a") <= 2)
    found = matching.spelling_candidates(tracks, awards).select("track_key", "award_key")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, both.collect()))
    # The many probes of the award keys are never gathered for a broadcast.
    assert "SortMergeJoin [length" in found._jdf.queryExecution().executedPlan().toString()


def test_logistic_fit(spark):
    rows = [(0.0, False)] * 3 + [(0.0, True)] + [(1.0, True)] * 3 + [(1.0, False)] + [(None, True)]
    fit = {r.term: r for r in logistic_fit(spark.createDataFrame(rows, "x double, won boolean"), "won", ["x"]).collect()}
    assert fit["intercept"].coefficient == pytest.approx(-np.log(3)) and fit["x"].coefficient == pytest.approx(2 * np.log(3))
    assert (fit["x"].n_rows, fit["x"].n_positive) == (8, 4)
    assert fit["x"].log_loss == pytest.approx(-(0.75 * np.log(0.75) + 0.25 * np.log(0.25)))
    split = spark.createDataFrame([(float(i), i > 4) for i in range(10)], "x double, won boolean")
    with pytest.raises(SeparableClasses):
        logistic_fit(split, "won", ["x"])
    with pytest.raises(CollinearFeatures):
        logistic_fit(spark.createDataFrame(rows, "x double, won boolean").withColumn("y", F.col("x") * 2), "won", ["x", "y"])
