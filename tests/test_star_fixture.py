"""The whole load on the hand-built fixture, checked value by value."""

from __future__ import annotations

import pytest

from encore.plans import load, profiles, reports
from encore.plans.cleaning import award_source_rows, clean_awards, clean_tracks, track_rows_raw
from encore.plans.star import merge_tracks_awards
from tests import fixture_tables as fx


@pytest.fixture(scope="module")
def loaded(spark):
    import tempfile
    layout = load.LoadLayout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    inputs = load.LoadInputs(fx.track_rows(spark), fx.award_rows(spark))
    result = load.star_schema_load(spark, inputs, layout)
    return layout, result, load.read_star(spark, layout.warehouse)


def test_counts(loaded):
    _, result, _ = loaded
    assert result.counts == {"tracks_clean": 7, "awards_clean": 6, "merged": 9, "dim_artist": 6,
                             "dim_track": 7, "dim_time": 2, "dim_award": 4, "fact_music": 9}


def test_dimensions(loaded):
    _, _, star = loaded
    assert [tuple(r) for r in star.dim_artist.orderBy("artist_id").collect()] == [
        (1, "ADA  VALE"), (2, "Ada Vale"), (3, "Bo Finch"), (4, "Cy-Lo"), (5, "Eve Moss"), (6, "Unknown Artist")]
    assert [tuple(r) for r in star.dim_time.orderBy("time_id").collect()] == [(1, 2018), (2, 2019)]
    assert [tuple(r) for r in star.dim_award.orderBy("award_id").collect()] == [
        (1, "Best New Act", "C62", "Bo Finch"), (2, "Best Song", "C61", "Song A"),
        (3, "Best Song", "C62", "Song C"), (4, "Unknown Category", "Unknown Ceremony", "Unknown Nominee")]


def test_facts(loaded):
    _, _, star = loaded
    assert [tuple(r) for r in star.fact_music.orderBy("fact_id").collect()] == [
        (1, 2, "t1", 1, 2, 80, True, True),
        (2, 2, "t1", 1, 2, 80, True, True),
        (3, 1, "t2", 1, 2, 60, True, True),
        (4, 1, "t2", 1, 2, 60, True, True),
        (5, 3, "t3", 2, 1, 0, True, True),
        (6, 6, "t4", None, 4, 30, True, True),
        (7, 4, "t5", None, None, 45, False, False),
        (8, 6, "t6", None, None, 20, False, False),
        (9, 5, "t7", 2, 3, 55, False, True),
    ]


def test_reports(loaded):
    _, _, star = loaded
    assert tuple(reports.winner_nominee_totals(star).first()) == (6, 7)
    assert {tuple(r) for r in reports.popularity_by_status(star).collect()} == {
        ("Nominated", 55.0, 1), ("Winner", 51.67, 6), ("No Award", 32.5, 2)}
    assert [tuple(r) for r in reports.yearly_nominations_vs_wins(star).collect()] == [(2018, 4, 4), (2019, 2, 1)]
    assert [tuple(r) for r in reports.top_categories_by_wins(star).collect()] == [
        ("Best Song", 4), ("Best New Act", 1), ("Unknown Category", 1)]
    assert reports.nominated_genre_popularity(star).count() == 0
    assert tuple(reports.headline_kpis(star).first()) == (7, 6, 4, 51.7, 40.0, 2)


def test_loose_key_overlap(spark):
    tracks = track_rows_raw(fx.track_rows(spark))
    awards = award_source_rows(fx.award_rows(spark))
    assert tuple(profiles.artist_key_overlap(tracks, awards).first()) == (5, 4, 4, 1.0)


def test_splitting_hot_keys_changes_no_row(spark):
    """Merged rows and their fact ids stay the same however few joined rows a
    task may produce."""
    tracks = clean_tracks(track_rows_raw(fx.track_rows(spark)))
    awards = clean_awards(award_source_rows(fx.award_rows(spark)))
    plain, split = (merge_tracks_awards(tracks, awards, rows_per_task=n)[0] for n in (1000, 1))
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, split.collect()), key=repr)


def test_facts_follow_from_narrow_columns(spark):
    """Facts don't depend on how hot keys are split, and no whole track row is
    joined by its id to make them."""
    tracks = clean_tracks(track_rows_raw(fx.track_rows(spark)))
    awards = clean_awards(award_source_rows(fx.award_rows(spark)))
    merged, made = merge_tracks_awards(tracks, awards, rows_per_task=1000)
    split = merge_tracks_awards(tracks, awards, rows_per_task=1)[1]["facts"]
    facts = sorted(map(tuple, made["facts"].collect()), key=repr)
    assert facts == sorted(map(tuple, split.collect()), key=repr) and len(facts) == merged.count() == 9
    assert "Join [track_id" not in merged._jdf.queryExecution().executedPlan().toString()


def test_keys_that_never_match(spark, scratch):
    layout = load.LoadLayout(scratch)
    load.star_schema_load(spark, load.LoadInputs(fx.track_rows(spark), fx.award_rows(spark)), layout,
                          never_match=["", "unknown artist"])
    star = load.read_star(spark, layout.warehouse)
    assert tuple(star.fact_music.where("track_id = 't4'").select("award_id", "is_winner", "popularity").first()) == (None, False, 30)
    assert star.fact_music.count() == 9 and star.dim_award.count() == 3


def test_failed_validation_keeps_previous_tables(spark, loaded):
    layout, _, before = loaded
    star = load.read_star(spark, layout.warehouse)
    broken = load.StarTables(star.dim_artist.union(star.dim_artist), star.dim_track, star.dim_time,
                             star.dim_award, star.fact_music)
    with pytest.raises(load.ConstraintViolation):
        load.replace_star(spark, broken, layout.warehouse)
    after = load.read_star(spark, layout.warehouse)
    assert after.dim_artist.count() == 6


def test_rerun_is_identical(spark, loaded):
    layout, _, star = loaded
    inputs = load.LoadInputs(fx.track_rows(spark), fx.award_rows(spark))
    load.star_schema_load(spark, inputs, layout)
    again = load.read_star(spark, layout.warehouse)
    for name in ("dim_artist", "dim_award", "fact_music"):
        assert sorted(map(tuple, getattr(star, name).collect()), key=repr) == \
            sorted(map(tuple, getattr(again, name).collect()), key=repr)


def test_star_views_answer_sql(spark, loaded):
    layout, _, _ = loaded
    load.register_star_views(spark, layout.warehouse, prefix="fx_")
    row = spark.sql("SELECT count(*) AS n, count_if(is_winner) AS w FROM fx_fact_music f "
                    "JOIN fx_dim_artist a USING (artist_id) WHERE a.artist_name <> 'Cy-Lo'").first()
    assert (row.n, row.w) == (8, 6)
