"""Recordings, awards by work, artist identities, award people, rejects and the
report cube against values worked out by hand (all names are made up)."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.plans import artists, load, rejects, reports, works
from encore.plans.cleaning import award_source_rows, clean_awards, clean_tracks, track_rows_raw
from encore.plans.schemas import AWARD_ROWS, TRACK_ROWS
from encore.plans.star import StarTables
from tests import fixture_tables


def tracks(spark, rows):
    """Catalogue rows from (track_id, artists, album, title, popularity, duration, genre)."""
    full = [(i, t, a, album, title, p, d, "False", 0.5, 0.5, 1, -5.0, 1, 0.1, 0.2, 0.0, 0.1, 0.5, 120.0, 4, g)
            for i, (t, a, album, title, p, d, g) in enumerate(rows)]
    return spark.createDataFrame(full, TRACK_ROWS)


def awards(spark, rows):
    """Award rows from (year, category, nominee, artist, workers, winner)."""
    full = [(i, y, "C1", None, None, c, n, a, w, None, win) for i, (y, c, n, a, w, win) in enumerate(rows)]
    return spark.createDataFrame(full, AWARD_ROWS)


def cleaned(track_df, award_df):
    return clean_tracks(track_rows_raw(track_df)), clean_awards(award_source_rows(award_df))


def bag(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect()), key=repr)


def test_recordings_chain_over_lengths_and_leave_unnamed_tracks_alone(spark):
    df = tracks(spark, [
        ("b", "Ada Vale", "A", "Dawn", 5, 10000, "pop"), ("a", " ada  VALE", "B", "dawn ", None, 12000, "pop"),
        ("c", "Ada Vale;Bo", "C", "DAWN", 9, 14000, "pop"), ("d", "Ada Vale", "D", "Dawn", 70, 16001, "pop"),
        ("e", "Ada Vale", "D", "Dawn", 1, None, "pop"), ("f", None, "D", "Dawn", 1, 10000, "pop"), ("g", None, "D", "Dawn", 2, 10000, "pop"),
        ("h", "Ada Vale", "D", None, None, 10000, "pop"), ("i", "Ada Vale", "D", "Dawn", 3, 10000, "pop")])
    assert bag(works.recording_groups(clean_tracks(track_rows_raw(df)))) == [
        ("a", "a", 4, 9), ("b", "a", 4, 9), ("c", "a", 4, 9), ("d", "d", 1, 70), ("e", "e", 1, 1), ("f", "f", 1, 1), ("g", "g", 1, 2),
        ("h", "h", 1, None), ("i", "a", 4, 9)]


def test_awards_count_for_the_tracks_they_name(spark):
    t, a = cleaned(
        tracks(spark, [("t1", "Ada", "Dawn", "Dawn", 5, 1, "pop"), ("t2", "Ada", "Dawn", "Dusk", 6, 1, "pop"),
                       ("t3", "Ada", "Ada", "Noon", 7, 1, "pop"), ("t4", None, None, None, None, 1, "pop")]),
        awards(spark, [("2001", "Song", " DAWN", "Ada", None, "True"), ("2001", "Song", "Dawn", "ada", "w", "False"),
                       ("tbd", "Song", "Dusk", "Ada", None, None), ("2001", "Artist", "Ada", "Ada", None, "True"),
                       ("2001", "Song", None, None, None, "True")]))
    assert bag(works.award_facts_by_work(t, a)) == sorted([
        ("t1", 2001, "Song", "Ada", 5, 2, True, True), ("t2", 2001, "Song", "Ada", 6, 2, True, False),
        ("t2", None, "Song", "Ada", 6, 1, False, True), ("t3", None, None, "Ada", 7, 0, False, False),
        ("t4", None, None, "Unknown Artist", None, 0, False, False)], key=repr)


def test_spellings_of_an_artist_are_one_identity(spark):
    t, a = cleaned(
        tracks(spark, [("t1", "Cy-Lo; CyLo ", "A", "A", 1, 1, "pop"), ("t2", "Bo;Cylo", "A", "A", 1, 1, "pop"), ("t3", None, "A", "A", 1, 1, "pop"),
                       ("t4", "Salt & Rye", "A", "A", 1, 1, "pop"), ("t5", "Salt", "A", "A", 1, 1, "pop"), ("t6", "Rye", "A", "A", 1, 1, "pop")]),
        awards(spark, [("2001", "Song", "X", "Bo & cy-lo", None, "True"), ("2001", "Song", "Y", "Bo & Nobody", None, "True"),
                       ("2001", "Song", "Z", "Salt & Rye", None, "False"), ("2001", "Song", None, None, None, "True")]))
    spellings = artists.artist_spellings(t, a)
    assert bag(artists.artist_master(spellings)) == sorted([
        ("bo", "Bo", 1, 1, 1, 1), ("bo & nobody", "Bo & Nobody", 1, 0, 1, 1), ("cylo", "Cy-Lo", 4, 2, 1, 1), ("rye", "Rye", 1, 1, 0, 0),
        ("salt", "Salt", 1, 1, 0, 0), ("salt & rye", "Salt & Rye", 1, 1, 1, 0)], key=repr)


def test_award_people_have_roles_wins_and_tracks(spark):
    t, a = cleaned(
        tracks(spark, [("t1", "Ada;Bo Finch", "A", "A", 1, 1, "pop")]),
        awards(spark, [("2001", "Song", "X", "Ada", "Bo Finch, producer;Cy, Jr., engineer; ,mixer;Dee", "False"),
                       ("2001", "Song", "X", "Ada", "bo  finch, Engineer", "True"), ("tbd", "Song", "X", "Ada", "Dee,", None),
                       ("2003", "Song", "X", "Ada", "N/A", "True")]))
    assert bag(artists.award_people(t, a)) == [
        ("bo finch", ("engineer", "producer"), 1, 1, 2001, 2001, 1), ("cy, jr.", ("engineer",), 1, 1, 2001, 2001, 0),
        ("dee", (), 2, 1, 2001, 2001, 0)]


def test_gap_between_winners_and_others_takes_artists_as_independent(spark):
    t, a = cleaned(
        tracks(spark, [("t1", "Ada", "A", "A", 10, 1, "pop"), ("t2", "Ada", "A", "A", 20, 1, "pop"), ("t3", "Bo", "A", "A", 60, 1, "pop"),
                       ("t4", "Cy", "A", "A", 10, 1, "pop"), ("t5", "Dee", "A", "A", 30, 1, "folk"), ("t6", "Dee", "A", "A", None, 1, "folk"),
                       ("t7", None, "A", "A", 90, 1, "folk")]),
        awards(spark, [("2001", "Song", "X", "Ada", None, "True"), ("2001", "Song", "X", "Bo", None, "True"), ("2001", "Song", "X", "Cy", None, "False")]))
    # Winners: mean 30, artists off by (30 - 60) / 3 and (60 - 30) / 3; others: mean 20, off by 10 / 2 each.
    assert bag(artists.winner_popularity_gap(t, a)) == sorted([
        (None, 3, 2, 2, 2, 10.0, round((100 + 100 + 25 + 25) ** 0.5, 6)), ("pop", 3, 1, 2, 1, 20.0, None), ("folk", 0, 1, 0, 1, None, None)], key=repr)


def test_rejected_and_accepted_rows_make_up_the_source(spark, scratch):
    source = load.LoadInputs(fixture_tables.track_rows(spark), fixture_tables.award_rows(spark))
    layout = load.LoadLayout(scratch)
    rejected = rejects.load_sound_rows(spark, source, layout)
    assert bag(rejected) == [
        ("award_rows", 4, "artist", "missing", None), ("award_rows", 4, "category", "missing", None), ("award_rows", 4, "year", "unreadable", "tbd"),
        ("award_rows", 6, "winner", "unreadable", "maybe"), ("track_rows", 4, "artists", "missing", None), ("track_rows", 6, "artists", "missing", ";Dee")]
    raw = {name: load.staged(spark, layout, "raw", name).count() for name in ("tracks_raw", "awards_raw")}
    assert raw == {"tracks_raw": len(fixture_tables.TRACKS) - 2, "awards_raw": len(fixture_tables.AWARDS) - 2}
    assert {r.artist_name for r in load.read_star(spark, layout.warehouse).dim_artist.collect()} == {"Ada Vale", "ADA  VALE", "Bo Finch", "Cy-Lo", "Eve Moss"}


def _star(spark, facts, years=((1, 2001), (2, 2002))):
    return StarTables(
        dim_artist=spark.createDataFrame([(1, "Ada"), (2, "Bo")], "artist_id long, artist_name string"),
        dim_track=spark.createDataFrame([("t1", "pop"), ("t2", "pop"), ("t3", "folk")], "track_id string, genre string"),
        dim_time=spark.createDataFrame(list(years), "time_id long, year int"),
        dim_award=spark.createDataFrame([(1, "Song", "C", "X"), (2, "Song", "C", "Y")],
                                        "award_id long, category string, ceremony_title string, nominee_name string"),
        fact_music=spark.createDataFrame(facts, "artist_id long, track_id string, time_id long, award_id long, popularity int, is_winner boolean, is_nominated boolean"))


def test_cube_counts_tracks_and_artists_once_per_combination(spark):
    cube = reports.award_report_cube(_star(spark, [
        (1, "t1", 1, 1, 10, True, True), (1, "t1", 1, 2, 10, False, True), (1, "t2", None, 1, 11, False, True),
        (2, "t3", 1, 1, None, True, True), (2, "t3", None, None, None, False, False)]))
    rows = {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()}
    assert rows[(False, False, False, None, None, None)] == (4, 2, 3, 2, 10.33)
    assert rows[(True, False, False, 2001, None, None)] == (3, 2, 2, 2, 10.0)
    assert rows[(True, False, False, None, None, None)] == (1, 0, 1, 1, 11.0)
    assert rows[(False, False, True, None, None, "folk")] == (1, 1, 1, 1, None)
    assert rows[(True, True, True, 2001, "Song", "pop")] == (2, 1, 1, 1, 10.0)
    totals = cube.groupBy("by_year", "by_category", "by_genre").agg(F.sum("fact_rows").alias("n")).collect()
    assert [r.n for r in totals] == [4] * 8
