"""CSV round trips, the change feed and the streaming jobs."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from encore.plans import load
from encore.plans.schemas import AWARD_CHANGES, TRACK_ROWS
from encore.sources.csv import export_csv, read_back_csv, scan_csv, scan_csv_splits
from encore.streaming import catalogue_dedup, latest_changes
from encore.streaming.upsert import VersionedTable


def test_csv_reads_quotes_line_breaks_and_index_column(spark, scratch):
    path = f"{scratch}/in.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(',name,score\n0,"He said ""hi"", ok",1\n1,"two\nlines",N/A\n2,None,3\n')
    rows = scan_csv(spark, path, schema=None).orderBy(F.col("row_id").cast("int")).collect()
    assert [tuple(r) for r in rows] == [("0", 'He said "hi", ok', "1"), ("1", "two\nlines", None),
                                        ("2", None, "3")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splits_of_a_csv_file_give_the_rows_of_the_whole(spark, scratch, line_end):
    # Made-up cells: quotes, separators and line breaks at random places, blank lines, short and long rows.
    rng = random.Random(5)
    pieces = ["a", "é", " ", '""', ",", line_end, line_end * 2, "N/A", "7"]
    os.makedirs(f"{scratch}/in")
    for name in ("x", "y"):
        with open(f"{scratch}/in/{name}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(",name,note" + line_end)
            for i in range(400):
                cells = ['"' + "".join(rng.choices(pieces, k=rng.randrange(9))) + '"' for _ in range(rng.choice([1, 2, 2, 2, 3]))]
                f.write(",".join([f"{name}{i}", *cells]) + line_end * rng.choice([1, 1, 1, 2]))
            f.write(f"{name}-last,,plain")
    want = scan_csv(spark, f"{scratch}/in").collect()
    settings = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    kept = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert spark.read.text(f"{scratch}/in").rdd.getNumPartitions() > 10
        got = scan_csv_splits(spark, f"{scratch}/in").collect()
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
    assert len(want) == 802 and sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_csv_export_round_trip_keeps_text(spark, scratch):
    df = spark.createDataFrame([(" pad ", 'q"q', True, 1), ("a,b\nc", "Ünï　", False, None)],
                               "a string, b string, flag boolean, n int")
    n = export_csv(df, f"{scratch}/out/deeper")
    assert n == 2
    raw = spark.read.text(f"{scratch}/out/deeper").collect()
    assert any('"q""q"' in r.value for r in raw) and any("True" in r.value for r in raw)
    back = read_back_csv(spark, f"{scratch}/out/deeper", df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_a_compressed_export_reads_back(spark, scratch):
    df = spark.createDataFrame([(" a\nb", True), ('"', False)], "a string, flag boolean")
    assert export_csv(df, f"{scratch}/out", compression="gzip") == 2
    back = read_back_csv(spark, f"{scratch}/out", df.schema)
    assert all(name.endswith(".csv.gz") for name in back.inputFiles())
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_a_large_partition_is_exported_as_several_files(spark, scratch):
    df = spark.range(10).coalesce(1)
    assert export_csv(df, f"{scratch}/out", rows_per_file=4) == 10
    back = read_back_csv(spark, f"{scratch}/out", df.schema)
    assert len(back.inputFiles()) == 3 and sorted(r.id for r in back.collect()) == list(range(10))


def _feed(spark):
    # Made-up change feed: late rows, a repeated delivery, a delete followed by
    # an update, and an update for an id that was never ingested.
    rows = [
        (1, 10, "update", "2020-01-05 00:00:00", 2001, "T", "Cat", "Nom", "Art", None, None, True),
        (2, 10, "update", "2020-01-03 00:00:00", 2002, "T", "Cat", "Nom", "Old", None, None, False),
        (2, 10, "update", "2020-01-03 00:00:00", 2002, "T", "Cat", "Nom", "Old", None, None, False),
        (3, 11, "delete", "2020-01-04 00:00:00", None, None, None, None, None, None, None, None),
        (4, 11, "update", "2020-01-02 00:00:00", 1999, "T", "Cat", "Nom", "Late", None, None, True),
        (5, 99, "update", "2020-01-06 00:00:00", 2010, "T", "Cat", "N/A", "New", None, None, True),
        (6, 12, "update", "2020-01-05 00:00:00", 1990, "T", "Cat", "Nom", "Tie-lo", None, None, True),
        (7, 12, "update", "2020-01-05 00:00:00", 1991, "T", "Cat", "Nom", "Tie-hi", None, None, True),
    ]
    return spark.createDataFrame(rows, "change_id long, award_id long, op string, changed_at string, year int, "
                                 "title string, category string, nominee string, artist string, workers string, "
                                 "img string, winner boolean").withColumn("changed_at", F.to_timestamp("changed_at"))


def _source(spark):
    return spark.createDataFrame(
        [(10, "2000", "T", "Cat", "Nom", "Orig", None, None, "True"),
         (11, "tbd", "T", "Cat", "Nom", "Gone", None, None, "False"),
         (12, " 1980 ", "T", "Cat", "Nom", "Tie", None, None, None),
         (13, "1970.0", "T", "Cat", "Nom", "Kept", None, None, "yes")],
        "row_id long, year string, title string, category string, nominee string, artist string, "
        "workers string, img string, winner string").select(
        "row_id", "year", "title", F.lit(None).cast("timestamp").alias("published_at"),
        F.lit(None).cast("timestamp").alias("updated_at"), "category", "nominee", "artist", "workers", "img",
        "winner")


def _split_files(df, folder, parts, seed):
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{i:02d}")


def test_latest_change_stream_equals_batch(spark, scratch, data_dir):
    feed = spark.read.schema(AWARD_CHANGES).parquet(f"{data_dir}/odd/award_changes.parquet")
    _split_files(feed, f"{scratch}/in", 5, seed=3)
    out = latest_changes.run_latest_changes(spark, f"{scratch}/in/*", f"{scratch}/state", max_files_per_trigger=1)
    batch = latest_changes.latest_change_stream(feed)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))
    again = latest_changes.run_latest_changes(spark, f"{scratch}/in/*", f"{scratch}/state", max_files_per_trigger=1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, batch.collect()))


def test_catalogue_stream_keeps_lowest_row_id(spark, scratch, data_dir):
    rows = spark.read.schema(TRACK_ROWS).parquet(f"{data_dir}/sf0.001/track_rows.parquet")
    _split_files(rows, f"{scratch}/in", 4, seed=11)
    out = catalogue_dedup.run_catalogue_dedup(spark, f"{scratch}/in/*", f"{scratch}/state", max_files_per_trigger=1)
    from encore.operators.cleaning import dedup_keep_first
    from encore.functions.coerce import nullify_tokens
    want = dedup_keep_first(nullify_tokens(rows), ["track_id"])
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_a_small_batch_rewrites_only_its_buckets(spark, scratch):
    schema = "k string, n int"
    table = VersionedTable(spark, f"{scratch}/kept", ["k"], buckets=16)
    table.upsert(spark.createDataFrame([(str(i), i) for i in range(200)] + [(None, -1)], schema), 0)
    before = set(table.read(schema).inputFiles())
    for _ in range(2):  # a repeated batch changes nothing
        table.upsert(spark.createDataFrame([("7", 70), (None, -2)], schema), 1)
        want = {str(i): i for i in range(200)} | {"7": 70, None: -2}
        rows = table.read(schema).collect()
        assert len(rows) == len(want) and {r.k: r.n for r in rows} == want
        after = set(table.read(schema).inputFiles())
        assert 1 <= len(after - before) <= 2 and len(after & before) >= 14


@pytest.mark.parametrize("rsd", [0.01])
def test_approximate_kpis_close_to_exact(spark, data_dir, rsd):
    from encore import jobs
    from encore.plans import reports
    star = jobs.stored_star(spark, f"{data_dir}/sf0.001")
    exact = reports.headline_kpis(star).first()
    approx = reports.headline_kpis(star, approximate=True, rsd=rsd).first()
    for c in ("total_tracks", "total_artists", "award_winners", "award_years"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    q = reports.popularity_quantiles_approx(star).collect()
    for r in q:
        assert r.q1 <= r.median <= r.q3


def test_export_has_no_way_to_a_single_task(spark, scratch):
    with pytest.raises(TypeError):
        export_csv(spark.range(3), f"{scratch}/out", single_file=True)
