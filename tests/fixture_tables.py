"""A hand-built catalogue and awards export that exercises every cleaning
and matching rule (all names are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.plans.schemas import AWARD_ROWS, TRACK_ROWS

# (row_id, track_id, artists, popularity, track_genre)
TRACKS = [
    (0, "t1", "Ada Vale", 80, "pop"),
    (1, "t1", "Ada Vale", 10, "rock"),
    (2, "t2", " ADA  VALE ;Bo Finch", 60, "pop"),
    (3, "t3", "Bo Finch;Ada Vale", 0, "jazz"),
    (4, "t4", None, 30, None),
    (5, "t5", "Cy-Lo", 45, "rock"),
    (6, "t6", ";Dee", 20, "rock"),
    (7, "t7", "Eve Moss", 55, "folk"),
]
# (row_id, year, title, category, nominee, artist, workers, winner)
AWARDS = [
    (0, "2018", "C61", "Best Song", "Song A", "Ada Vale", None, "True"),
    (1, "2018", "C61", "Best Song", "Song A", "Ada Vale", None, "True"),
    (2, "2018", "C61", "Best Song", "Song A", "Ada Vale", "w1", "True"),
    (3, "2019", "C62", "Best New Act", "Bo Finch", None, None, "True"),
    (4, "tbd", None, None, None, None, None, "True"),
    (5, "2017", "C60", "Best Song", "Song B", "CyLo", None, "True"),
    (6, "2019", "C62", "Best Song", "Song C", "Eve Moss", None, "maybe"),
]


def track_rows(spark: SparkSession) -> DataFrame:
    rows = [(r, t, a, "Album", "Name", p, 200000, "False", 0.5, 0.5, 1, -5.0, 1, 0.1, 0.2, 0.0, 0.1, 0.5,
             120.0, 4, g) for r, t, a, p, g in TRACKS]
    return spark.createDataFrame(rows, TRACK_ROWS)


def award_rows(spark: SparkSession) -> DataFrame:
    rows = [(r, y, t, None, None, c, n, a, w, None, win) for r, y, t, c, n, a, w, win in AWARDS]
    return spark.createDataFrame(rows, AWARD_ROWS)
