"""Songs and albums behind the catalogue's tracks: which tracks are one
recording, and which awards name a track rather than its artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import match_key
from encore.plans.cleaning import AWARD_PLACEHOLDERS, TRACK_PLACEHOLDERS, UNKNOWN_ARTIST

#: Keys of names that stand for a missing artist or title.
NO_ARTIST = ("", UNKNOWN_ARTIST.lower())
NO_TITLE = ("", *(name.lower() for name in (TRACK_PLACEHOLDERS["track_name"], TRACK_PLACEHOLDERS["album_name"],
                                             AWARD_PLACEHOLDERS["nominee"], UNKNOWN_ARTIST)))


def recording_groups(tracks_clean: DataFrame, max_gap_ms: int = 2000) -> DataFrame:
    """``track_id, recording_id, releases, best_popularity``: tracks of the same
    artist and title belong to one recording if their lengths differ by at most
    ``max_gap_ms``, also by way of others in between.  Tracks without an artist,
    title or length stand alone.

    Tracks are first counted per length, so a title with any number of releases
    brings only its distinct lengths in milliseconds into one sort.
    """
    title = match_key("track_name")
    alone = (F.col("artist_key").isin(*NO_ARTIST) | title.isin("", TRACK_PLACEHOLDERS["track_name"].lower())
             | F.col("duration_ms").isNull())
    tracks = tracks_clean.select("track_id", "artist_key", title.alias("title_key"), "duration_ms", "popularity", alone.alias("alone"))
    work = ["artist_key", "title_key"]
    lengths = tracks.where(~F.col("alone")).groupBy(*work, "duration_ms").agg(
        F.min("track_id").alias("first_id"), F.count(F.lit(1)).alias("n"), F.max("popularity").alias("best"))
    by_length = Window.partitionBy(*work).orderBy("duration_ms")
    gap = F.col("duration_ms").cast("long") - F.lag("duration_ms").over(by_length)
    recording = Window.partitionBy(*work, "recording")
    groups = (lengths.withColumn("starts", (gap > max_gap_ms).cast("int"))
              .withColumn("recording", F.coalesce(F.sum("starts").over(by_length), F.lit(0)))
              .select(*work, "duration_ms", F.min("first_id").over(recording).alias("recording_id"),
                      F.sum("n").over(recording).alias("releases"), F.max("best").over(recording).alias("best_popularity")))
    columns = ["track_id", "recording_id", "releases", "best_popularity"]
    single = tracks.where("alone").select("track_id", F.col("track_id").alias("recording_id"), F.lit(1).cast("bigint").alias("releases"),
                                          F.col("popularity").alias("best_popularity"))
    return tracks.where(~F.col("alone")).join(groups, [*work, "duration_ms"]).select(columns).unionByName(single)


def award_facts_by_work(tracks_clean: DataFrame, awards_clean: DataFrame) -> DataFrame:
    """One row per track, year and category of the awards that name the track or
    its album, and one row for each track that no award names.

    Awards are counted per artist, title, year and category before they meet
    the tracks; repeated entries of an award don't multiply any rows.
    """
    nominee = match_key("nominee")
    awards = (awards_clean.select("artist_key", nominee.alias("title_key"), F.when(F.col("year") != 0, F.col("year")).alias("year"), "category", "winner")
              .where(~F.col("artist_key").isin(*NO_ARTIST) & ~F.col("title_key").isin(*NO_TITLE) & (F.col("title_key") != F.col("artist_key")))
              .groupBy("artist_key", "title_key", "year", "category")
              .agg(F.count(F.lit(1)).alias("awards"), F.max("winner").alias("is_winner")))
    # An album named like the track counts as the track's own name.
    own, album = match_key("track_name"), match_key("album_name")
    titles = F.explode(F.array_distinct(F.array(own, album)))
    named = (tracks_clean.select("track_id", "artist_key", own.alias("own_key"), titles.alias("title_key"))
             .join(awards, ["artist_key", "title_key"])
             .groupBy("track_id", "year", "category")
             .agg(F.sum("awards").alias("awards"), F.max("is_winner").alias("is_winner"),
                  F.max(F.col("title_key") == F.col("own_key")).alias("names_title")))
    return tracks_clean.select("track_id", F.col("artist_primary").alias("artist_name"), "popularity").join(named, "track_id", "left").select(
        "track_id", "year", "category", "artist_name", "popularity", F.coalesce("awards", F.lit(0)).cast("bigint").alias("awards"),
        F.coalesce("is_winner", F.lit(False)).alias("is_winner"), F.coalesce("names_title", F.lit(False)).alias("names_title"))
