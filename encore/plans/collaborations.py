"""How far artists stand from award winners through tracks they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import match_key
from encore.operators.cleaning import dedup_keep_first
from encore.session import new_work_dir


def track_credits(tracks_raw: DataFrame) -> DataFrame:
    """``track_id, artist_keys`` of every credited track: its distinct artists
    in order, read from its first row in file order."""
    credited = dedup_keep_first(tracks_raw.select("row_id", "track_id", "artists"), ["track_id"], "row_id").where(F.col("artists").isNotNull())
    keys = F.array_sort(F.array_distinct(F.filter(F.transform(F.split("artists", ";"), match_key), lambda key: key != "")))
    return credited.select("track_id", keys.alias("artist_keys"))


def winner_distance(credits: DataFrame, winners: DataFrame) -> DataFrame:
    """``artist_key, tracks, hops`` for every credited artist: the least number
    of shared tracks between them and any of ``winners`` (0 for a winner, null
    without a chain of shared tracks).

    A breadth-first search over whole levels.  Only tracks of several artists
    link any, those of the same artists once, and the search knows artists and
    such groups by number.  A step only asks which groups and artists are
    touched, so no pair of collaborators is ever listed, and an artist's
    neighbours can't be further back than the level before theirs.
    """
    spark = credits.sparkSession
    root = new_work_dir(spark, "winner-distance")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    same_artists = kept(credits.groupBy("artist_keys").agg(F.count(F.lit(1)).alias("tracks")).withColumn("group", F.monotonically_increasing_id()), "groups")
    each = same_artists.select("group", "tracks", F.size("artist_keys").alias("n"), F.explode("artist_keys").alias("artist_key"))
    won = winners.select("artist_key", F.lit(True).alias("won")).distinct()
    artists = kept(each.groupBy("artist_key").agg(F.sum("tracks").alias("tracks")).join(won, "artist_key", "left")
                   .withColumn("artist", F.monotonically_increasing_id()), "artists")
    links = kept(each.where("n > 1").join(artists.select("artist_key", "artist"), "artist_key").select("group", "artist"), "links")

    hops, before, level = 0, artists.select("artist").where("false"), artists.where("won").select("artist")
    while True:
        level = kept(level, f"levels/hops={hops}")
        if level.isEmpty():
            break
        groups = links.join(level, "artist", "left_semi").select("group").distinct()
        touched = links.join(groups, "group", "left_semi").select("artist").distinct()
        before, level, hops = level, touched.join(level.unionByName(before), "artist", "left_anti"), hops + 1
    reached = spark.read.schema("artist long, hops int").parquet(f"{root}/levels")
    return artists.join(reached, "artist", "left").select("artist_key", "tracks", "hops")
