"""Diagnostics of the artist match between clean tracks and clean awards,
run before the load to see how much of the awards history will join and
where the merge will fan out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Artist keys that stand for a missing name.
PLACEHOLDER_KEYS = ("", "unknown artist")


def _per_key(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("artist_key").agg(F.count(F.lit(1)).alias(name))


def match_rate(tracks_clean: DataFrame, awards_clean: DataFrame) -> DataFrame:
    """Distinct award keys and award rows, and how many of each the strict
    key matches to some clean track."""
    track_keys = tracks_clean.select("artist_key").distinct().withColumn("_matched", F.lit(True))
    per_key = _per_key(awards_clean, "_rows").join(track_keys, "artist_key", "left")
    m = F.coalesce("_matched", F.lit(False))
    return per_key.agg(
        F.count(F.lit(1)).alias("award_keys"),
        F.count_if(m).alias("matched_keys"),
        F.sum("_rows").alias("award_rows"),
        F.sum(F.when(m, F.col("_rows")).otherwise(0)).alias("matched_rows"),
    ).select(
        F.col("award_keys").cast("bigint"), F.col("matched_keys").cast("bigint"),
        F.coalesce(F.col("award_rows"), F.lit(0)).cast("bigint").alias("award_rows"),
        F.coalesce(F.col("matched_rows"), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.try_divide(F.col("matched_keys").cast("double"), F.col("award_keys").cast("double")).alias("key_rate"),
        F.try_divide(F.col("matched_rows").cast("double"), F.col("award_rows").cast("double")).alias("row_rate"),
    )


def fanout_by_key(tracks_clean: DataFrame, awards_clean: DataFrame) -> DataFrame:
    """Per clean-track key: tracks, awards and the merged rows they yield."""
    joined = _per_key(tracks_clean, "tracks").join(_per_key(awards_clean, "awards"), "artist_key", "left")
    awards = F.coalesce("awards", F.lit(0)).cast("bigint")
    return joined.select(
        "artist_key", F.col("tracks").cast("bigint").alias("tracks"), awards.alias("awards"),
        (F.col("tracks") * F.greatest(awards, F.lit(1))).cast("bigint").alias("merged_rows"))


def spelling_candidates(tracks_clean: DataFrame, awards_clean: DataFrame, ignored: Sequence[str] = PLACEHOLDER_KEYS) -> DataFrame:
    """Catalogue artists whose key is one or two edits away from that of an
    award artist without any track.

    Two edits leave at least one third of a name intact and move it by at most
    two characters.  Each catalogue key is therefore looked up by its thirds,
    and only keys that share one are compared.  An award key has up to 75
    probes, more than its estimated size tells, so neither side is broadcast.
    """
    ignore = F.col("artist_key").isin(*ignored)
    known = _per_key(tracks_clean, "tracks").where(~ignore)
    missed = _per_key(awards_clean, "award_rows").where(~ignore).join(known, "artist_key", "left_anti")

    def third(length: Column, k: Column) -> Column:
        return F.floor(length * k / 3).cast("int")

    parts = F.explode(F.array(F.lit(0), F.lit(1), F.lit(2)))
    start, end = third(F.col("length"), F.col("part")), third(F.col("length"), F.col("part") + 1)
    pieces = (known.select(F.col("artist_key").alias("track_key"), "tracks", F.char_length("artist_key").alias("length"), parts.alias("part"))
              .select("*", F.substr("track_key", start + 1, end - start).alias("piece")))
    own = F.char_length("artist_key")
    probes = (missed.select(F.col("artist_key").alias("award_key"), "award_rows", own.alias("own"),
                            F.explode(F.sequence(F.greatest(F.lit(1), own - 2), own + 2)).alias("length"))
              .select("*", parts.alias("part")).select("*", F.explode(F.sequence(F.lit(-2), F.lit(2))).alias("moved"))
              .where((start + F.col("moved") >= 0) & (end + F.col("moved") <= F.col("own")))
              .select("award_key", "award_rows", "length", "part", F.substr("award_key", start + F.col("moved") + 1, end - start).alias("piece")).distinct())
    edits = F.levenshtein("award_key", "track_key", 2)
    return (probes.hint("merge").join(pieces, ["length", "part", "piece"]).select("award_key", "track_key", edits.alias("edit_distance"), "award_rows", "tracks")
            .where(F.col("edit_distance") > 0).distinct())


def placeholder_effect(tracks_clean: DataFrame, awards_clean: DataFrame, never_match: Sequence[str] = ()) -> DataFrame:
    """Fact rows and mean popularity per award status, and the same (columns
    ending in ``_strict``) if the artist keys in ``never_match`` matched no award.

    A key's tracks all meet the same awards, so both figures follow from sums
    per key; the merged rows themselves are never made.
    """
    tracks = tracks_clean.groupBy("artist_key").agg(F.count(F.lit(1)).alias("n"), F.count("popularity").alias("known"), F.sum("popularity").alias("total"))
    awards = awards_clean.groupBy("artist_key").agg(F.count_if("winner").alias("won"), F.count_if(~F.col("winner")).alias("lost"))
    joined = tracks.join(awards, "artist_key", "left").na.fill(0, ["won", "lost", "total"])
    barred = F.col("artist_key").isin(*never_match) if never_match else F.lit(False)
    unmatched = (F.col("won") + F.col("lost") == 0)
    facts = F.explode(F.array(*[F.struct(F.lit(status).alias("award_status"), per_track.cast("decimal(19,0)").alias("loose"), strict.cast("decimal(19,0)").alias("strict"))
                                for status, per_track, strict in (
                                    ("Winner", F.col("won"), F.when(barred, 0).otherwise(F.col("won"))),
                                    ("Nominated", F.col("lost"), F.when(barred, 0).otherwise(F.col("lost"))),
                                    ("No Award", unmatched.cast("int"), (unmatched | barred).cast("int")))]))
    rows = joined.select("n", "known", "total", facts.alias("f")).select("n", "known", "total", "f.*")

    def figures(weight: str, suffix: str) -> list[Column]:
        mean = F.try_divide(F.sum(F.col("total") * F.col(weight)).cast("decimal(38,9)"), F.sum(F.col("known") * F.col(weight)).cast("decimal(28,0)"))
        return [F.sum(F.col("n") * F.col(weight)).cast("bigint").alias("rows_count" + suffix), F.round(mean, 2).cast("double").alias("avg_popularity" + suffix)]

    return rows.groupBy("award_status").agg(*figures("loose", ""), *figures("strict", "_strict")).where("rows_count > 0 OR rows_count_strict > 0")
