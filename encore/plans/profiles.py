"""Profiles of the raw catalogue and awards exports.

They run on raw rows (missing-value tokens as null, before de-duplication or
filling) and motivate the cleaning rules: repeated track ids filed under
several genres, skewed popularity with many zeros, multi-artist credits,
unparsed winner flags and artist names that only match after normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.coerce import parse_decimal_int
from encore.functions.text import contains_separator, match_key_loose, strip_ws
from encore.operators import profiling, sets, stats
from encore.plans.schemas import AUDIO_FEATURES, NUMERIC_TRACK_COLUMNS

CORRELATION_COLUMNS = ["popularity", *AUDIO_FEATURES]


def profile_schema(tracks_raw: DataFrame, awards_raw: DataFrame) -> DataFrame:
    return (profiling.profile_schema(tracks_raw, "track_rows", exclude=["row_id"])
            .unionByName(profiling.profile_schema(awards_raw, "award_rows", exclude=["row_id"])))


def profile_nulls(tracks_raw: DataFrame, awards_raw: DataFrame) -> DataFrame:
    return (profiling.profile_nulls(tracks_raw, "track_rows", exclude=["row_id"])
            .unionByName(profiling.profile_nulls(awards_raw, "award_rows", exclude=["row_id"])))


def profile_numeric(tracks_raw: DataFrame) -> DataFrame:
    return profiling.profile_numeric(tracks_raw, NUMERIC_TRACK_COLUMNS)


def duplicate_track_stats(tracks_raw: DataFrame) -> DataFrame:
    return tracks_raw.agg(F.count(F.lit(1)).alias("total_rows"),
                          F.count_distinct("track_id").alias("unique_tracks")).select(
        "total_rows", "unique_tracks", (F.col("total_rows") - F.col("unique_tracks")).alias("duplicates"))


def duplicate_track_example(tracks_raw: DataFrame) -> DataFrame:
    """All rows of the repeated track id that appears first in file order."""
    per_key = (tracks_raw.groupBy("track_id")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("row_id").alias("_first"))
               .where(F.col("_n") > 1))
    first = per_key.orderBy("_first").limit(1).select("track_id")
    return (tracks_raw.join(F.broadcast(first), "track_id", "left_semi")
            .select("row_id", "track_id", "track_name", "artists", "track_genre").orderBy("row_id"))


def popularity_histogram(tracks_raw: DataFrame, bins: int = 50) -> DataFrame:
    return profiling.histogram(tracks_raw, "popularity", bins)


def popularity_boxplot_stats(tracks_raw: DataFrame) -> DataFrame:
    return profiling.boxplot_stats(tracks_raw, "popularity")


def zero_popularity_share(tracks_raw: DataFrame) -> DataFrame:
    return profiling.zero_share(tracks_raw, "popularity")


def cardinality_and_range(tracks_raw: DataFrame, awards_raw: DataFrame) -> DataFrame:
    genres = tracks_raw.agg(F.count_distinct("track_genre").alias("n_genres"))
    awards = awards_raw.select(parse_decimal_int("year").alias("y"), "artist", "category").agg(
        F.min("y").alias("year_min"), F.max("y").alias("year_max"),
        F.count_distinct("y").alias("n_years"), F.count_distinct("artist").alias("n_artists"),
        F.count_distinct("category").alias("n_categories"))
    g = genres.withColumn("_k", F.lit(1))
    a = awards.withColumn("_k", F.lit(1))
    # Both sides are single-row aggregates joined on a constant key.
    return g.join(a, "_k").select(
        F.col("n_genres").cast("bigint"), F.col("year_min").cast("int"), F.col("year_max").cast("int"),
        F.col("n_years").cast("bigint"), F.col("n_artists").cast("bigint"),
        F.col("n_categories").cast("bigint"))


def top_genres(tracks_raw: DataFrame) -> DataFrame:
    return profiling.top_values(tracks_raw, "track_genre", 15)


def top_award_categories(awards_raw: DataFrame) -> DataFrame:
    return profiling.top_values(awards_raw, "category", 15)


def top_award_artists(awards_raw: DataFrame) -> DataFrame:
    return profiling.top_values(awards_raw, "artist", 15)


def top_genres_by_mean_popularity(tracks_raw: DataFrame) -> DataFrame:
    return profiling.top_groups_by_mean(tracks_raw, "track_genre", "popularity", 15, "mean_popularity")


def feature_correlation_matrix(tracks_raw: DataFrame) -> DataFrame:
    return stats.correlation_matrix(tracks_raw, CORRELATION_COLUMNS)


def correlation_with_popularity(tracks_raw: DataFrame) -> DataFrame:
    return stats.rank_correlations(stats.correlation_matrix(tracks_raw, CORRELATION_COLUMNS, target="popularity"), "popularity")


def multi_artist_share(tracks_raw: DataFrame, k: int = 5) -> DataFrame:
    """Rows crediting several artists: their count and share, and the first
    ``k`` of them in file order."""
    flag = contains_separator("artists")
    totals = tracks_raw.agg(F.count_if(flag).alias("n_multi"), F.count(F.lit(1)).alias("_rows")).select(
        F.col("n_multi").cast("bigint").alias("n_multi"),
        F.try_divide(F.col("n_multi").cast("double"), F.col("_rows").cast("double")).alias("share"),
        F.lit(1).alias("_k"))
    first = (tracks_raw.where(flag).select("row_id", "track_name", "artists")
             .orderBy("row_id").limit(k).withColumn("_k", F.lit(1)))
    return (first.join(F.broadcast(totals), "_k")
            .select("row_id", "track_name", "artists", "n_multi", "share").orderBy("row_id"))


def winner_value_distribution(awards_raw: DataFrame) -> DataFrame:
    return profiling.value_distribution(awards_raw, "winner")


def awards_per_year(awards_raw: DataFrame) -> DataFrame:
    return profiling.rows_per_value(awards_raw, parse_decimal_int("year"), "year")


def _loose_key_sides(tracks_raw: DataFrame, awards_raw: DataFrame) -> DataFrame:
    track_key = match_key_loose(strip_ws(F.substring_index("artists", ";", 1)))
    award_key = match_key_loose("artist")
    return sets.key_sides(tracks_raw, track_key, awards_raw, award_key)


def artist_key_overlap(tracks_raw: DataFrame, awards_raw: DataFrame) -> DataFrame:
    return sets.key_overlap(_loose_key_sides(tracks_raw, awards_raw))


def matched_artist_keys(tracks_raw: DataFrame, awards_raw: DataFrame, k: int = 20) -> DataFrame:
    return sets.keys_intersect(_loose_key_sides(tracks_raw, awards_raw), k).select(
        F.col("key").alias("artist_key"))


def unmatched_award_artists(tracks_raw: DataFrame, awards_raw: DataFrame, k: int = 10) -> DataFrame:
    missing = sets.keys_except(_loose_key_sides(tracks_raw, awards_raw))
    total = missing.agg(F.count(F.lit(1)).alias("n_unmatched")).withColumn("_k", F.lit(1))
    first = missing.orderBy("key").limit(k).withColumn("_k", F.lit(1))
    return (first.join(F.broadcast(total), "_k")
            .select(F.col("key").alias("artist_key"), F.col("n_unmatched").cast("bigint"))
            .orderBy("artist_key"))


def track_genre_memberships(tracks_raw: DataFrame) -> DataFrame:
    """Per track id: rows, all distinct genres (sorted) and the genre of its
    first row, which is the one the load keeps."""
    first = F.min_by(F.coalesce("track_genre", F.lit("unknown")), "row_id")
    return tracks_raw.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("track_genre")).alias("genres"),
        first.alias("kept_genre"))

