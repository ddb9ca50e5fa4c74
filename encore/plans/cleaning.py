"""Ingest and cleaning of the catalogue and the awards history.

Raw rows keep their values with missing-value tokens turned into null.  The
clean tables de-duplicate in file order, fill placeholders and derive the
artist match key used by the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.coerce import flag_or_false, int_or_zero, nullify_tokens, parse_bool
from encore.functions.text import match_key, primary_entity
from encore.operators.cleaning import dedup_rare_repeats, dedup_rows, fill_defaults, fill_fallback
from encore.plans.schemas import AWARD_IDENTITY, AWARD_ROWS, TRACK_ROWS

TRACK_PLACEHOLDERS = {
    "artists": "Unknown Artist",
    "album_name": "Unknown Album",
    "track_name": "Unknown Track",
    "track_genre": "unknown",
}
AWARD_PLACEHOLDERS = {
    "category": "Unknown Category",
    "title": "Unknown Ceremony",
    "nominee": "Unknown Nominee",
}
UNKNOWN_ARTIST = "Unknown Artist"


def apply_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order with declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def track_rows_raw(df: DataFrame) -> DataFrame:
    """Catalogue rows with the declared schema and null tokens as null."""
    return nullify_tokens(apply_schema(df, TRACK_ROWS))


def award_rows_raw(df: DataFrame) -> DataFrame:
    """Award export rows with the declared schema and null tokens as null."""
    return nullify_tokens(apply_schema(df, AWARD_ROWS))


def read_track_rows(spark: SparkSession, path: str) -> DataFrame:
    return track_rows_raw(spark.read.parquet(path))


def read_award_rows(spark: SparkSession, path: str) -> DataFrame:
    return award_rows_raw(spark.read.parquet(path))


def award_source_rows(award_rows: DataFrame) -> DataFrame:
    """The award source table's rows: eight kept columns and row_id, the
    winner flag parsed (exactly 'True' / 'False', anything else null)."""
    raw = award_rows_raw(award_rows)
    return raw.select(
        "row_id", "year", "title", "category", "nominee", "artist", "workers", "img",
        parse_bool("winner").alias("winner"),
    )


def clean_tracks(raw_tracks: DataFrame) -> DataFrame:
    """One row per track id (its first row in file order), placeholders
    filled, plus ``artist_primary`` and ``artist_key``."""
    kept = dedup_rare_repeats(raw_tracks, ["track_id"], "row_id")
    filled = fill_defaults(kept, TRACK_PLACEHOLDERS)
    with_primary = filled.withColumn("artist_primary", primary_entity("artists"))
    return with_primary.withColumn("artist_key", match_key("artist_primary"))


def clean_awards(source_rows: DataFrame) -> DataFrame:
    """Clean award rows from award-source rows (winner already parsed).

    Rows repeating another in the eight identity columns count once (lowest
    row_id kept); then the winner defaults to false, the artist falls back
    to the nominee as given and then to a placeholder, other placeholders
    are filled, the year becomes an integer (0 when unreadable) and the
    artist match key is added.  ``year`` may arrive as text or integer.
    """
    unique = dedup_rows(source_rows, AWARD_IDENTITY, "row_id")
    out = unique.select(
        "row_id",
        int_or_zero("year").alias("year"),
        fill_fallback("title", F.lit(AWARD_PLACEHOLDERS["title"])).alias("title"),
        fill_fallback("category", F.lit(AWARD_PLACEHOLDERS["category"])).alias("category"),
        fill_fallback("nominee", F.lit(AWARD_PLACEHOLDERS["nominee"])).alias("nominee"),
        fill_fallback("artist", "nominee", F.lit(UNKNOWN_ARTIST)).alias("artist"),
        "workers",
        "img",
        flag_or_false("winner").alias("winner"),
    )
    return out.withColumn("artist_key", match_key("artist"))
