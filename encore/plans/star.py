"""Merge of tracks and awards, and the five-table star schema built from it.

Grain: one fact per clean track and clean award of its primary artist's
match key, or one fact for a track whose key matches no award.  An artist
with 10 tracks and 3 awards yields 30 facts.

Scale notes.  The merge is a many-to-many join whose output is a product per
key, so it runs through :func:`skew_safe_join`: once for the merged rows, of
which only tracks that may have awards are shuffled, and once for the facts,
which need a few narrow columns of each track.  Dimension ids are attached
*before* the fan-out -- artist ids at track grain, award and year ids at
award grain -- so no join runs at fact grain except the merge itself.
``fact_id`` (facts ordered by track row_id, then award row_id) is computed
without sorting the facts: each track's first id is a running total of
``max(1, awards of its key)`` over tracks in row_id order, and each award's
rank inside its key is its position in (key, row_id) order minus the key's
first position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.joins import ROWS_PER_TASK, keys_to_split, lookup_key, may_match, skew_safe_join, sparse_left_join
from encore.operators.ordering import add_positions, with_surrogate_key
from encore.plans.cleaning import UNKNOWN_ARTIST
from encore.plans.schemas import AUDIO_FEATURES, STAR_SCHEMAS
from encore.session import checkpoint_root, run_concurrently

#: Id and natural key of each numbered dimension.
DIMENSION_KEYS = {
    "dim_artist": ("artist_id", ["artist_name"]),
    "dim_time": ("time_id", ["year"]),
    "dim_award": ("award_id", ["category", "ceremony_title", "nominee_name"]),
}


@dataclass
class StarTables:
    dim_artist: DataFrame
    dim_track: DataFrame
    dim_time: DataFrame
    dim_award: DataFrame
    fact_music: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_SCHEMAS}


def artist_display_name(primary: str = "artist_primary"):
    """Dimension name of a primary artist: '' becomes the placeholder."""
    return F.when(F.col(primary) == "", F.lit(UNKNOWN_ARTIST)).otherwise(F.col(primary))


def matched_awards(tracks_clean: DataFrame, awards_clean: DataFrame) -> DataFrame:
    """Clean awards whose key equals some clean track's key."""
    keys = may_match(tracks_clean.select("artist_key"), awards_clean, "artist_key").distinct()
    return awards_clean.join(keys, "artist_key", "left_semi")


def build_dim_track(tracks_clean: DataFrame) -> DataFrame:
    return tracks_clean.select(
        "track_id", "track_name", "album_name",
        F.col("track_genre").alias("genre"),
        F.coalesce(F.col("explicit") == F.lit("True"), F.lit(False)).alias("explicit"),
        "duration_ms", *AUDIO_FEATURES,
    )


def _conform(df: DataFrame, name: str) -> DataFrame:
    schema = STAR_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def dimension_members(tracks_clean: DataFrame, awards_clean: DataFrame) -> dict[str, DataFrame]:
    """The distinct artists of all tracks, and the years and awards that match
    some track."""
    matched = matched_awards(tracks_clean, awards_clean)
    return {
        "dim_artist": tracks_clean.select(artist_display_name().alias("artist_name")).distinct(),
        "dim_time": matched.where(F.col("year") > 0).select("year").distinct(),
        "dim_award": matched.select("category", F.col("title").alias("ceremony_title"), F.col("nominee").alias("nominee_name"))
        .where(F.col("category").isNotNull()).distinct(),
    }


def numbered_dimension(tracks_clean: DataFrame, awards_clean: DataFrame, name: str) -> DataFrame:
    """The members of one dimension, numbered in order."""
    id_col, keys = DIMENSION_KEYS[name]
    return with_surrogate_key(dimension_members(tracks_clean, awards_clean)[name], keys, id_col)


def place_tracks(tracks_clean: DataFrame, awards_clean: DataFrame, dim_artist: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``track_id``, the columns in ``keep``, ``artist_id``, whether the artist
    has awards (``_has_awards``), ``artist_key`` if so, and ``_base``, the number
    of facts of all tracks before this one."""
    # Per artist name, once: its id and the facts that each of its tracks yields.
    n_awards = awards_clean.groupBy("artist_key").agg(F.count(F.lit(1)).alias("_n_awards"))
    artists = tracks_clean.select("artist_primary", "artist_key", artist_display_name().alias("_artist_name")).distinct()
    artists = lookup_key(artists, dim_artist, [("_artist_name", "artist_name")], "artist_id")
    artists = artists.join(n_awards, "artist_key", "left").select(
        "artist_primary", "artist_id", F.when(F.col("_n_awards").isNotNull(), F.col("artist_key")).alias("artist_key"),
        F.coalesce("_n_awards", F.lit(1)).alias("_fanout"))
    # One row per artist name, so no key multiplies; adaptive execution splits those of many tracks.
    tracks = tracks_clean.select("row_id", "track_id", *keep, "artist_primary").join(artists, "artist_primary", "left").drop("artist_primary")
    return add_positions(tracks, ["row_id"], "_base", weight_col="_fanout").select(
        "track_id", *keep, "artist_id", F.col("artist_key").isNotNull().alias("_has_awards"), "artist_key", "_base")


def place_awards(tracks_clean: DataFrame, awards_clean: DataFrame) -> DataFrame:
    """The awards that match some track, with their ``_rank`` inside their key."""
    matched = matched_awards(tracks_clean, awards_clean).drop("workers", "img")
    placed = add_positions(matched, ["artist_key", "row_id"], "_pos")
    key_start = placed.groupBy("artist_key").agg(F.min("_pos").alias("_key_start"))
    return placed.join(key_start, "artist_key").withColumn("_rank", F.col("_pos") - F.col("_key_start")).drop("_pos", "_key_start")


def merge_tracks_awards(tracks_clean: DataFrame, awards_clean: DataFrame, dims: Mapping[str, DataFrame] | None = None, *,
                        rows_per_task: int = ROWS_PER_TASK) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Left join of clean tracks to clean awards on ``artist_key``: every
    track, once per matching award (or once with null award fields, year 0
    and winner false).

    Returns the merged rows, and by name: the ``facts``, one for each of them,
    and the dimensions that their ids refer to.  These are those in ``dims``, or
    new ones, which are numbered beside the other preparations.
    """
    checkpoint_root(tracks_clean.sparkSession)

    def dimension(name: str) -> DataFrame:
        return dims[name] if dims is not None else numbered_dimension(tracks_clean, awards_clean, name)

    def artists_and_tracks() -> tuple[DataFrame, DataFrame]:
        artists = dimension("dim_artist")
        return artists, place_tracks(tracks_clean, awards_clean, artists, keep=["popularity"])

    ready = run_concurrently({
        "tracks": artists_and_tracks,
        "awards": lambda: place_awards(tracks_clean, awards_clean),
        "split": lambda: keys_to_split(may_match(tracks_clean.select("artist_key"), awards_clean, "artist_key"), awards_clean,
                                       ["artist_key"], rows_per_task).checkpoint(),
        "dim_time": lambda: dimension("dim_time"),
        "dim_award": lambda: dimension("dim_award"),
    })
    dim_artist, placed = ready["tracks"]
    awards = lookup_key(ready["awards"], ready["dim_award"], [("category", "category"), ("title", "ceremony_title"),
                                                              ("nominee", "nominee_name")], "award_id", null_safe=True)
    awards = lookup_key(awards, ready["dim_time"], [("year", "year")], "time_id").select(
        "artist_key", F.col("row_id").alias("award_row_id"), "winner", "award_id", "time_id", "_rank")
    facts = skew_safe_join(placed.where("_has_awards"), awards, ["artist_key"], "left", salt_by=["track_id"], split=ready["split"])
    facts = facts.unionByName(placed.where("NOT _has_awards"), allowMissingColumns=True).select(
        (F.col("_base") + F.coalesce("_rank", F.lit(0)) + F.lit(1)).alias("fact_id"), "artist_id", "track_id", "time_id", "award_id", "popularity",
        F.coalesce("winner", F.lit(False)).alias("is_winner"), F.col("award_id").isNotNull().alias("is_nominated"), "award_row_id")

    won = awards_clean.select("artist_key", F.col("row_id").alias("award_row_id"), F.col("year").alias("award_year"), F.col("category").alias("award_category"),
                              F.col("title").alias("ceremony_title"), F.col("nominee").alias("nominee_name"), "winner")
    merged = sparse_left_join(tracks_clean, won, "artist_key", salt_by=["row_id"], split=ready["split"]).select(
        *tracks_clean.columns, "award_row_id", F.coalesce("award_year", F.lit(0)).alias("award_year"),
        "award_category", "ceremony_title", "nominee_name", F.coalesce("winner", F.lit(False)).alias("winner"))
    return merged, {"facts": facts, "dim_artist": dim_artist, "dim_time": ready["dim_time"], "dim_award": ready["dim_award"]}


def star_from_merged(tracks_clean: DataFrame, made: Mapping[str, DataFrame]) -> StarTables:
    """The star tables, from the clean tracks and what the merge made beside
    the merged rows."""
    tables = {**made, "dim_track": build_dim_track(tracks_clean), "fact_music": made["facts"]}
    return StarTables(**{name: _conform(tables[name], name) for name in STAR_SCHEMAS})
