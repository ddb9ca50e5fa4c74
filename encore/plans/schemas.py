"""Declared schemas of the music catalogue, the awards history and the star
schema built from them."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(f[0], f[1], f[2] if len(f) > 2 else True) for f in fields])


# Catalogue export: one row per track and genre; row_id is the file's index column.
TRACK_ROWS = _struct(
    ("row_id", L), ("track_id", S), ("artists", S), ("album_name", S), ("track_name", S),
    ("popularity", I), ("duration_ms", I), ("explicit", S), ("danceability", D), ("energy", D),
    ("key", I), ("loudness", D), ("mode", I), ("speechiness", D), ("acousticness", D),
    ("instrumentalness", D), ("liveness", D), ("valence", D), ("tempo", D),
    ("time_signature", I), ("track_genre", S),
)

# Awards export: one row per award entry; row_id is the source database id.
AWARD_ROWS = _struct(
    ("row_id", L), ("year", S), ("title", S), ("published_at", TS), ("updated_at", TS),
    ("category", S), ("nominee", S), ("artist", S), ("workers", S), ("img", S), ("winner", S),
)

# The award source table: eight kept columns plus row_id, winner parsed.
AWARD_SOURCE = _struct(
    ("row_id", L), ("year", S), ("title", S), ("category", S), ("nominee", S),
    ("artist", S), ("workers", S), ("img", S), ("winner", B),
)

# Change feed of the award source table.
AWARD_CHANGES = _struct(
    ("change_id", L), ("award_id", L), ("op", S), ("changed_at", TS), ("year", I),
    ("title", S), ("category", S), ("nominee", S), ("artist", S), ("workers", S),
    ("img", S), ("winner", B),
)

# Award columns that identify a repeated entry (row_id and timestamps excluded).
AWARD_IDENTITY = ["year", "title", "category", "nominee", "artist", "workers", "img", "winner"]

AUDIO_FEATURES = ["danceability", "energy", "loudness", "speechiness", "acousticness",
                  "instrumentalness", "liveness", "valence", "tempo"]

NUMERIC_TRACK_COLUMNS = ["popularity", "duration_ms", "danceability", "energy", "key", "loudness",
                         "mode", "speechiness", "acousticness", "instrumentalness", "liveness",
                         "valence", "tempo", "time_signature"]

DIM_ARTIST = _struct(("artist_id", L, False), ("artist_name", S, False))
DIM_TRACK = _struct(
    ("track_id", S, False), ("track_name", S), ("album_name", S), ("genre", S), ("explicit", B),
    ("duration_ms", I), ("danceability", D), ("energy", D), ("loudness", D), ("speechiness", D),
    ("acousticness", D), ("instrumentalness", D), ("liveness", D), ("valence", D), ("tempo", D),
)
DIM_TIME = _struct(("time_id", L, False), ("year", I, False))
DIM_AWARD = _struct(("award_id", L, False), ("category", S, False), ("ceremony_title", S),
                    ("nominee_name", S))
FACT_MUSIC = _struct(
    ("fact_id", L, False), ("artist_id", L), ("track_id", S), ("time_id", L), ("award_id", L),
    ("popularity", I), ("is_winner", B), ("is_nominated", B),
)

# Dimensions first: a reload writes them before the fact table.
STAR_SCHEMAS = {
    "dim_artist": DIM_ARTIST,
    "dim_track": DIM_TRACK,
    "dim_time": DIM_TIME,
    "dim_award": DIM_AWARD,
    "fact_music": FACT_MUSIC,
}
