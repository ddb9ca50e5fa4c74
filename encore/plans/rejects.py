"""A load of sound source rows only.

The plain load patches what it can't read: a missing artist becomes a
placeholder, an unreadable year 0, any other winner flag false.  Here such rows
are listed with their reasons and stay out of the star tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.coerce import null_if_token, parse_bool, parse_decimal_int
from encore.functions.text import primary_entity
from encore.operators.rejects import Check, accepted_rows, rejected_rows
from encore.plans import load
from encore.sources.tables import TableStore

REJECTS_STAGE = "rejects"


def _flag(column: str) -> Check:
    """Only 'True', 'False' or nothing may stand in a flag."""
    return Check(column, unreadable=null_if_token(column).isNotNull() & parse_bool(column).isNull())


def track_checks() -> list[Check]:
    return [Check("artists", missing=primary_entity(null_if_token("artists")) == ""), _flag("explicit")]


def award_checks() -> list[Check]:
    year = null_if_token("year")
    return [
        Check("year", missing=year.isNull(), unreadable=parse_decimal_int(year).isNull()),
        Check("category", missing=null_if_token("category").isNull()),
        Check("artist", missing=F.coalesce(null_if_token("artist"), null_if_token("nominee")).isNull()),
        _flag("winner"),
    ]


def load_sound_rows(spark: SparkSession, inputs: load.LoadInputs, layout: load.LoadLayout) -> DataFrame:
    """Write the rejected rows of both sources to a table of the staging store,
    load the star tables from all others, and return the rejected rows."""
    tracks, awards = track_checks(), award_checks()
    rejects = rejected_rows(inputs.track_rows, tracks, "track_rows").unionByName(rejected_rows(inputs.award_rows, awards, "award_rows"))
    staging = TableStore(spark, layout.staging)
    attempt = staging.write_and_commit(REJECTS_STAGE, {"rejected_rows": rejects})
    load.star_schema_load(spark, load.LoadInputs(track_rows=accepted_rows(inputs.track_rows, tracks),
                                                 award_rows=accepted_rows(inputs.award_rows, awards)), layout)
    return staging.read(attempt, "rejected_rows")
