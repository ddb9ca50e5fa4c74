"""Bringing new catalogue rows and award changes into the stored star tables
without loading everything again.

Only tracks that arrived, and tracks of artists whose awards changed, are
merged anew; all other facts are copied as they are.  Whatever had an id keeps
it, and new members and facts get ids above the highest one so far.  Apart from
ids, the tables equal those of a full load of the combined input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.joins import ROWS_PER_TASK, lookup_key, with_keys_in, without_keys_in
from encore.operators.ordering import with_surrogate_key
from encore.plans import changes, load
from encore.plans.cleaning import clean_awards, clean_tracks, track_rows_raw
from encore.plans.star import DIMENSION_KEYS, dimension_members, merge_tracks_awards, star_from_merged
from encore.session import checkpoint_root
from encore.sources.tables import TableStore


def _highest(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0


def continue_numbering(members: DataFrame, numbered: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """``members`` with the ids they have in ``numbered``, and higher ones for
    those that are new."""
    known = lookup_key(members, numbered, [(k, k) for k in keys], id_col, null_safe=True).select(id_col, *keys)
    new = with_surrogate_key(known.where(F.col(id_col).isNull()).select(*keys), keys, id_col)
    return known.where(F.col(id_col).isNotNull()).unionByName(new.withColumn(id_col, F.col(id_col) + _highest(numbered, id_col)))


def _changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Artist keys with a clean award row that only one of the tables has."""
    after = after.select(*before.columns)
    return before.exceptAll(after).unionByName(after.exceptAll(before)).select("artist_key").distinct()


def update_star(spark: SparkSession, layout: load.LoadLayout, track_arrivals: DataFrame, award_changes: DataFrame, *,
                rows_per_task: int = ROWS_PER_TASK) -> dict[str, int]:
    """Apply both inputs to the last load under ``layout``; returns the rows of
    every star table.

    Rows that were applied before change nothing, so an update that was stopped
    can be repeated.  Artist keys that the load was told never to match stay
    without awards.  The raw snapshots and the CSV export stay those of the load.
    """
    checkpoint_root(spark)
    staging = TableStore(spark, layout.staging)
    clean = staging.read_current("clean", load.STAGE_TABLES["clean"])
    stored = staging.read_current("merged", load.STAGE_TABLES["merged"])
    tracks, merged, facts = clean["tracks_clean"], stored["merged"], stored["facts"]

    changes.apply_award_changes(spark, layout, award_changes)
    arrived = clean_tracks(track_rows_raw(track_arrivals))
    earlier = tracks.select("track_id", F.col("row_id").alias("_stored"))
    fresh = (arrived.join(earlier, "track_id", "left").where(F.col("_stored").isNull() | (F.col("row_id") < F.col("_stored")))
             .drop("_stored").select(*tracks.columns).checkpoint())
    arrived_ids = fresh.select("track_id")
    clean_now = staging.write("clean", {
        "tracks_clean": without_keys_in(tracks, arrived_ids, "track_id").unionByName(fresh),
        "awards_clean": clean_awards(changes.award_rows_for_load(changes.current_award_source(spark, layout)))})
    tracks, awards = (staging.read(clean_now, name) for name in load.STAGE_TABLES["clean"])

    left_out = load.keys_left_out(staging)
    awards = load.matching_awards(awards, left_out)
    changed = _changed_keys(load.matching_awards(clean["awards_clean"], left_out), awards).checkpoint()
    touched = with_keys_in(tracks, changed, "artist_key").unionByName(fresh.join(changed, "artist_key", "left_anti"))
    dims = {name: continue_numbering(members, stored[name], DIMENSION_KEYS[name][1], DIMENSION_KEYS[name][0])
            for name, members in dimension_members(tracks, awards).items()}

    merged_again, made = merge_tracks_awards(touched, awards, dims, rows_per_task=rows_per_task)
    had = facts.select(F.col("track_id").alias("_track"), F.col("award_row_id").alias("_award"), F.col("fact_id").alias("_had"))
    again = made["facts"].join(had, (F.col("track_id") == F.col("_track")) & F.col("award_row_id").eqNullSafe(F.col("_award")), "left")
    again = again.withColumn("fact_id", F.coalesce("_had", F.col("fact_id") + _highest(facts, "fact_id"))).select(*facts.columns)
    same = without_keys_in(without_keys_in(merged, arrived_ids, "track_id"), changed, "artist_key")
    same_facts = without_keys_in(facts, touched.select("track_id"), "track_id")
    merged_now = staging.write("merged", {"merged": same.unionByName(merged_again), "facts": same_facts.unionByName(again), **dims})

    tables = {name: staging.read(merged_now, name) for name in load.STAGE_TABLES["merged"]}
    star = load.replace_star(spark, star_from_merged(tracks, tables), layout.warehouse)
    staging.commit_together([clean_now, merged_now])
    return star.counts
