"""Every job with reference SQL matches DuckDB on the smallest tables and on
the table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from encore import jobs
from encore.plans import reference_sql as ref
from tests.compare import assert_same, duckdb_over

CASES = {
    **{k: v for k, v in ref.STAGE_SQL.items()},
    **ref.REPORT_SQL,
    **ref.PROFILE_SQL,
    "star_schema_load": ref.STAR_SCHEMA_LOAD_SQL,
    "load_stats": ref.LOAD_STATS_SQL,
    "award_source_apply_changes": ref.AWARD_SOURCE_APPLY_CHANGES_SQL,
    "star_constraint_check": ref.STAR_CONSTRAINT_CHECK_SQL,
    "create_star_tables": ref.CREATE_STAR_TABLES_SQL,
    "star_sql_query": ref.STAR_SQL_QUERY_SQL,
    "award_entry_history": ref.AWARD_ENTRY_HISTORY_SQL,
    "artist_match_candidates": ref.ARTIST_MATCH_CANDIDATES_SQL,
    "placeholder_match_effect": ref.PLACEHOLDER_MATCH_EFFECT_SQL,
    "award_collaboration_distance": ref.AWARD_COLLABORATION_DISTANCE_SQL,
    "star_load_with_rejects": ref.STAR_LOAD_WITH_REJECTS_SQL,
    "star_load_changes": ref.STAR_LOAD_CHANGES_SQL,
    "award_report_cube": ref.AWARD_REPORT_CUBE_SQL,
    "award_facts_by_work": ref.AWARD_FACTS_BY_WORK_SQL,
    "recording_groups": ref.RECORDING_GROUPS_SQL,
    "artist_master": ref.ARTIST_MASTER_SQL,
    "award_people": ref.AWARD_PEOPLE_SQL,
    "winner_popularity_gap": ref.WINNER_POPULARITY_GAP_SQL,
}
JOB_NAMES = {"clean_tracks": "clean_tracks_job", "clean_awards": "clean_awards_job",
             "merge_tracks_awards": "merge_tracks_awards_job"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, data_dir, folder, name):
    source = f"{data_dir}/{folder}"
    job = getattr(jobs, JOB_NAMES.get(name, name))
    assert_same(job(spark, source), duckdb_over(source), CASES[name])
