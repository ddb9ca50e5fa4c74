"""A stopped load resumes from its committed stages and ends where an
uninterrupted run ends."""

from __future__ import annotations

from encore.plans import load
from encore.sources.tables import TableStore
from tests import fixture_tables as fx


def test_resume_ignores_uncommitted_stage(spark, scratch):
    inputs = load.LoadInputs(fx.track_rows(spark), fx.award_rows(spark))
    layout = load.LoadLayout(f"{scratch}/stopped")
    first = load.star_schema_load(spark, inputs, layout, stop_after="clean")
    assert first.stages_run == ["raw", "clean"]
    # A merged snapshot that was being written when the run stopped: its
    # files exist but no commit names them.
    staging = TableStore(spark, layout.staging)
    staging.write("merged", {"merged": spark.range(3).toDF("row_id")})
    resumed = load.star_schema_load(spark, inputs, layout, resume=True)
    assert resumed.stages_run == ["merged", "export", "star"]

    full_layout = load.LoadLayout(f"{scratch}/full")
    full = load.star_schema_load(spark, inputs, full_layout)
    assert resumed.counts == full.counts
    a, b = load.read_star(spark, layout.warehouse), load.read_star(spark, full_layout.warehouse)
    for name in ("dim_artist", "dim_time", "dim_award", "fact_music"):
        assert sorted(map(tuple, getattr(a, name).collect()), key=repr) == \
            sorted(map(tuple, getattr(b, name).collect()), key=repr)


def test_resume_of_a_finished_load_only_rebuilds_the_star(spark, scratch):
    inputs = load.LoadInputs(fx.track_rows(spark), fx.award_rows(spark))
    layout = load.LoadLayout(scratch)
    load.star_schema_load(spark, inputs, layout)
    again = load.star_schema_load(spark, inputs, layout, resume=True)
    assert again.stages_run == ["star"]
    assert again.counts["fact_music"] == 9
