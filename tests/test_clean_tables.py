"""What needs only clean tables doesn't wait for the star tables."""

from __future__ import annotations

from encore import jobs
from encore.plans import load
from encore.plans.star import STAR_SCHEMAS
from encore.sources.tables import TableStore
from tests import fixture_tables as fx


def test_a_report_on_clean_tables_loads_no_star_tables(spark, scratch):
    fx.track_rows(spark).write.parquet(f"{scratch}/track_rows.parquet")
    fx.award_rows(spark).write.parquet(f"{scratch}/award_rows.parquet")
    assert jobs.artist_master(spark, scratch).count() > 0
    layout = jobs.cleaned(spark, scratch)
    assert not TableStore(spark, layout.warehouse).is_committed(load.STAR_STAGE)
    # A report on the star tables finishes the same load.
    clean = TableStore(spark, layout.staging).latest("clean")
    assert set(jobs.stored_star(spark, scratch).as_dict()) == set(STAR_SCHEMAS)
    assert jobs.loaded(spark, scratch) == jobs.cleaned(spark, scratch) == layout
    assert TableStore(spark, layout.staging).latest("clean") == clean
    assert all(name.endswith(".csv.gz") for name in spark.read.csv(layout.merged_csv).inputFiles())
