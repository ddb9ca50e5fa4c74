"""The end-to-end load: ingest, clean, merge, export and star-schema refresh.

Every stage commits Parquet snapshots to a staging :class:`TableStore` and
the next stage reads them back, which cuts lineage, makes ids reproducible
and lets a stopped run resume at the first stage without a committed
snapshot.  The star tables are written to the warehouse store as a new
attempt, validated there, and only then committed -- all five at once -- so
a load that breaks a key, uniqueness, length or reference rule fails and
readers keep seeing the previous tables.  Row counts are observed while the
tables are written, so logging them costs no extra pass.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.constraints import ConstraintViolation, check_constraints
from encore.operators.joins import ROWS_PER_TASK
from encore.plans.cleaning import award_source_rows, clean_awards, clean_tracks, track_rows_raw
from encore.plans.schemas import AWARD_SOURCE, STAR_SCHEMAS
from encore.plans.star import StarTables, merge_tracks_awards, star_from_merged
from encore.sources.csv import export_csv
from encore.session import run_concurrently
from encore.sources.tables import Attempt, TableStore, table_path

log = logging.getLogger(__name__)

STAGES = ("raw", "clean", "merged", "export", "star")
STAGE_TABLES = {
    "raw": ["tracks_raw", "awards_raw"],
    "clean": ["tracks_clean", "awards_clean"],
    "merged": ["merged", "facts", "dim_artist", "dim_time", "dim_award"],
}
STAR_STAGE = "star"
#: Marks the start of a load in the staging log.
RUN_STAGE = "run"
AWARD_SOURCE_STAGE = "ingest"


@dataclass(frozen=True)
class LoadLayout:
    """Where one deployment keeps its data, all under a single root."""

    root: str

    @property
    def staging(self) -> str:
        return table_path(self.root, "staging")

    @property
    def warehouse(self) -> str:
        return table_path(self.root, "warehouse")

    @property
    def award_source(self) -> str:
        return table_path(self.root, "source")

    @property
    def merged_csv(self) -> str:
        return table_path(self.root, "export/merged_csv")


@dataclass
class LoadInputs:
    """The raw inputs: catalogue rows and awards export rows.

    ``award_source`` optionally replaces the ingest of ``award_rows``: rows
    already in award-source shape (row_id, the eight kept columns, winner
    parsed), such as the award table after a change feed was applied.
    """

    track_rows: DataFrame
    award_rows: DataFrame
    award_source: DataFrame | None = None


@dataclass
class LoadResult:
    counts: dict[str, int] = field(default_factory=dict)
    stages_run: list[str] = field(default_factory=list)


# ---------------------------------------------------------------- award source

def ingest_award_source(award_rows: DataFrame, layout: LoadLayout) -> int:
    """Replace the award source table with the awards export: eight columns
    and row_id, winner parsed.  Returns the number of rows written."""
    store = TableStore(award_rows.sparkSession, layout.award_source)
    return store.write_and_commit(AWARD_SOURCE_STAGE, {"award_source": award_source_rows(award_rows)}).counts["award_source"]


def extract_award_source(spark: SparkSession, layout: LoadLayout) -> DataFrame:
    """Read the whole award source table back with its declared schema."""
    store = TableStore(spark, layout.award_source)
    return store.read_current(AWARD_SOURCE_STAGE, ["award_source"], {"award_source": AWARD_SOURCE})["award_source"]


# ---------------------------------------------------------------- star tables

def star_constraint_report(star: StarTables) -> DataFrame:
    """Violations per (table, rule, column) of the star schema's keys,
    uniqueness, non-null, length and reference rules."""
    rules = [
        ("dim_artist", "primary_key", "artist_id", None),
        ("dim_artist", "not_null", "artist_name", None),
        ("dim_artist", "unique", "artist_name", None),
        ("dim_track", "primary_key", "track_id", None),
        ("dim_track", "max_length_100", "track_id", None),
        ("dim_time", "primary_key", "time_id", None),
        ("dim_time", "not_null", "year", None),
        ("dim_time", "unique", "year", None),
        ("dim_award", "primary_key", "award_id", None),
        ("dim_award", "not_null", "category", None),
        ("fact_music", "primary_key", "fact_id", None),
        ("fact_music", "foreign_key", "artist_id", ("dim_artist", "artist_id")),
        ("fact_music", "foreign_key", "track_id", ("dim_track", "track_id")),
        ("fact_music", "foreign_key", "time_id", ("dim_time", "time_id")),
        ("fact_music", "foreign_key", "award_id", ("dim_award", "award_id")),
    ]
    return check_constraints(star.as_dict(), rules)


def validate_star(star: StarTables) -> None:
    """Raise :class:`ConstraintViolation` if any star rule is broken."""
    bad = star_constraint_report(star).where(F.col("violations") > 0).collect()
    if bad:
        raise ConstraintViolation(
            "star tables break their constraints: "
            + ", ".join(f"{r.table_name}.{r.column_name} {r.rule}={r.violations}" for r in bad))


def _star_from(store: TableStore, attempt: Attempt) -> StarTables:
    return StarTables(**{name: store.read(attempt, name, schema) for name, schema in STAR_SCHEMAS.items()})


def write_star(spark: SparkSession, star: StarTables, warehouse: str) -> tuple[TableStore, Attempt]:
    """Write the star tables as a new attempt and validate what was written;
    raises :class:`ConstraintViolation` without committing anything."""
    store = TableStore(spark, warehouse)
    attempt = store.write(STAR_STAGE, star.as_dict())
    validate_star(_star_from(store, attempt))
    return store, attempt


def replace_star(spark: SparkSession, star: StarTables, warehouse: str) -> Attempt:
    """Write, validate and commit the star tables as the current star
    schema.  On a violation nothing is committed and the previous tables
    stay current."""
    store, attempt = write_star(spark, star, warehouse)
    return store.commit(attempt)


def read_star(spark: SparkSession, warehouse: str) -> StarTables:
    """The current star tables with their declared types."""
    store = TableStore(spark, warehouse)
    attempt = store.latest(STAR_STAGE)
    if attempt is None:
        raise FileNotFoundError(f"no star schema committed under {warehouse}")
    return _star_from(store, attempt)


def register_star_views(spark: SparkSession, warehouse: str, prefix: str = "") -> list[str]:
    """Register the current star tables as temporary views (``prefix`` +
    table name) so that reports can be written in SQL with ``spark.sql``.
    Returns the view names."""
    names = []
    for name, df in read_star(spark, warehouse).as_dict().items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def query_star(spark: SparkSession, warehouse: str, text: str) -> DataFrame:
    """The answer to any SQL query over the current star tables, which it
    reads under their names."""
    register_star_views(spark, warehouse)
    return spark.sql(text)


def create_star_tables(spark: SparkSession, warehouse: str) -> bool:
    """Commit five empty, typed star tables unless a star schema exists;
    existing tables and rows are left untouched.  Returns True if created."""
    store = TableStore(spark, warehouse)
    if store.is_committed(STAR_STAGE):
        return False
    empty = {name: spark.createDataFrame([], schema) for name, schema in STAR_SCHEMAS.items()}
    store.write_and_commit(STAR_STAGE, empty)
    return True


def describe_star_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """Columns of the current star tables: position, type and nullability
    (the declared rule; Parquet readers report every column nullable)."""
    star = read_star(spark, warehouse)
    rows = []
    for name, declared in STAR_SCHEMAS.items():
        declared_null = {f.name: f.nullable for f in declared.fields}
        for pos, f in enumerate(getattr(star, name).schema.fields, start=1):
            rows.append((name, f.name, pos, f.dataType.simpleString(), declared_null.get(f.name, True)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, nullable boolean")


# ---------------------------------------------------------------- the job

def matching_awards(awards_clean: DataFrame, never_match: Sequence[str]) -> DataFrame:
    """Awards without those whose artist key may match no track."""
    return awards_clean.where(~F.col("artist_key").isin(*never_match)) if never_match else awards_clean


def keys_left_out(staging: TableStore) -> tuple[str, ...]:
    """The artist keys that the last started load was told never to match."""
    started = staging.latest(RUN_STAGE)
    return tuple(started.counts) if started else ()


def star_schema_load(
    spark: SparkSession,
    inputs: LoadInputs,
    layout: LoadLayout,
    *,
    resume: bool = False,
    stop_after: str | None = None,
    never_match: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_TASK,
) -> LoadResult:
    """Run the load; returns the row count of every clean, merged and star
    table.  With ``resume`` the stages that the last started load committed
    are read instead of recomputed; ``stop_after`` ends the run after the
    named stage.  Awards whose artist key is in ``never_match``, such as a
    placeholder's, are kept out of the merge.  The keys are stored with the
    load: a resumed one goes on with those that it was started with, and updates
    leave them out too."""
    staging = TableStore(spark, layout.staging)
    result = LoadResult()
    committed: dict[str, Attempt] = {}
    started = staging.latest(RUN_STAGE) if resume else None
    if started is None:
        staging.commit(Attempt(RUN_STAGE, uuid.uuid4().hex[:12], dict.fromkeys(never_match, 0)))
    else:
        never_match = tuple(started.counts)
        # Snapshots older than the start of the run, or than the stage before
        # them, belong to an earlier load.
        since = started.seq
        for stage in STAGES[:-1]:
            attempt = staging.latest(stage)
            if attempt is None or attempt.seq < since:
                break
            committed[stage], since = attempt, attempt.seq

    def stage_tables(stage: str, build) -> dict[str, DataFrame]:
        schemas = {}
        if stage in committed:
            attempt = committed[stage]
        else:
            built = build()
            schemas = {name: table.schema for name, table in built.items() if isinstance(table, DataFrame)}
            attempt = staging.write_and_commit(stage, built)
            committed[stage] = attempt
            result.stages_run.append(stage)
            log.info("stage %s committed: %s", stage, attempt.counts)
        return {name: staging.read(attempt, name, schemas.get(name)) for name in attempt.counts}

    def award_source() -> DataFrame:
        if inputs.award_source is not None:
            return inputs.award_source
        ingest_award_source(inputs.award_rows, layout)
        return extract_award_source(spark, layout)

    def raw_tables() -> dict[str, DataFrame | Callable[[], DataFrame]]:
        return {"tracks_raw": track_rows_raw(inputs.track_rows), "awards_raw": award_source}

    raw = stage_tables("raw", raw_tables)
    if stop_after == "raw":
        return result
    clean = stage_tables("clean", lambda: {"tracks_clean": clean_tracks(raw["tracks_raw"]),
                                           "awards_clean": clean_awards(raw["awards_raw"])})
    if stop_after == "clean":
        return result

    def merged_tables() -> dict[str, DataFrame]:
        awards = matching_awards(clean["awards_clean"], never_match)
        merged, made = merge_tracks_awards(clean["tracks_clean"], awards, rows_per_task=rows_per_task)
        return {"merged": merged, **made}

    tables = stage_tables("merged", merged_tables)
    if stop_after == "merged":
        return result
    merged = tables.pop("merged")

    def export() -> None:
        if "export" not in committed:
            n = export_csv(merged.drop("award_row_id"), layout.merged_csv, compression="gzip")
            committed["export"] = staging.commit(Attempt("export", "csv", {"merged_csv": n}))
            result.stages_run.append("export")

    if stop_after == "export":
        export()
        return result
    # The star tables are written and validated beside the export; their
    # commit waits for both.
    done = run_concurrently({
        "export": export,
        "star": lambda: write_star(spark, star_from_merged(clean["tracks_clean"], tables), layout.warehouse),
    })
    store, attempt = done["star"]
    star = store.commit(attempt)
    result.stages_run.append(STAR_STAGE)
    result.counts = {
        **committed["clean"].counts,
        **{name: n for name, n in committed["merged"].counts.items() if name != "facts"},
        **star.counts,
    }
    log.info("load row counts: %s", result.counts)
    return result


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, n_rows bigint")


def clean_tables(spark: SparkSession, layout: LoadLayout) -> dict[str, DataFrame]:
    return TableStore(spark, layout.staging).read_current("clean", STAGE_TABLES["clean"])


def staged(spark: SparkSession, layout: LoadLayout, stage: str, name: str) -> DataFrame:
    return TableStore(spark, layout.staging).read_current(stage, [name])[name]


def merged_rows(spark: SparkSession, layout: LoadLayout) -> DataFrame:
    """The merged tracks and awards of the last load."""
    return staged(spark, layout, "merged", "merged")


def load_stats(spark: SparkSession, layout: LoadLayout) -> DataFrame:
    """Exact row counts of the clean snapshots and the current star tables,
    counted from storage."""
    tables = {**clean_tables(spark, layout), **read_star(spark, layout.warehouse).as_dict()}
    frames = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
