"""Runnable jobs: each takes a session and the folder holding the raw
tables (``track_rows.parquet``, ``award_rows.parquet``,
``award_changes.parquet``) and returns a DataFrame.

Jobs that report on the star schema read the tables stored by a load.  A
session runs the load once per state of a source folder, in a fresh folder under the
cluster's checkpoint directory, and later report jobs reuse that warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.stats import linear_fit, logistic_fit
from encore.plans import artists, changes, collaborations, load, matching, profiles, rejects, reports, similarity, updates, works
from encore.plans.cleaning import clean_tracks, read_award_rows, read_track_rows
from encore.plans.schemas import AUDIO_FEATURES, AWARD_CHANGES
from encore.plans.star import StarTables
from encore.session import new_work_dir
from encore.sources.csv import read_back_csv
from encore.sources.tables import TableStore
from encore.streaming import catalogue_dedup, latest_changes

_LOADS: dict[tuple, load.LoadLayout] = {}
#: Loads that have only come as far as the clean tables.
_CLEANED: dict[tuple, load.LoadLayout] = {}


def _path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def _files(source_dir: str, table: str) -> str:
    """Glob of a table's files for a file stream: the table file itself and
    any later deliveries named after it."""
    return f"{source_dir.rstrip('/')}/{table}*.parquet"


def load_inputs(spark: SparkSession, source_dir: str) -> load.LoadInputs:
    return load.LoadInputs(track_rows=spark.read.parquet(_path(source_dir, "track_rows")),
                           award_rows=spark.read.parquet(_path(source_dir, "award_rows")))


def tracks_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_track_rows(spark, _path(source_dir, "track_rows"))


def awards_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_award_rows(spark, _path(source_dir, "award_rows"))


def award_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(AWARD_CHANGES).parquet(_path(source_dir, "award_changes"))


def _source_version(spark: SparkSession, source_dir: str) -> tuple:
    """Tells a load's source from the same folder with other files in it."""
    files = spark.read.format("binaryFile").load([_path(source_dir, table) for table in ("track_rows", "award_rows")])
    state = files.select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    return (spark.sparkContext.applicationId, source_dir, *state.agg(F.count("file"), F.bit_xor("file")).first())


def loaded(spark: SparkSession, source_dir: str) -> load.LoadLayout:
    """The layout of this session's load of ``source_dir``, run once for as
    long as its files stay the same."""
    key = _source_version(spark, source_dir)
    if key not in _LOADS:
        begun = _CLEANED.pop(key, None)
        layout = begun or load.LoadLayout(new_work_dir(spark, "load"))
        load.star_schema_load(spark, load_inputs(spark, source_dir), layout, resume=begun is not None)
        _LOADS[key] = layout
    return _LOADS[key]


def cleaned(spark: SparkSession, source_dir: str) -> load.LoadLayout:
    """The layout of this session's load of ``source_dir``, which may end at the
    clean tables; :func:`loaded` takes it from there."""
    key = _source_version(spark, source_dir)
    if key not in _LOADS and key not in _CLEANED:
        layout = load.LoadLayout(new_work_dir(spark, "load"))
        load.star_schema_load(spark, load_inputs(spark, source_dir), layout, stop_after="clean")
        _CLEANED[key] = layout
    return _LOADS.get(key) or _CLEANED[key]


def stored_star(spark: SparkSession, source_dir: str) -> StarTables:
    return load.read_star(spark, loaded(spark, source_dir).warehouse)


# ------------------------------------------------------------------ the load

def star_schema_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load into a fresh folder; returns row counts per table."""
    layout, key = load.LoadLayout(new_work_dir(spark, "load")), _source_version(spark, source_dir)
    result = load.star_schema_load(spark, load_inputs(spark, source_dir), layout)
    _LOADS[key] = layout
    return load.counts_frame(spark, result.counts)


def resume_from_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage a load that stops after cleaning, then resume it to the end."""
    layout = load.LoadLayout(new_work_dir(spark, "resume"))
    inputs = load_inputs(spark, source_dir)
    load.star_schema_load(spark, inputs, layout, stop_after="clean")
    result = load.star_schema_load(spark, inputs, layout, resume=True)
    return load.counts_frame(spark, result.counts)


def award_source_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = load.LoadLayout(new_work_dir(spark, "source"))
    n = load.ingest_award_source(spark.read.parquet(_path(source_dir, "award_rows")), layout)
    return spark.createDataFrame([(n,)], "n_rows bigint")


def award_source_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return load.staged(spark, cleaned(spark, source_dir), "raw", "awards_raw")


def track_catalogue_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return load.staged(spark, cleaned(spark, source_dir), "raw", "tracks_raw")


def clean_tracks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load.staged(spark, cleaned(spark, source_dir), "clean", "tracks_clean")


def clean_awards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load.staged(spark, cleaned(spark, source_dir), "clean", "awards_clean")


def merge_tracks_awards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load.merged_rows(spark, loaded(spark, source_dir))


def merged_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = loaded(spark, source_dir)
    merged = load.merged_rows(spark, layout).drop("award_row_id")
    return read_back_csv(spark, layout.merged_csv, merged.schema)


def clean_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = load.clean_tables(spark, cleaned(spark, source_dir))
    t = clean["tracks_clean"].agg(F.count(F.lit(1)).alias("tracks_clean_rows")).withColumn("_k", F.lit(1))
    a = clean["awards_clean"].agg(F.count(F.lit(1)).alias("awards_clean_rows")).withColumn("_k", F.lit(1))
    return t.join(a, "_k").drop("_k")


def load_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return load.load_stats(spark, loaded(spark, source_dir))


def create_star_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Make sure that the five star tables exist in the warehouse, leaving
    stored rows untouched, and describe them."""
    warehouse = loaded(spark, source_dir).warehouse
    load.create_star_tables(spark, warehouse)
    return load.describe_star_tables(spark, warehouse)


#: Artists, genres and fact rows behind the wins of each year and category.
WINS_BY_YEAR_AND_CATEGORY = """
SELECT t.year, a.category, COUNT(DISTINCT r.artist_name) AS artists, COUNT(DISTINCT k.genre) AS genres, COUNT(*) AS fact_rows
FROM fact_music f JOIN dim_time t ON t.time_id = f.time_id JOIN dim_award a ON a.award_id = f.award_id
JOIN dim_artist r ON r.artist_id = f.artist_id JOIN dim_track k ON k.track_id = f.track_id
WHERE f.is_winner GROUP BY t.year, a.category"""


def star_sql_query(spark: SparkSession, source_dir: str, text: str = WINS_BY_YEAR_AND_CATEGORY) -> DataFrame:
    """Answer an analyst's SQL text over the stored star tables."""
    return load.query_star(spark, loaded(spark, source_dir).warehouse, text)


def dim_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_star(spark, source_dir).dim_artist


def dim_track(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_star(spark, source_dir).dim_track


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_star(spark, source_dir).dim_time


def dim_award(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_star(spark, source_dir).dim_award


def fact_music(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_star(spark, source_dir).fact_music


def star_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return load.star_constraint_report(stored_star(spark, source_dir))


# ------------------------------------------------------------------ matching

def awards_without_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = load.clean_tables(spark, cleaned(spark, source_dir))
    keys = clean["tracks_clean"].select("artist_key").distinct()
    return (clean["awards_clean"].join(keys, "artist_key", "left_anti")
            .select("row_id", "artist", "artist_key", "category", "year"))


def award_match_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = load.clean_tables(spark, cleaned(spark, source_dir))
    return matching.match_rate(clean["tracks_clean"], clean["awards_clean"])


def merge_fanout_by_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = load.clean_tables(spark, cleaned(spark, source_dir))
    return matching.fanout_by_key(clean["tracks_clean"], clean["awards_clean"])


def artist_match_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue artists that an unmatched award artist may be a misspelling of."""
    clean = load.clean_tables(spark, cleaned(spark, source_dir))
    return matching.spelling_candidates(clean["tracks_clean"], clean["awards_clean"])


def placeholder_match_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """The popularity report with and without awards matched through
    placeholder names only."""
    clean = load.clean_tables(spark, cleaned(spark, source_dir))
    return matching.placeholder_effect(clean["tracks_clean"], clean["awards_clean"], matching.PLACEHOLDER_KEYS)


def award_collaboration_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shared tracks between each credited artist and the nearest award winner."""
    layout = cleaned(spark, source_dir)
    winners = load.clean_tables(spark, layout)["awards_clean"].where("winner")
    return collaborations.winner_distance(collaborations.track_credits(load.staged(spark, layout, "raw", "tracks_raw")), winners)


def winner_feature_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """What popularity and audio features say about an artist having won."""
    clean = load.clean_tables(spark, cleaned(spark, source_dir))
    winners = clean["awards_clean"].where("winner").select("artist_key", F.lit(True).alias("won")).distinct()
    labelled = clean["tracks_clean"].join(winners, "artist_key", "left").withColumn("won", F.coalesce("won", F.lit(False)))
    return logistic_fit(labelled, "won", ["popularity", *AUDIO_FEATURES])


def _kept(spark: SparkSession, layout: load.LoadLayout, name: str, df: DataFrame) -> DataFrame:
    """Store ``df`` beside the star tables, under its own name, and read it back."""
    store = TableStore(spark, layout.warehouse)
    return store.read(store.write_and_commit(name, {name: df}), name)


def star_load_with_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star tables from sound rows only and list all others with
    their reasons."""
    return rejects.load_sound_rows(spark, load_inputs(spark, source_dir), load.LoadLayout(new_work_dir(spark, "sound-load")))


def award_facts_by_work(spark: SparkSession, source_dir: str) -> DataFrame:
    """Awards counted for the tracks that they name."""
    layout = cleaned(spark, source_dir)
    clean = load.clean_tables(spark, layout)
    return _kept(spark, layout, "award_facts_by_work", works.award_facts_by_work(clean["tracks_clean"], clean["awards_clean"]))


def recording_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue tracks that are releases of one recording."""
    return works.recording_groups(load.clean_tables(spark, cleaned(spark, source_dir))["tracks_clean"])


def artist_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One identity per artist across catalogue and awards; the spellings of
    each are stored beside the star tables."""
    layout = cleaned(spark, source_dir)
    clean = load.clean_tables(spark, layout)
    return artists.artist_master(_kept(spark, layout, "artist_spellings", artists.artist_spellings(clean["tracks_clean"], clean["awards_clean"])))


def award_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Awards and catalogue tracks of the people named behind awards."""
    clean = load.clean_tables(spark, cleaned(spark, source_dir))
    return artists.award_people(clean["tracks_clean"], clean["awards_clean"])


def winner_popularity_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much more popular award winners' tracks are, overall and per genre."""
    clean = load.clean_tables(spark, cleaned(spark, source_dir))
    return artists.winner_popularity_gap(clean["tracks_clean"], clean["awards_clean"])


# ------------------------------------------------------------------ profiles

def profile_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.profile_schema(tracks_raw(spark, source_dir), awards_raw(spark, source_dir))


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.profile_numeric(tracks_raw(spark, source_dir))


def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.profile_nulls(tracks_raw(spark, source_dir), awards_raw(spark, source_dir))


def duplicate_track_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.duplicate_track_stats(tracks_raw(spark, source_dir))


def duplicate_track_example(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.duplicate_track_example(tracks_raw(spark, source_dir))


def popularity_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.popularity_histogram(tracks_raw(spark, source_dir))


def popularity_boxplot_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.popularity_boxplot_stats(tracks_raw(spark, source_dir))


def zero_popularity_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.zero_popularity_share(tracks_raw(spark, source_dir))


def cardinality_and_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.cardinality_and_range(tracks_raw(spark, source_dir), awards_raw(spark, source_dir))


def top_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.top_genres(tracks_raw(spark, source_dir))


def top_award_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.top_award_categories(awards_raw(spark, source_dir))


def top_award_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.top_award_artists(awards_raw(spark, source_dir))


def top_genres_by_mean_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.top_genres_by_mean_popularity(tracks_raw(spark, source_dir))


def feature_correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.feature_correlation_matrix(tracks_raw(spark, source_dir))


def correlation_with_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.correlation_with_popularity(tracks_raw(spark, source_dir))


def multi_artist_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.multi_artist_share(tracks_raw(spark, source_dir))


def winner_value_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.winner_value_distribution(awards_raw(spark, source_dir))


def awards_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.awards_per_year(awards_raw(spark, source_dir))


def artist_key_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.artist_key_overlap(tracks_raw(spark, source_dir), awards_raw(spark, source_dir))


def matched_artist_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.matched_artist_keys(tracks_raw(spark, source_dir), awards_raw(spark, source_dir))


def unmatched_award_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.unmatched_award_artists(tracks_raw(spark, source_dir), awards_raw(spark, source_dir))


def track_genre_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.track_genre_memberships(tracks_raw(spark, source_dir))


def popularity_linear_model(spark: SparkSession, source_dir: str) -> DataFrame:
    tracks = clean_tracks(tracks_raw(spark, source_dir))
    return linear_fit(tracks, "popularity", AUDIO_FEATURES)


# ------------------------------------------------------------------ reports

def _report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(stored_star(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


fact_row_count = _report(reports.fact_row_count)
top_artists_by_popularity = _report(reports.top_artists_by_popularity)
winner_nominee_totals = _report(reports.winner_nominee_totals)
popularity_by_status = _report(reports.popularity_by_status)
yearly_nominations_vs_wins = _report(reports.yearly_nominations_vs_wins)
top_categories_by_wins = _report(reports.top_categories_by_wins)
nominated_genre_popularity = _report(reports.nominated_genre_popularity)
headline_kpis = _report(reports.headline_kpis)
top_artists_nonzero = _report(reports.top_artists_nonzero)
wins_per_year = _report(reports.wins_per_year)
popularity_rows_by_status = _report(reports.popularity_rows_by_status)
top_categories_by_awards = _report(reports.top_categories_by_awards)
feature_profile_by_status = _report(reports.feature_profile_by_status)
artist_wins_vs_popularity = _report(reports.artist_wins_vs_popularity)
popularity_distribution_by_status = _report(reports.popularity_distribution_by_status)
popularity_quantiles_approx = _report(reports.popularity_quantiles_approx)
genre_award_share = _report(reports.genre_award_share)


def headline_kpis_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.headline_kpis(stored_star(spark, source_dir), approximate=True)


def award_report_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Award figures for every choice of year, category and genre, stored for
    the dashboard."""
    return _kept(spark, loaded(spark, source_dir), "award_report_cube", reports.award_report_cube(stored_star(spark, source_dir)))


def similar_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten tracks that sound most like each track."""
    return similarity.similar_tracks(clean_tracks(tracks_raw(spark, source_dir)))


# ------------------------------------------------------------------ change feed

def award_source_apply_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = load.LoadLayout(new_work_dir(spark, "changes"))
    load.ingest_award_source(spark.read.parquet(_path(source_dir, "award_rows")), layout)
    changes.apply_award_changes(spark, layout, award_changes(spark, source_dir))
    return changes.current_award_source(spark, layout)


def award_entry_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every past state of each award entry with its period of validity."""
    layout = load.LoadLayout(new_work_dir(spark, "history"))
    load.ingest_award_source(spark.read.parquet(_path(source_dir, "award_rows")), layout)
    return changes.write_award_history(spark, layout, award_changes(spark, source_dir))


def star_refresh_from_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    layout = load.LoadLayout(new_work_dir(spark, "refresh"))
    result = changes.star_refresh_from_changes(
        spark, spark.read.parquet(_path(source_dir, "track_rows")),
        spark.read.parquet(_path(source_dir, "award_rows")), award_changes(spark, source_dir), layout)
    return load.counts_frame(spark, result.counts)


def incremental_star_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the exports, then apply the catalogue rows and award changes that
    came after them; returns the rows of each star table before and after."""
    layout = load.LoadLayout(new_work_dir(spark, "update"))
    before = load.star_schema_load(spark, load_inputs(spark, source_dir), layout).counts
    after = updates.update_star(spark, layout, spark.read.parquet(_path(source_dir, "track_arrivals")), award_changes(spark, source_dir))
    return spark.createDataFrame([(name, before[name], n) for name, n in after.items()], "table_name string, n_rows_before bigint, n_rows bigint")


def award_changes_stream_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    state = new_work_dir(spark, "latest-changes")
    return latest_changes.run_latest_changes(spark, _files(source_dir, "award_changes"), state)


def track_catalogue_stream_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    state = new_work_dir(spark, "catalogue-dedup")
    return catalogue_dedup.run_catalogue_dedup(spark, _files(source_dir, "track_rows"), state)


def star_load_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts that a refresh from the award changes would add or remove.  The
    refreshed tables go to a folder of their own."""
    layout = load.LoadLayout(new_work_dir(spark, "preview"))
    inputs = load_inputs(spark, source_dir)
    changes.star_refresh_from_changes(spark, inputs.track_rows, inputs.award_rows, award_changes(spark, source_dir), layout)
    return changes.fact_differences(stored_star(spark, source_dir), load.read_star(spark, layout.warehouse))
