"""Reference SQL (DuckDB dialect) stating what each job returns.

Tests run these statements in DuckDB over the raw tables registered as
views ``track_rows``, ``award_rows`` and ``award_changes`` and compare the
results with the Spark jobs.  They are written for clarity, not speed: a
global ``row_number()`` numbers the dimensions, means of popularity are
rounded with exact integer arithmetic, and audio features are summed as
thousandths (the catalogue stores them with three decimals).
"""

from __future__ import annotations

from encore.functions.coerce import NULL_TOKENS

# The 29 Unicode white-space characters (RE2 syntax), as in encore.functions.text.
_WS = (r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _key(e: str) -> str:
    return f"coalesce(regexp_replace(lower({_strip(e)}), '{_WS}+', ' ', 'g'), '')"


def _loose(e: str) -> str:
    inner = f"translate(lower({_strip(e)}), '''\"-', '')"
    return f"coalesce(regexp_replace({inner}, '{_WS}+', ' ', 'g'), '')"


def _year(e: str) -> str:
    s = _strip(f"CAST({e} AS VARCHAR)")
    d = f"CAST({s} AS DOUBLE)"
    return (f"CASE WHEN regexp_full_match({s}, '{_DECIMAL}') AND abs({d}) < 2147483648 "
            f"THEN CAST(trunc({d}) AS INTEGER) END")


def _rmean_int(e: str, places: int) -> str:
    """Mean of an integer expression rounded half away from zero."""
    q = 10 ** places
    s, n = f"sum({e})::HUGEINT", f"count({e})::HUGEINT"
    return (f"CASE WHEN count({e}) = 0 THEN NULL ELSE "
            f"CAST(sign({s}) * ((2 * abs({s}) * {q} + {n}) // (2 * {n})) AS DOUBLE) / {q} END")


def _rmean_thousandths(e: str, places: int) -> str:
    """Mean of a three-decimal expression rounded half away from zero."""
    scale = 10 ** (3 - places)
    s = f"sum(CAST(round(({e}) * 1000) AS HUGEINT))"
    n = f"count({e})::HUGEINT"
    return (f"CASE WHEN count({e}) = 0 THEN NULL ELSE "
            f"CAST(sign({s}) * ((2 * abs({s}) + {n} * {scale}) // (2 * {n} * {scale})) AS DOUBLE) "
            f"/ {10 ** places} END")


_TRACK_TEXT = ["track_id", "artists", "album_name", "track_name", "explicit", "track_genre"]
_TRACK_COLS = ["row_id", "track_id", "artists", "album_name", "track_name", "popularity", "duration_ms",
               "explicit", "danceability", "energy", "key", "loudness", "mode", "speechiness",
               "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature",
               "track_genre"]
_TRACKS_RAW = "SELECT " + ", ".join(
    f"{_nt(c)} AS {c}" if c in _TRACK_TEXT else c for c in _TRACK_COLS) + " FROM track_rows"
_AWARDS_RAW = ("SELECT row_id, " + ", ".join(
    f"{_nt(c)} AS {c}" for c in ["year", "title"]) + ", published_at, updated_at, " + ", ".join(
    f"{_nt(c)} AS {c}" for c in ["category", "nominee", "artist", "workers", "img", "winner"])
    + " FROM award_rows")
_AWARD_SOURCE = ("SELECT row_id, year, title, category, nominee, artist, workers, img, "
                 "CASE winner WHEN 'True' THEN true WHEN 'False' THEN false END AS winner FROM awards_raw")
_TRACKS_CLEAN = (
    "SELECT row_id, track_id, coalesce(artists, 'Unknown Artist') AS artists, "
    "coalesce(album_name, 'Unknown Album') AS album_name, coalesce(track_name, 'Unknown Track') AS track_name, "
    "popularity, duration_ms, explicit, danceability, energy, key, loudness, mode, speechiness, acousticness, "
    "instrumentalness, liveness, valence, tempo, time_signature, coalesce(track_genre, 'unknown') AS track_genre, "
    + _strip("split_part(coalesce(artists, 'Unknown Artist'), ';', 1)") + " AS artist_primary "
    "FROM tracks_raw QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_id) = 1")
_AWARDS_CLEAN = (
    "SELECT row_id, coalesce(" + _year("year") + ", 0) AS year, "
    "coalesce(title, 'Unknown Ceremony') AS title, coalesce(category, 'Unknown Category') AS category, "
    "coalesce(nominee, 'Unknown Nominee') AS nominee, coalesce(artist, nominee, 'Unknown Artist') AS artist, "
    "workers, img, coalesce(winner, false) AS winner, "
    + _key("coalesce(artist, nominee, 'Unknown Artist')") + " AS artist_key "
    "FROM (SELECT min(row_id) AS row_id, year, title, category, nominee, artist, workers, img, winner "
    "FROM award_source GROUP BY year, title, category, nominee, artist, workers, img, winner)")
_MERGED = (
    "SELECT t.*, a.row_id AS award_row_id, coalesce(a.year, 0) AS award_year, a.category AS award_category, "
    "a.title AS ceremony_title, a.nominee AS nominee_name, coalesce(a.winner, false) AS winner "
    "FROM tracks_clean t LEFT JOIN awards_clean a ON t.artist_key = a.artist_key")
_STAR = {
    "dim_artist": (
        "SELECT CAST(row_number() OVER (ORDER BY artist_name) AS BIGINT) AS artist_id, artist_name FROM "
        "(SELECT DISTINCT CASE WHEN artist_primary = '' THEN 'Unknown Artist' ELSE artist_primary END "
        "AS artist_name FROM tracks_clean)"),
    "dim_track": (
        "SELECT track_id, track_name, album_name, track_genre AS genre, coalesce(explicit = 'True', false) "
        "AS explicit, duration_ms, danceability, energy, loudness, speechiness, acousticness, "
        "instrumentalness, liveness, valence, tempo FROM tracks_clean"),
    "dim_time": (
        "SELECT CAST(row_number() OVER (ORDER BY year) AS BIGINT) AS time_id, year FROM "
        "(SELECT DISTINCT award_year AS year FROM merged WHERE award_year > 0)"),
    "dim_award": (
        "SELECT CAST(row_number() OVER (ORDER BY category, ceremony_title, nominee_name) AS BIGINT) AS award_id, "
        "category, ceremony_title, nominee_name FROM (SELECT DISTINCT award_category AS category, "
        "ceremony_title, nominee_name FROM merged WHERE award_category IS NOT NULL)"),
    "fact_music": (
        "SELECT CAST(row_number() OVER (ORDER BY m.row_id, m.award_row_id NULLS FIRST) AS BIGINT) AS fact_id, "
        "da.artist_id, m.track_id, dt.time_id, dw.award_id, m.popularity, m.winner AS is_winner, "
        "dw.award_id IS NOT NULL AS is_nominated FROM merged m "
        "LEFT JOIN dim_artist da ON da.artist_name = CASE WHEN m.artist_primary = '' THEN 'Unknown Artist' "
        "ELSE m.artist_primary END "
        "LEFT JOIN dim_time dt ON dt.year = m.award_year "
        "LEFT JOIN dim_award dw ON dw.category = m.award_category AND dw.ceremony_title = m.ceremony_title "
        "AND dw.nominee_name = m.nominee_name"),
}


def _with(award_source: str = _AWARD_SOURCE) -> str:
    ctes = [("tracks_raw", _TRACKS_RAW), ("awards_raw", _AWARDS_RAW), ("award_source", award_source),
            ("tracks_clean0", _TRACKS_CLEAN),
            ("tracks_clean", f"SELECT *, {_key('artist_primary')} AS artist_key FROM tracks_clean0"),
            ("awards_clean", _AWARDS_CLEAN), ("merged", _MERGED), *_STAR.items()]
    return "WITH " + ",\n".join(f"{n} AS ({q})" for n, q in ctes) + "\n"


WITH_STAR = _with()

# Award source after the change feed: latest change per id by (changed_at, change_id).
_APPLIED = (
    "SELECT coalesce(c.award_id, s.row_id) AS award_id, "
    "CASE WHEN c.award_id IS NULL THEN " + _year("s.year") + " ELSE c.year END AS year, "
    + ", ".join(f"CASE WHEN c.award_id IS NULL THEN s.{x} ELSE c.{x} END AS {x}"
                for x in ["title", "category", "nominee", "artist", "workers", "img", "winner"])
    + ", c.changed_at AS last_changed_at FROM award_source s FULL OUTER JOIN "
    "(SELECT * FROM (SELECT change_id, award_id, op, changed_at, year, "
    + ", ".join(f"{_nt(x)} AS {x}" for x in ["title", "category", "nominee", "artist", "workers", "img"])
    + ", winner FROM (SELECT DISTINCT * FROM award_changes)) "
    "QUALIFY row_number() OVER (PARTITION BY award_id ORDER BY changed_at DESC, change_id DESC) = 1) c "
    "ON s.row_id = c.award_id WHERE c.op IS NULL OR c.op <> 'delete'")
AWARD_SOURCE_APPLY_CHANGES_SQL = _with() + _APPLIED
_REFRESHED_SOURCE = (
    "SELECT award_id AS row_id, coalesce(year, 0) AS year, title, category, nominee, artist, workers, img, "
    "winner FROM (" + _APPLIED.replace("FROM award_source s", "FROM award_source_ingested s") + ")")


def _counts(tables: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {t}"
                              for t in tables)


_LOAD_TABLES = ["tracks_clean", "awards_clean", "merged", "dim_artist", "dim_track", "dim_time",
                "dim_award", "fact_music"]
STAR_SCHEMA_LOAD_SQL = WITH_STAR + _counts(_LOAD_TABLES)
_WITH_REFRESHED_STAR = _with(_REFRESHED_SOURCE).replace(
    "award_source AS (", f"award_source_ingested AS ({_AWARD_SOURCE}),\naward_source AS (", 1)
STAR_REFRESH_FROM_CHANGES_SQL = _WITH_REFRESHED_STAR + _counts(_LOAD_TABLES)
LOAD_STATS_SQL = WITH_STAR + _counts([t for t in _LOAD_TABLES if t != "merged"])

_W = WITH_STAR
_STAR_REPORTS = {
    "fact_row_count": "SELECT CAST(count(*) AS BIGINT) AS n FROM fact_music",
    "top_artists_by_popularity": (
        f"SELECT artist_name, {_rmean_int('popularity', 2)} AS avg_popularity, "
        "CAST(count(*) AS BIGINT) AS tracks_considered FROM fact_music JOIN dim_artist USING (artist_id) "
        "GROUP BY artist_name ORDER BY avg_popularity DESC NULLS FIRST, tracks_considered DESC, artist_name "
        "LIMIT 10"),
    "winner_nominee_totals": (
        "SELECT CAST(sum(CASE WHEN is_winner THEN 1 ELSE 0 END) AS BIGINT) AS winner_rows, "
        "CAST(sum(CASE WHEN is_nominated THEN 1 ELSE 0 END) AS BIGINT) AS nominated_rows FROM fact_music"),
    "popularity_by_status": (
        "SELECT award_status, " + _rmean_int("popularity", 2) + " AS avg_popularity, "
        "CAST(count(*) AS BIGINT) AS rows_count FROM (SELECT *, CASE WHEN is_winner THEN 'Winner' "
        "WHEN is_nominated THEN 'Nominated' ELSE 'No Award' END AS award_status FROM fact_music) "
        "GROUP BY award_status"),
    "yearly_nominations_vs_wins": (
        "SELECT year, CAST(count_if(is_nominated) AS BIGINT) AS nominations, "
        "CAST(count_if(is_winner) AS BIGINT) AS winners FROM fact_music JOIN dim_time USING (time_id) "
        "WHERE year > 0 GROUP BY year ORDER BY year"),
    "top_categories_by_wins": (
        "SELECT category, CAST(count(*) AS BIGINT) AS winner_count FROM fact_music "
        "JOIN dim_award USING (award_id) WHERE is_winner GROUP BY category "
        "ORDER BY winner_count DESC, category LIMIT 15"),
    "top_categories_by_awards": (
        "SELECT category, CAST(count(*) AS BIGINT) AS total_awards FROM fact_music "
        "JOIN dim_award USING (award_id) WHERE is_winner GROUP BY category "
        "ORDER BY total_awards DESC, category LIMIT 15"),
    "nominated_genre_popularity": (
        f"SELECT genre, {_rmean_int('popularity', 2)} AS avg_popularity, CAST(count(*) AS BIGINT) AS track_rows "
        "FROM fact_music JOIN dim_track USING (track_id) WHERE is_nominated GROUP BY genre "
        "HAVING count(*) >= 30 ORDER BY avg_popularity DESC NULLS FIRST, genre LIMIT 20"),
    "headline_kpis": (
        "SELECT CAST(count(DISTINCT track_id) AS BIGINT) AS total_tracks, "
        "CAST(count(DISTINCT artist_id) AS BIGINT) AS total_artists, "
        "CAST(count(DISTINCT CASE WHEN is_winner THEN artist_id END) AS BIGINT) AS award_winners, "
        + _rmean_int("CASE WHEN is_winner THEN popularity END", 1) + " AS avg_pop_winner, "
        + _rmean_int("CASE WHEN NOT is_winner THEN popularity END", 1) + " AS avg_pop_non_winner, "
        "CAST(count(DISTINCT CASE WHEN is_winner THEN year END) AS BIGINT) AS award_years "
        "FROM fact_music LEFT JOIN dim_time USING (time_id)"),
    "top_artists_nonzero": (
        f"SELECT artist_name, {_rmean_int('popularity', 1)} AS avg_popularity, "
        "CAST(count(DISTINCT track_id) AS BIGINT) AS total_tracks FROM fact_music JOIN dim_artist "
        "USING (artist_id) WHERE popularity > 0 GROUP BY artist_name "
        "ORDER BY avg_popularity DESC, artist_name LIMIT 10"),
    "wins_per_year": (
        "SELECT year, CAST(count(*) AS BIGINT) AS total_wins FROM fact_music JOIN dim_time USING (time_id) "
        "WHERE is_winner AND year > 0 GROUP BY year ORDER BY year"),
    "popularity_rows_by_status": (
        "SELECT CASE WHEN is_winner THEN 'Award Winner' ELSE 'No Award' END AS status, popularity "
        "FROM fact_music WHERE popularity > 0"),
    "feature_profile_by_status": (
        "SELECT CASE WHEN is_winner THEN 'Award Winner' ELSE 'No Award' END AS grupo, "
        + ", ".join(f"{_rmean_thousandths(c, 3)} AS {c}" for c in
                    ["danceability", "energy", "acousticness", "valence", "speechiness", "liveness"])
        + " FROM fact_music JOIN dim_track USING (track_id) GROUP BY grupo"),
    "artist_wins_vs_popularity": (
        "SELECT artist_name, CAST(count(*) AS BIGINT) AS award_wins, "
        f"{_rmean_int('popularity', 1)} AS avg_popularity, CAST(count(DISTINCT track_id) AS BIGINT) "
        "AS total_tracks FROM fact_music JOIN dim_artist USING (artist_id) WHERE is_winner "
        "GROUP BY artist_name HAVING count(*) >= 2 ORDER BY award_wins DESC, artist_name LIMIT 50"),
    "popularity_distribution_by_status": (
        "SELECT f.status, f.popularity, f.n, q.q1, q.median, q.q3 FROM "
        "(SELECT status, popularity, CAST(count(*) AS BIGINT) AS n FROM rows GROUP BY status, popularity) f "
        "JOIN (SELECT status, quantile_cont(popularity, 0.25) AS q1, quantile_cont(popularity, 0.5) AS median, "
        "quantile_cont(popularity, 0.75) AS q3 FROM rows GROUP BY status) q USING (status)"),
}
_STAR_REPORTS["genre_award_share"] = (
    "SELECT genre, CAST(count(*) AS BIGINT) AS tracks, CAST(count_if(won) AS BIGINT) AS winning_tracks, "
    "count_if(won) / count(*) AS win_share FROM (SELECT track_id, bool_or(is_winner) AS won FROM fact_music "
    "GROUP BY track_id) JOIN dim_track USING (track_id) GROUP BY genre ORDER BY win_share DESC, genre")
_STAR_REPORTS["popularity_distribution_by_status"] = (
    "rows AS (SELECT CASE WHEN is_winner THEN 'Award Winner' ELSE 'No Award' END AS status, popularity "
    "FROM fact_music WHERE popularity > 0)\n" + _STAR_REPORTS["popularity_distribution_by_status"])

REPORT_SQL = {
    name: (_W[:-1] + ",\n" + q if name == "popularity_distribution_by_status" else _W + q)
    for name, q in _STAR_REPORTS.items()
}

_STAGES = {
    "track_catalogue_extract": "SELECT * FROM tracks_raw",
    "award_source_extract": "SELECT * FROM award_source",
    "clean_tracks": "SELECT * FROM tracks_clean",
    "clean_awards": "SELECT * FROM awards_clean",
    "merge_tracks_awards": "SELECT * FROM merged",
    "merged_csv_export": (
        "SELECT " + ", ".join(
            f"nullif({c}, '') AS {c}" if c in _TRACK_TEXT + ["artist_primary", "artist_key", "award_category",
                                                              "ceremony_title", "nominee_name"] else c
            for c in _TRACK_COLS + ["artist_primary", "artist_key", "award_year", "award_category",
                                    "ceremony_title", "nominee_name", "winner"]) + " FROM merged"),
    "clean_row_counts": (
        "SELECT (SELECT CAST(count(*) AS BIGINT) FROM tracks_clean) AS tracks_clean_rows, "
        "(SELECT CAST(count(*) AS BIGINT) FROM awards_clean) AS awards_clean_rows"),
    "dim_artist": "SELECT * FROM dim_artist",
    "dim_track": "SELECT * FROM dim_track",
    "dim_time": "SELECT * FROM dim_time",
    "dim_award": "SELECT * FROM dim_award",
    "fact_music": "SELECT * FROM fact_music",
    "awards_without_tracks": (
        "SELECT row_id, artist, artist_key, category, year FROM awards_clean "
        "WHERE artist_key NOT IN (SELECT artist_key FROM tracks_clean)"),
    "award_match_rate": (
        "SELECT CAST(count(*) AS BIGINT) AS award_keys, CAST(count_if(m) AS BIGINT) AS matched_keys, "
        "CAST(sum(n) AS BIGINT) AS award_rows, CAST(sum(CASE WHEN m THEN n ELSE 0 END) AS BIGINT) AS matched_rows, "
        "CAST(count_if(m) AS DOUBLE) / nullif(count(*), 0) AS key_rate, "
        "CAST(sum(CASE WHEN m THEN n ELSE 0 END) AS DOUBLE) / nullif(sum(n), 0) AS row_rate FROM "
        "(SELECT artist_key, count(*) AS n, artist_key IN (SELECT artist_key FROM tracks_clean) AS m "
        "FROM awards_clean GROUP BY artist_key)"),
    "merge_fanout_by_artist": (
        "SELECT t.artist_key, CAST(t.n AS BIGINT) AS tracks, CAST(coalesce(a.n, 0) AS BIGINT) AS awards, "
        "CAST(t.n * greatest(coalesce(a.n, 0), 1) AS BIGINT) AS merged_rows FROM "
        "(SELECT artist_key, count(*) AS n FROM tracks_clean GROUP BY artist_key) t LEFT JOIN "
        "(SELECT artist_key, count(*) AS n FROM awards_clean GROUP BY artist_key) a USING (artist_key)"),
    "track_catalogue_stream_dedup": (
        "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY row_id) AS rn "
        "FROM tracks_raw) WHERE rn = 1"),
    "award_changes_stream_latest": (
        "SELECT award_id, change_id, op, changed_at, n_changes FROM (SELECT award_id, change_id, op, "
        "changed_at, count(*) OVER (PARTITION BY award_id) AS n_changes, row_number() OVER "
        "(PARTITION BY award_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM "
        "(SELECT DISTINCT change_id, award_id, op, changed_at FROM award_changes)) WHERE rn = 1"),
    "award_source_ingest": "SELECT CAST(count(*) AS BIGINT) AS n_rows FROM award_rows",
}
STAGE_SQL = {name: WITH_STAR + q for name, q in _STAGES.items()}


# ------------------------------------------------------------------ profiles

_TRACK_TYPES = {"row_id": "bigint", "track_id": "string", "artists": "string", "album_name": "string",
                "track_name": "string", "popularity": "int", "duration_ms": "int", "explicit": "string",
                "danceability": "double", "energy": "double", "key": "int", "loudness": "double",
                "mode": "int", "speechiness": "double", "acousticness": "double",
                "instrumentalness": "double", "liveness": "double", "valence": "double", "tempo": "double",
                "time_signature": "int", "track_genre": "string"}
_AWARD_TYPES = {"row_id": "bigint", "year": "string", "title": "string", "published_at": "timestamp",
                "updated_at": "timestamp", "category": "string", "nominee": "string", "artist": "string",
                "workers": "string", "img": "string", "winner": "string"}
_NUMERIC = ["popularity", "duration_ms", "danceability", "energy", "key", "loudness", "mode", "speechiness",
            "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature"]
_CORR = ["popularity", "danceability", "energy", "loudness", "speechiness", "acousticness",
         "instrumentalness", "liveness", "valence", "tempo"]


def _schema_rows(table: str, view: str, types: dict[str, str]) -> list[str]:
    cols = [c for c in types if c != "row_id"]
    return [f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{types[c]}' AS data_type, "
            f"CAST(count({c}) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS n_rows, "
            f"CAST({len(cols)} AS INTEGER) AS n_columns FROM {view}" for c in cols]


def _null_rows(table: str, view: str, types: dict[str, str]) -> list[str]:
    return [f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
            f"CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM {view}" for c in types if c != "row_id"]


def _numeric_row(c: str) -> str:
    v = f"CAST({c} AS DOUBLE)"
    return (f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, round_even(avg({v}), 3) AS mean, "
            f"round_even(stddev_samp({v}), 3) AS std, round_even(min({v}), 3) AS min, "
            f"round_even(quantile_cont({v}, 0.25), 3) AS q25, round_even(quantile_cont({v}, 0.5), 3) AS q50, "
            f"round_even(quantile_cont({v}, 0.75), 3) AS q75, round_even(max({v}), 3) AS max FROM tracks_raw")


def _corr_cell(a: str, b: str) -> str:
    if a == b:
        r = f"CASE WHEN regr_sxx({a}, {a}) > 0 THEN 1.0 END"
    else:
        r = (f"regr_sxy({a}, {b}) / nullif(sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})), 0)")
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({r} AS DOUBLE) AS r FROM tracks_raw"


_CORRELATIONS = " UNION ALL ".join(_corr_cell(a, b) for a in _CORR for b in _CORR)
_LOOSE_SIDES = (
    "track_keys AS (SELECT DISTINCT " + _loose(_strip("split_part(artists, ';', 1)")) + " AS k FROM tracks_raw), "
    "award_keys AS (SELECT DISTINCT " + _loose("artist") + " AS k FROM awards_raw)\n")
_W_LOOSE = WITH_STAR[:-1] + ",\n" + _LOOSE_SIDES

_PROFILES = {
    "profile_schema": " UNION ALL ".join(_schema_rows("track_rows", "tracks_raw", _TRACK_TYPES)
                                         + _schema_rows("award_rows", "awards_raw", _AWARD_TYPES)),
    "profile_nulls": ("SELECT * FROM (" + " UNION ALL ".join(
        _null_rows("track_rows", "tracks_raw", _TRACK_TYPES) + _null_rows("award_rows", "awards_raw", _AWARD_TYPES))
        + ") WHERE null_count > 0"),
    "profile_numeric": " UNION ALL ".join(_numeric_row(c) for c in _NUMERIC),
    "duplicate_track_stats": (
        "SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT track_id) AS BIGINT) AS unique_tracks, "
        "CAST(count(*) - count(DISTINCT track_id) AS BIGINT) AS duplicates FROM tracks_raw"),
    "duplicate_track_example": (
        "SELECT row_id, track_id, track_name, artists, track_genre FROM tracks_raw WHERE track_id = "
        "(SELECT track_id FROM tracks_raw GROUP BY track_id HAVING count(*) > 1 ORDER BY min(row_id) LIMIT 1)"),
    "popularity_histogram": (
        "SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * w AS bin_start, lo + b * w AS bin_end, "
        "CAST((SELECT count(*) FROM tracks_raw WHERE popularity IS NOT NULL AND ((popularity >= lo + (b - 1) * w "
        "AND popularity < lo + b * w) OR (b = 50 AND popularity = hi))) AS BIGINT) AS n FROM "
        "(SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 "
        "ELSE hi0 END AS hi FROM (SELECT CAST(min(popularity) AS DOUBLE) AS lo0, CAST(max(popularity) AS DOUBLE) "
        "AS hi0 FROM tracks_raw)), (SELECT (hi - lo) / 50 AS w FROM (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 "
        "ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM (SELECT "
        "CAST(min(popularity) AS DOUBLE) AS lo0, CAST(max(popularity) AS DOUBLE) AS hi0 FROM tracks_raw))), "
        "range(1, 51) t(b) ORDER BY bin"),
    "popularity_boxplot_stats": (
        "SELECT q1, median, q3, q3 - q1 AS iqr, wl AS whisker_low, wh AS whisker_high, CAST((SELECT count(*) "
        "FROM tracks_raw WHERE popularity < wl OR popularity > wh) AS BIGINT) AS n_outliers FROM "
        "(SELECT q1, median, q3, (SELECT CAST(min(popularity) AS DOUBLE) FROM tracks_raw WHERE popularity >= "
        "q1 - 1.5 * (q3 - q1)) AS wl, (SELECT CAST(max(popularity) AS DOUBLE) FROM tracks_raw WHERE popularity "
        "<= q3 + 1.5 * (q3 - q1)) AS wh FROM (SELECT quantile_cont(popularity, 0.25) AS q1, "
        "quantile_cont(popularity, 0.5) AS median, quantile_cont(popularity, 0.75) AS q3 FROM tracks_raw))"),
    "zero_popularity_share": (
        "SELECT CAST(count_if(popularity = 0) AS BIGINT) AS zero_rows, "
        "count_if(popularity = 0) / nullif(count(*), 0) AS zero_share FROM tracks_raw"),
    "cardinality_and_range": (
        "SELECT (SELECT CAST(count(DISTINCT track_genre) AS BIGINT) FROM tracks_raw) AS n_genres, "
        "min(y) AS year_min, max(y) AS year_max, CAST(count(DISTINCT y) AS BIGINT) AS n_years, "
        "CAST(count(DISTINCT artist) AS BIGINT) AS n_artists, CAST(count(DISTINCT category) AS BIGINT) "
        "AS n_categories FROM (SELECT " + _year("year") + " AS y, artist, category FROM awards_raw)"),
    "top_genres": (
        "SELECT track_genre, CAST(count(*) AS BIGINT) AS n FROM tracks_raw WHERE track_genre IS NOT NULL "
        "GROUP BY track_genre ORDER BY n DESC, track_genre LIMIT 15"),
    "top_award_categories": (
        "SELECT category, CAST(count(*) AS BIGINT) AS n FROM awards_raw WHERE category IS NOT NULL "
        "GROUP BY category ORDER BY n DESC, category LIMIT 15"),
    "top_award_artists": (
        "SELECT artist, CAST(count(*) AS BIGINT) AS n FROM awards_raw WHERE artist IS NOT NULL "
        "GROUP BY artist ORDER BY n DESC, artist LIMIT 15"),
    "top_genres_by_mean_popularity": (
        "SELECT track_genre, avg(popularity) AS mean_popularity FROM tracks_raw WHERE track_genre IS NOT NULL "
        "GROUP BY track_genre ORDER BY mean_popularity DESC NULLS LAST, track_genre LIMIT 15"),
    "feature_correlation_matrix": _CORRELATIONS,
    "correlation_with_popularity": (
        "SELECT col_b AS feature, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, col_b) AS INTEGER) "
        "AS rank FROM (" + _CORRELATIONS + ") WHERE col_a = 'popularity' AND col_b <> 'popularity' ORDER BY rank"),
    "multi_artist_share": (
        "SELECT row_id, track_name, artists, (SELECT CAST(count_if(coalesce(contains(artists, ';'), false)) "
        "AS BIGINT) FROM tracks_raw) AS n_multi, (SELECT count_if(coalesce(contains(artists, ';'), false)) / "
        "nullif(count(*), 0) FROM tracks_raw) AS share FROM tracks_raw WHERE contains(artists, ';') "
        "ORDER BY row_id LIMIT 5"),
    "winner_value_distribution": "SELECT winner, CAST(count(*) AS BIGINT) AS n FROM awards_raw GROUP BY winner",
    "awards_per_year": (
        "SELECT year, CAST(count(*) AS BIGINT) AS n FROM (SELECT " + _year("year") + " AS year FROM awards_raw) "
        "WHERE year IS NOT NULL GROUP BY year ORDER BY year"),
    "track_genre_memberships": (
        "SELECT track_id, CAST(count(*) AS BIGINT) AS n_rows, coalesce(list_sort(list(DISTINCT track_genre) "
        "FILTER (WHERE track_genre IS NOT NULL)), []) AS genres, coalesce(arg_min(coalesce(track_genre, 'unknown'), row_id), "
        "'unknown') AS kept_genre FROM tracks_raw GROUP BY track_id"),
}
PROFILE_SQL = {name: WITH_STAR + q for name, q in _PROFILES.items()}
PROFILE_SQL.update({
    "artist_key_overlap": _W_LOOSE + (
        "SELECT (SELECT CAST(count(*) AS BIGINT) FROM track_keys) AS track_keys, "
        "(SELECT CAST(count(*) AS BIGINT) FROM award_keys) AS award_keys, "
        "(SELECT CAST(count(*) AS BIGINT) FROM award_keys WHERE k IN (SELECT k FROM track_keys)) AS shared, "
        "(SELECT count(*) FROM award_keys WHERE k IN (SELECT k FROM track_keys)) / "
        "nullif((SELECT count(*) FROM award_keys), 0) AS match_rate"),
    "matched_artist_keys": _W_LOOSE + (
        "SELECT k AS artist_key FROM award_keys WHERE k IN (SELECT k FROM track_keys) ORDER BY k LIMIT 20"),
    "unmatched_award_artists": _W_LOOSE + (
        "SELECT k AS artist_key, (SELECT CAST(count(*) AS BIGINT) FROM award_keys WHERE k NOT IN "
        "(SELECT k FROM track_keys)) AS n_unmatched FROM award_keys WHERE k NOT IN (SELECT k FROM track_keys) "
        "ORDER BY k LIMIT 10"),
})

STAR_CONSTRAINT_CHECK_SQL = WITH_STAR + " UNION ALL ".join([
    "SELECT 'dim_artist' AS table_name, 'primary_key' AS rule, 'artist_id' AS column_name, "
    "CAST(count(*) - count(artist_id) + count(*) - count(DISTINCT artist_id) AS BIGINT) AS violations FROM dim_artist",
    "SELECT 'dim_artist', 'not_null', 'artist_name', CAST(count(*) - count(artist_name) AS BIGINT) FROM dim_artist",
    "SELECT 'dim_artist', 'unique', 'artist_name', CAST(count(artist_name) - count(DISTINCT artist_name) AS BIGINT) "
    "FROM dim_artist",
    "SELECT 'dim_track', 'primary_key', 'track_id', CAST(count(*) - count(track_id) + count(*) - "
    "count(DISTINCT track_id) AS BIGINT) FROM dim_track",
    "SELECT 'dim_track', 'max_length_100', 'track_id', CAST(count_if(length(track_id) > 100) AS BIGINT) FROM dim_track",
    "SELECT 'dim_time', 'primary_key', 'time_id', CAST(count(*) - count(time_id) + count(*) - count(DISTINCT time_id) "
    "AS BIGINT) FROM dim_time",
    "SELECT 'dim_time', 'not_null', 'year', CAST(count(*) - count(year) AS BIGINT) FROM dim_time",
    "SELECT 'dim_time', 'unique', 'year', CAST(count(year) - count(DISTINCT year) AS BIGINT) FROM dim_time",
    "SELECT 'dim_award', 'primary_key', 'award_id', CAST(count(*) - count(award_id) + count(*) - "
    "count(DISTINCT award_id) AS BIGINT) FROM dim_award",
    "SELECT 'dim_award', 'not_null', 'category', CAST(count(*) - count(category) AS BIGINT) FROM dim_award",
    "SELECT 'fact_music', 'primary_key', 'fact_id', CAST(count(*) - count(fact_id) + count(*) - "
    "count(DISTINCT fact_id) AS BIGINT) FROM fact_music",
    *[f"SELECT 'fact_music', 'foreign_key', '{c}', CAST(count(*) AS BIGINT) FROM fact_music WHERE {c} IS NOT NULL "
      f"AND {c} NOT IN (SELECT {c} FROM {d})"
      for c, d in [("artist_id", "dim_artist"), ("track_id", "dim_track"), ("time_id", "dim_time"),
                   ("award_id", "dim_award")]],
])

# The five star tables' columns as created: (table, column, position, type, nullable).
STAR_SQL_QUERY_SQL = WITH_STAR + (
    "SELECT year, category, count(DISTINCT artist_name) AS artists, count(DISTINCT genre) AS genres, count(*) AS fact_rows "
    "FROM fact_music JOIN dim_time USING (time_id) JOIN dim_award USING (award_id) JOIN dim_artist USING (artist_id) "
    "JOIN dim_track USING (track_id) WHERE is_winner GROUP BY year, category")
_STAR_COLUMNS = [
    ("dim_artist", [("artist_id", "bigint", False), ("artist_name", "string", False)]),
    ("dim_track", [("track_id", "string", False), ("track_name", "string", True), ("album_name", "string", True),
                   ("genre", "string", True), ("explicit", "boolean", True), ("duration_ms", "int", True)]
     + [(c, "double", True) for c in ["danceability", "energy", "loudness", "speechiness", "acousticness",
                                      "instrumentalness", "liveness", "valence", "tempo"]]),
    ("dim_time", [("time_id", "bigint", False), ("year", "int", False)]),
    ("dim_award", [("award_id", "bigint", False), ("category", "string", False), ("ceremony_title", "string", True),
                   ("nominee_name", "string", True)]),
    ("fact_music", [("fact_id", "bigint", False), ("artist_id", "bigint", True), ("track_id", "string", True),
                    ("time_id", "bigint", True), ("award_id", "bigint", True), ("popularity", "int", True),
                    ("is_winner", "boolean", True), ("is_nominated", "boolean", True)]),
]
CREATE_STAR_TABLES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{t}', '{c}', {i}, '{ty}', {str(n).lower()})"
    for t, cols in _STAR_COLUMNS for i, (c, ty, n) in enumerate(cols, start=1)
) + ") AS v(table_name, column_name, position, data_type, nullable)"

_FEED = ("SELECT change_id, award_id, op, changed_at, year, "
         + ", ".join(f"{_nt(x)} AS {x}" for x in ["title", "category", "nominee", "artist", "workers", "img"])
         + ", winner FROM (SELECT DISTINCT * FROM award_changes)")
_PAYLOAD = "year, title, category, nominee, artist, workers, img, winner"
AWARD_ENTRY_HISTORY_SQL = WITH_STAR + (
    "SELECT award_id, CAST(row_number() OVER (PARTITION BY award_id ORDER BY changed_at NULLS FIRST) AS INTEGER) AS version, "
    f"changed_at AS valid_from, valid_to, {_PAYLOAD} FROM (SELECT *, lead(changed_at) OVER (PARTITION BY award_id ORDER BY changed_at NULLS FIRST) AS valid_to "
    f"FROM (SELECT row_id AS award_id, NULL AS changed_at, 'ingest' AS op, {_year('year')} AS year, title, category, nominee, artist, workers, img, winner "
    f"FROM award_source UNION ALL SELECT award_id, changed_at, op, {_PAYLOAD} FROM ({_FEED}) "
    "QUALIFY row_number() OVER (PARTITION BY award_id, changed_at ORDER BY change_id DESC) = 1)) WHERE op <> 'delete'")
_NAMED_KEYS = "(SELECT artist_key, count(*) AS n FROM {} WHERE artist_key NOT IN ('', 'unknown artist') GROUP BY artist_key)"
ARTIST_MATCH_CANDIDATES_SQL = WITH_STAR + (
    "SELECT a.artist_key AS award_key, t.artist_key AS track_key, CAST(levenshtein(a.artist_key, t.artist_key) AS INTEGER) AS edit_distance, "
    f"a.n AS award_rows, t.n AS tracks FROM {_NAMED_KEYS.format('awards_clean')} a JOIN {_NAMED_KEYS.format('tracks_clean')} t "
    "ON abs(length(a.artist_key) - length(t.artist_key)) <= 2 AND levenshtein(a.artist_key, t.artist_key) <= 2 "
    "WHERE a.artist_key NOT IN (SELECT artist_key FROM tracks_clean)")


def _status_popularity(merged: str) -> str:
    return ("SELECT CASE WHEN winner THEN 'Winner' WHEN award_category IS NOT NULL THEN 'Nominated' ELSE 'No Award' END AS award_status, "
            f"count(*) AS n, {_rmean_int('popularity', 2)} AS mean FROM ({merged}) GROUP BY award_status")


PLACEHOLDER_MATCH_EFFECT_SQL = WITH_STAR + (
    "SELECT award_status, coalesce(a.n, 0) AS rows_count, a.mean AS avg_popularity, coalesce(b.n, 0) AS rows_count_strict, b.mean AS avg_popularity_strict "
    f"FROM ({_status_popularity('SELECT * FROM merged')}) a FULL JOIN ("
    + _status_popularity("SELECT winner, award_category, popularity FROM merged WHERE artist_key NOT IN ('', 'unknown artist') "
                         "UNION ALL SELECT false, NULL, popularity FROM tracks_clean WHERE artist_key IN ('', 'unknown artist')") + ") b USING (award_status)")
AWARD_COLLABORATION_DISTANCE_SQL = WITH_STAR.replace("WITH ", "WITH RECURSIVE ", 1)[:-1] + (
    f", credits AS (SELECT DISTINCT track_id, {_key('part')} AS artist_key FROM (SELECT track_id, unnest(string_split(artists, ';')) AS part "
    "FROM (SELECT * FROM tracks_raw QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_id) = 1) WHERE artists IS NOT NULL)), "
    "named AS (SELECT * FROM credits WHERE artist_key <> ''), links AS (SELECT DISTINCT a.artist_key AS a, b.artist_key AS b FROM named a JOIN named b USING (track_id)), "
    "reached AS (SELECT DISTINCT artist_key, 0 AS hops FROM named WHERE artist_key IN (SELECT artist_key FROM awards_clean WHERE winner) "
    "UNION SELECT l.b, r.hops + 1 FROM reached r JOIN links l ON l.a = r.artist_key WHERE r.hops < 40) "
    "SELECT n.artist_key, count(DISTINCT track_id) AS tracks, (SELECT min(hops) FROM reached r WHERE r.artist_key = n.artist_key) AS hops "
    "FROM named n GROUP BY n.artist_key")

_ROW_FAILURES = [
    ("track_rows", "artists", f"{_nt('artists')} IS NULL OR {_strip('split_part(artists, chr(59), 1)')} = ''", "false"),
    ("track_rows", "explicit", "false", f"{_nt('explicit')} NOT IN ('True', 'False')"),
    ("award_rows", "year", f"{_nt('year')} IS NULL", f"{_year('year')} IS NULL"),
    ("award_rows", "category", f"{_nt('category')} IS NULL", "false"),
    ("award_rows", "artist", f"{_nt('artist')} IS NULL AND {_nt('nominee')} IS NULL", "false"),
    ("award_rows", "winner", "false", f"{_nt('winner')} NOT IN ('True', 'False')"),
]
STAR_LOAD_WITH_REJECTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, row_id, '{column}' AS column_name, "
    f"CASE WHEN {missing} THEN 'missing' WHEN {unreadable} THEN 'unreadable' END AS reason, {column} AS value FROM {table}"
    for table, column, missing, unreadable in _ROW_FAILURES) + ") WHERE reason IS NOT NULL"

AWARD_REPORT_CUBE_SQL = WITH_STAR + (
    "SELECT grouping(year) = 0 AS by_year, grouping(category) = 0 AS by_category, grouping(genre) = 0 AS by_genre, year, category, genre, "
    "count(*) AS fact_rows, count_if(is_winner)::BIGINT AS winner_rows, count(DISTINCT track_id) AS tracks, count(DISTINCT artist_id) AS artists, "
    f"{_rmean_int('popularity', 2)} AS avg_popularity FROM fact_music LEFT JOIN dim_time USING (time_id) LEFT JOIN dim_award USING (award_id) "
    "LEFT JOIN dim_track USING (track_id) WHERE is_nominated GROUP BY CUBE (year, category, genre)")

_NO_ARTIST = "('', 'unknown artist')"
RECORDING_GROUPS_SQL = WITH_STAR.replace("WITH ", "WITH RECURSIVE ", 1)[:-1] + (
    f", titled AS (SELECT *, {_key('track_name')} AS title_key FROM tracks_clean), "
    "links AS (SELECT a.track_id AS a, b.track_id AS b FROM titled a JOIN titled b ON a.artist_key = b.artist_key AND a.title_key = b.title_key "
    f"AND abs(a.duration_ms - b.duration_ms) <= 2000 WHERE a.artist_key NOT IN {_NO_ARTIST} AND a.title_key NOT IN ('', 'unknown track')), "
    "reached AS (SELECT track_id AS a, track_id AS b FROM titled UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b) "
    "SELECT a AS track_id, min(b) AS recording_id, count(*) AS releases, max(popularity) AS best_popularity "
    "FROM reached JOIN tracks_clean t ON t.track_id = b GROUP BY a")

_NO_TITLE = "('', 'unknown artist', 'unknown track', 'unknown album', 'unknown nominee')"
AWARD_FACTS_BY_WORK_SQL = WITH_STAR + (
    "SELECT t.track_id, a.year, a.category, t.artist_primary AS artist_name, t.popularity, count(a.row_id) AS awards, "
    "coalesce(bool_or(a.winner), false) AS is_winner, coalesce(bool_or(a.work = t.song), false) AS names_title "
    f"FROM (SELECT *, {_key('track_name')} AS song, {_key('album_name')} AS album FROM tracks_clean) t LEFT JOIN "
    f"(SELECT row_id, artist_key, nullif(year, 0) AS year, category, winner, {_key('nominee')} AS work FROM awards_clean) a "
    f"ON a.artist_key = t.artist_key AND a.work IN (t.song, t.album) AND a.work <> a.artist_key AND a.work NOT IN {_NO_TITLE} "
    f"AND a.artist_key NOT IN {_NO_ARTIST} GROUP BY t.track_id, a.year, a.category, t.artist_primary, t.popularity")

_SAME_AWARD = "year, title, category, nominee, artist"
AWARD_PEOPLE_SQL = WITH_STAR + (
    f", awards AS (SELECT dense_rank() OVER (ORDER BY {_SAME_AWARD}) AS award, bool_or(winner) OVER (PARTITION BY {_SAME_AWARD}) AS won, "
    "year, workers FROM awards_clean), credits AS (SELECT award, won, year, unnest(string_split(workers, ';')) AS credit FROM awards), "
    f"people AS (SELECT award, won, year, {_key('regexp_replace(credit, chr(44) || $$[^,]*$$ || chr(36), $$$$)')} AS person_key, "
    f"CASE WHEN contains(credit, ',') THEN {_key('regexp_extract(credit, $$[^,]*$$ || chr(36))')} ELSE '' END AS role FROM credits) "
    "SELECT person_key, list_sort(coalesce(list(DISTINCT role) FILTER (role <> ''), [])) AS roles, count(DISTINCT award) AS awards, "
    "count(DISTINCT award) FILTER (won) AS wins, min(year) FILTER (year > 0) AS first_year, max(year) FILTER (year > 0) AS last_year, "
    f"(SELECT count(DISTINCT track_id) FROM (SELECT track_id, unnest(string_split(artists, ';')) AS part FROM tracks_clean) WHERE {_key('part')} = person_key) AS tracks "
    "FROM people WHERE person_key <> '' GROUP BY person_key")

WINNER_POPULARITY_GAP_SQL = WITH_STAR + (
    ", rated AS (SELECT artist_key, popularity, artist_key IN (SELECT artist_key FROM awards_clean WHERE winner) AS won, unnest([track_genre, NULL]) AS genre "
    f"FROM tracks_clean WHERE popularity IS NOT NULL AND artist_key NOT IN {_NO_ARTIST}), "
    "centred AS (SELECT *, popularity - avg(popularity) OVER (PARTITION BY genre, won) AS off, count(*) OVER (PARTITION BY genre, won) AS n FROM rated), "
    "artists AS (SELECT genre, won, artist_key, pow(sum(off) / any_value(n), 2) AS share FROM centred GROUP BY genre, won, artist_key), "
    "errors AS (SELECT genre, CASE WHEN count_if(won) > 1 AND count_if(NOT won) > 1 THEN round(sqrt(sum(share)), 6) END AS std_error FROM artists GROUP BY genre) "
    "SELECT r.genre, count(*) FILTER (won) AS winner_tracks, count(*) FILTER (NOT won) AS other_tracks, count(DISTINCT artist_key) FILTER (won) AS winner_artists, "
    "count(DISTINCT artist_key) FILTER (NOT won) AS other_artists, round(avg(popularity) FILTER (won) - avg(popularity) FILTER (NOT won), 6) AS gap, "
    "any_value(std_error) AS std_error FROM rated r JOIN errors e ON r.genre IS NOT DISTINCT FROM e.genre GROUP BY r.genre")

ARTIST_MASTER_SQL = WITH_STAR + (
    ", track_names AS (SELECT track_id AS item, unnest(string_split(artists, ';')) AS name FROM tracks_clean), "
    f"track_keys AS (SELECT DISTINCT {_strip(_loose('name'))} AS k FROM track_names WHERE {_strip(_loose('name'))} NOT IN {_NO_ARTIST}), "
    "award_parts AS (SELECT row_id, unnest(string_split(artist, ' & ')) AS name FROM awards_clean), "
    f"joint AS (SELECT row_id FROM award_parts GROUP BY row_id HAVING bool_and({_strip(_loose('name'))} IN (SELECT k FROM track_keys))), "
    f"whole AS (SELECT row_id, artist AS name FROM awards_clean WHERE {_strip(_loose('artist'))} IN (SELECT k FROM track_keys) OR row_id NOT IN (SELECT row_id FROM joint)), "
    "mentions AS (SELECT 't' || item AS item, name, false AS award, false AS winner FROM track_names UNION ALL "
    "SELECT 'a' || row_id, name, true, winner FROM (SELECT * FROM whole UNION ALL SELECT * FROM award_parts WHERE row_id NOT IN (SELECT row_id FROM whole)) "
    "JOIN awards_clean USING (row_id)), "
    f"named AS (SELECT DISTINCT item, award, winner, {_strip('name')} AS spelling, {_strip(_loose('name'))} AS artist_key FROM mentions), "
    "spelt AS (SELECT artist_key, spelling, row_number() OVER (PARTITION BY artist_key ORDER BY count(*) DESC, spelling) AS place FROM named GROUP BY artist_key, spelling) "
    "SELECT artist_key, (SELECT spelling FROM spelt s WHERE s.artist_key = n.artist_key AND place = 1) AS artist_name, count(DISTINCT spelling) AS spellings, "
    "count(DISTINCT item) FILTER (NOT award) AS tracks, count(DISTINCT item) FILTER (award) AS awards, count(DISTINCT item) FILTER (award AND winner) AS wins "
    f"FROM named n WHERE artist_key NOT IN {_NO_ARTIST} GROUP BY artist_key")

_DESCRIBED = ("SELECT track_id, artist_name, year, category, ceremony_title, nominee_name, popularity, is_winner FROM fact_music "
              "LEFT JOIN dim_artist USING (artist_id) LEFT JOIN dim_time USING (time_id) LEFT JOIN dim_award USING (award_id)")
STAR_LOAD_CHANGES_SQL = (
    "SELECT track_id, artist_name, year, category, ceremony_title, nominee_name, popularity, is_winner, "
    "count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_after "
    f"FROM (SELECT *, false AS is_new FROM ({WITH_STAR}{_DESCRIBED}) UNION ALL SELECT *, true FROM ({_WITH_REFRESHED_STAR}{_DESCRIBED})) "
    "GROUP BY ALL HAVING rows_before <> rows_after")
