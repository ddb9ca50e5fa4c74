"""Report queries over the star schema.

Counts are of fact rows, so an award fans out over all tracks of its artist;
that is the grain the reports were designed on.  Means of integer or
double columns are computed in decimal and rounded half away from zero.
Top-k reports break ties on the group key so their output is deterministic
and run as ``TakeOrderedAndProject`` (a per-partition top-k, then a merge
of k rows per partition).  Facts are grouped by a dimension's id before its
names are joined, so a hot artist's facts are combined where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.coerce import rounded_mean
from encore.operators.quantiles import grouped_quantiles
from encore.plans.star import StarTables

WINNER_LABEL = "Award Winner"
OTHER_LABEL = "No Award"


def _status_two_way():
    return F.when(F.col("is_winner"), F.lit(WINNER_LABEL)).otherwise(F.lit(OTHER_LABEL))


def fact_row_count(star: StarTables) -> DataFrame:
    """Number of fact rows; 0 means the warehouse is empty."""
    return star.fact_music.agg(F.count(F.lit(1)).alias("n"))


def _per_artist(star: StarTables, facts: DataFrame, *aggregates: Column) -> DataFrame:
    per_id = facts.groupBy("artist_id").agg(*aggregates)
    return per_id.join(star.dim_artist, "artist_id").select("artist_name", *[c for c in per_id.columns if c != "artist_id"])


def top_artists_by_popularity(star: StarTables, k: int = 10) -> DataFrame:
    agg = _per_artist(star, star.fact_music, rounded_mean("popularity", 2).alias("avg_popularity"),
                      F.count(F.lit(1)).alias("tracks_considered"))
    return agg.orderBy(F.col("avg_popularity").desc_nulls_first(),
                       F.col("tracks_considered").desc(), F.col("artist_name").asc()).limit(k)


def winner_nominee_totals(star: StarTables) -> DataFrame:
    """Winning and nominated fact rows; both null on an empty fact table."""
    f = star.fact_music
    return f.agg(
        F.sum(F.when(F.col("is_winner"), 1).otherwise(0)).cast("bigint").alias("winner_rows"),
        F.sum(F.when(F.col("is_nominated"), 1).otherwise(0)).cast("bigint").alias("nominated_rows"))


def popularity_by_status(star: StarTables) -> DataFrame:
    status = (F.when(F.col("is_winner"), F.lit("Winner"))
              .when(F.col("is_nominated"), F.lit("Nominated"))
              .otherwise(F.lit("No Award")))
    return (star.fact_music.groupBy(status.alias("award_status"))
            .agg(rounded_mean("popularity", 2).alias("avg_popularity"),
                 F.count(F.lit(1)).alias("rows_count"))
            .orderBy(F.col("avg_popularity").desc_nulls_first(), "award_status"))


def yearly_nominations_vs_wins(star: StarTables) -> DataFrame:
    f = star.fact_music.join(star.dim_time, "time_id").where(F.col("year") > 0)
    return (f.groupBy("year").agg(
        F.count_if(F.col("is_nominated")).alias("nominations"),
        F.count_if(F.col("is_winner")).alias("winners"))
        .orderBy("year"))


def _category_wins(star: StarTables, count_name: str, k: int) -> DataFrame:
    wins = star.fact_music.where(F.col("is_winner")).groupBy("award_id").agg(F.count(F.lit(1)).alias("_n"))
    return (wins.join(star.dim_award, "award_id").groupBy("category").agg(F.sum("_n").alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col("category").asc()).limit(k))


def top_categories_by_wins(star: StarTables, k: int = 15) -> DataFrame:
    return _category_wins(star, "winner_count", k)


def top_categories_by_awards(star: StarTables, k: int = 15) -> DataFrame:
    return _category_wins(star, "total_awards", k)


def nominated_genre_popularity(star: StarTables, min_rows: int = 30, k: int = 20) -> DataFrame:
    f = star.fact_music.where(F.col("is_nominated")).join(star.dim_track, "track_id")
    agg = (f.groupBy("genre").agg(rounded_mean("popularity", 2).alias("avg_popularity"),
                                  F.count(F.lit(1)).alias("track_rows"))
           .where(F.col("track_rows") >= min_rows))
    return agg.orderBy(F.col("avg_popularity").desc_nulls_first(), F.col("genre").asc()).limit(k)


def headline_kpis(star: StarTables, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct tracks, artists, winning artists and winning years, and the
    mean popularity of winning and other rows.  ``approximate`` swaps the
    exact distinct counts for HyperLogLog++ sketches (relative standard
    deviation ``rsd``), which avoids shuffling every distinct value."""
    f = star.fact_music.join(star.dim_time, "time_id", "left")
    win = F.col("is_winner")

    def distinct(c):
        return F.approx_count_distinct(c, rsd) if approximate else F.count_distinct(c)

    return f.agg(
        distinct(F.col("track_id")).cast("bigint").alias("total_tracks"),
        distinct(F.col("artist_id")).cast("bigint").alias("total_artists"),
        distinct(F.when(win, F.col("artist_id"))).cast("bigint").alias("award_winners"),
        rounded_mean(F.when(win, F.col("popularity")), 1).alias("avg_pop_winner"),
        rounded_mean(F.when(~win, F.col("popularity")), 1).alias("avg_pop_non_winner"),
        distinct(F.when(win, F.col("year"))).cast("bigint").alias("award_years"),
    )


def top_artists_nonzero(star: StarTables, k: int = 10) -> DataFrame:
    agg = _per_artist(star, star.fact_music.where(F.col("popularity") > 0), rounded_mean("popularity", 1).alias("avg_popularity"),
                      F.count_distinct("track_id").alias("total_tracks"))
    return agg.orderBy(F.col("avg_popularity").desc_nulls_first(), F.col("artist_name").asc()).limit(k)


def wins_per_year(star: StarTables) -> DataFrame:
    f = star.fact_music.where(F.col("is_winner")).join(star.dim_time, "time_id").where(F.col("year") > 0)
    return f.groupBy("year").agg(F.count(F.lit(1)).alias("total_wins")).orderBy("year")


def popularity_rows_by_status(star: StarTables) -> DataFrame:
    """Every fact row with positive popularity, labelled by award status."""
    return (star.fact_music.where(F.col("popularity") > 0)
            .select(_status_two_way().alias("status"), "popularity"))


def feature_profile_by_status(star: StarTables) -> DataFrame:
    feats = ["danceability", "energy", "acousticness", "valence", "speechiness", "liveness"]
    f = star.fact_music.join(star.dim_track, "track_id")
    return f.groupBy(_status_two_way().alias("grupo")).agg(
        *[rounded_mean(c, 3).alias(c) for c in feats])


def artist_wins_vs_popularity(star: StarTables, min_wins: int = 2, k: int = 50) -> DataFrame:
    agg = _per_artist(star, star.fact_music.where(F.col("is_winner")), F.count(F.lit(1)).alias("award_wins"),
                      rounded_mean("popularity", 1).alias("avg_popularity"),
                      F.count_distinct("track_id").alias("total_tracks")).where(F.col("award_wins") >= min_wins)
    return agg.orderBy(F.col("award_wins").desc(), F.col("artist_name").asc()).limit(k)


def popularity_distribution_by_status(star: StarTables) -> DataFrame:
    """Frequency of each popularity value per status, with the status's
    interpolated quartiles repeated on each row (the data behind a violin
    and box view, computed on the cluster)."""
    rows = popularity_rows_by_status(star)
    freq = rows.groupBy("status", "popularity").agg(F.count(F.lit(1)).alias("n"))
    quart = grouped_quantiles(freq, ["status"], "popularity", {"q1": 0.25, "median": 0.5, "q3": 0.75},
                              weight_col="n")
    return freq.join(quart, "status").select("status", "popularity", "n", "q1", "median", "q3")


def popularity_quantiles_approx(star: StarTables, accuracy: int = 10000) -> DataFrame:
    """Approximate popularity quartiles per status from Spark's mergeable
    quantile sketch (rank error about ``1 / accuracy`` of the rows)."""
    rows = popularity_rows_by_status(star)
    q = F.percentile_approx("popularity", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("status").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("status", "n", F.col("_q")[0].cast("int").alias("q1"),
                    F.col("_q")[1].cast("int").alias("median"), F.col("_q")[2].cast("int").alias("q3")))


def genre_award_share(star: StarTables) -> DataFrame:
    """Per genre: distinct tracks, tracks with at least one winning fact
    (their primary artist holds a win), and the share.  Unlike the fact-row
    counts above, every track counts once whatever its fan-out.

    Facts are first reduced to one row per track (partial aggregation), so
    the genre aggregate sees track grain and needs no distinct count.
    """
    per_track = star.fact_music.groupBy("track_id").agg(F.max(F.col("is_winner").cast("int")).alias("_won"))
    f = per_track.join(star.dim_track.select("track_id", "genre"), "track_id")
    return (f.groupBy("genre").agg(F.count(F.lit(1)).alias("tracks"),
                                   F.count_if(F.col("_won") == 1).alias("winning_tracks"))
            .select("genre", F.col("tracks").cast("bigint"), F.col("winning_tracks").cast("bigint"),
                    F.try_divide(F.col("winning_tracks").cast("double"), F.col("tracks").cast("double"))
                    .alias("win_share"))
            .orderBy(F.col("win_share").desc(), F.col("genre").asc()))


def award_report_cube(star: StarTables) -> DataFrame:
    """Award figures for every choice of year, category and genre, totals
    included; ``by_year``, ``by_category`` and ``by_genre`` tell which of them a
    row is about.

    A track has one artist, so tracks and artists are counted by grouping per
    track, then per artist, then per combination.  No distinct count is left,
    and each step combines rows before its shuffle.
    """
    dims = ["year", "category", "genre"]
    figures = ["fact_rows", "winner_rows", "rated_rows", "popularity"]
    facts = (star.fact_music.where("is_nominated").join(star.dim_time, "time_id", "left")
             .join(star.dim_award.select("award_id", "category"), "award_id", "left")
             .groupBy("track_id", "artist_id", "year", "category")
             .agg(F.count(F.lit(1)).alias("fact_rows"), F.count_if("is_winner").alias("winner_rows"),
                  F.count("popularity").alias("rated_rows"), F.sum("popularity").alias("popularity"))
             .join(star.dim_track.select("track_id", "genre"), "track_id", "left"))
    subsets = [[d for i, d in enumerate(dims) if chosen >> i & 1] for chosen in range(8)]
    sums = [F.sum(c).alias(c) for c in figures]
    flags = [f"by_{d}" for d in dims]
    per_track = (facts.groupingSets([[*subset, "artist_id", "track_id"] for subset in subsets], *dims, "artist_id", "track_id")
                 .agg(*[(F.grouping(d) == 0).alias(f"by_{d}") for d in dims], *sums))
    per_artist = per_track.groupBy(*flags, *dims, "artist_id").agg(F.count(F.lit(1)).alias("tracks"), *sums)
    total = per_artist.groupBy(*flags, *dims).agg(F.sum("tracks").alias("tracks"), F.count("artist_id").alias("artists"), *sums)
    mean = F.try_divide(F.col("popularity").cast("decimal(38,18)"), F.col("rated_rows").cast("decimal(20,0)"))
    return total.select(*flags, *dims, "fact_rows", "winner_rows", "tracks", "artists", F.round(mean, 2).cast("double").alias("avg_popularity"))
