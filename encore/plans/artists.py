"""People behind tracks and awards: one identity per artist, the credits of
award workers, and how winners' tracks compare with all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import match_key, match_key_loose, strip_ws
from encore.plans.works import NO_ARTIST

#: What makes two clean award rows entries of the same award.
AWARD = ["year", "title", "category", "nominee", "artist"]


def _identity(name: Column) -> Column:
    """A spelling without outer white space, and the key that it shares with
    other spellings of the artist."""
    return F.struct(strip_ws(match_key_loose(name)).alias("artist_key"), strip_ws(name).alias("spelling"))


def _identities(names: Column) -> Column:
    """The distinct identities in an array of names."""
    return F.array_distinct(F.filter(F.transform(names, _identity), lambda name: ~name["artist_key"].isin(*NO_ARTIST)))


def _first_of_key(identities: str) -> Column:
    """Whether an exploded identity (``pos``, ``name``) is the first with its
    key, so that a row with two spellings of an artist counts once for them."""
    keys = F.transform(F.col(identities), lambda name: name["artist_key"])
    return (F.array_position(keys, F.col("name.artist_key")) == F.col("pos") + 1).cast("int")


def artist_spellings(tracks_clean: DataFrame, awards_clean: DataFrame) -> DataFrame:
    """``artist_key, spelling`` with the rows that hold each spelling
    (``found``), and the tracks, awards and wins it adds to its artist.

    An award artist without tracks whose parts between ' & ' all have some
    counts as these parts.  Awards are counted per artist text first, and the
    parts are looked up for the distinct texts only.
    """
    counts = ["found", "tracks", "awards", "wins"]
    credited = tracks_clean.select(_identities(F.split("artists", ";")).alias("names"))
    on_tracks = (credited.select("names", F.posexplode("names").alias("pos", "name"))
                 .select("name.*", _first_of_key("names").alias("tracks"))
                 .groupBy("artist_key", "spelling").agg(F.count(F.lit(1)).alias("found"), F.sum("tracks").alias("tracks"))
                 .withColumns({"awards": F.lit(0).cast("long"), "wins": F.lit(0).cast("long")}))
    known = on_tracks.select("artist_key").distinct().withColumn("known", F.lit(True))

    texts = awards_clean.groupBy("artist").agg(F.count(F.lit(1)).alias("n"), F.count_if("winner").alias("won"))
    parts = F.transform(F.split("artist", " & "), _identity)
    joint = (texts.where(F.col("artist").contains(" & "))
             .select("artist", strip_ws(match_key_loose("artist")).alias("artist_key"))
             .join(known, "artist_key", "left_anti")
             .select("artist", F.explode(parts).alias("name")).select("artist", "name.artist_key")
             .join(known, "artist_key", "left")
             .groupBy("artist").agg(F.bool_and(F.coalesce("known", F.lit(False))).alias("joint")))
    names = F.when(F.col("joint"), F.split("artist", " & ")).otherwise(F.array("artist"))
    on_awards = (texts.join(joint, "artist", "left").select("n", "won", _identities(names).alias("names"))
                 .select("n", "won", "names", F.posexplode("names").alias("pos", "name"))
                 .select("name.*", F.col("n").alias("found"), F.lit(0).cast("long").alias("tracks"),
                         (F.col("n") * _first_of_key("names")).alias("awards"), (F.col("won") * _first_of_key("names")).alias("wins")))
    return on_tracks.unionByName(on_awards).groupBy("artist_key", "spelling").agg(*[F.sum(c).alias(c) for c in counts])


def artist_master(spellings: DataFrame) -> DataFrame:
    """One row per artist: the commonest spelling, the lowest of those equally
    common, and all of the artist's tracks, awards and wins."""
    return spellings.groupBy("artist_key").agg(
        F.min_by("spelling", F.struct(-F.col("found"), F.col("spelling"))).alias("artist_name"), F.count(F.lit(1)).alias("spellings"),
        *[F.sum(c).alias(c) for c in ("tracks", "awards", "wins")])


def award_people(tracks_clean: DataFrame, awards_clean: DataFrame) -> DataFrame:
    """One row per person named in ``workers`` ('name, role; name, role'): roles,
    awards and wins, the years of these awards, and catalogue tracks that
    credit the same name."""
    credit = F.col("credit")
    role = F.substring_index(credit, ",", -1)
    name = F.when(credit.contains(","), F.substr(credit, F.lit(1), F.char_length(credit) - F.char_length(role) - 1)).otherwise(credit)
    credits = (awards_clean.select(*AWARD, F.explode(F.split("workers", ";")).alias("credit"))
               .select(*AWARD, match_key(name).alias("person_key"), F.when(credit.contains(","), match_key(role)).alias("role"))
               .where(F.col("person_key") != ""))
    roles = credits.groupBy("person_key").agg(F.array_sort(F.collect_set(F.when(F.col("role") != "", F.col("role")))).alias("roles"))
    # An award is won if any of its entries is, also one that doesn't name the person.
    won = awards_clean.where("winner").select(*AWARD, F.lit(1).alias("won")).distinct()
    year = F.when(F.col("year") > 0, F.col("year"))
    awards = (credits.select(*AWARD, "person_key").distinct().join(won, AWARD, "left")
              .groupBy("person_key").agg(F.count(F.lit(1)).alias("awards"), F.count("won").alias("wins"),
                                         F.min(year).alias("first_year"), F.max(year).alias("last_year")))
    tracks = (tracks_clean.select(F.explode(F.array_distinct(F.transform(F.split("artists", ";"), match_key))).alias("person_key"))
              .groupBy("person_key").agg(F.count(F.lit(1)).alias("tracks")))
    return awards.join(roles, "person_key").join(tracks, "person_key", "left").select(
        "person_key", "roles", "awards", "wins", "first_year", "last_year", F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"))


def winner_popularity_gap(tracks_clean: DataFrame, awards_clean: DataFrame) -> DataFrame:
    """Mean popularity of award winners' tracks minus that of all others, per
    genre and over all (genre null), with a standard error that takes artists,
    not tracks, as independent.

    Everything follows from track counts and sums per artist and genre.
    """
    won = awards_clean.where("winner").select("artist_key", F.lit(True).alias("won")).distinct()
    tracks = tracks_clean.where(F.col("popularity").isNotNull() & ~F.col("artist_key").isin(*NO_ARTIST))
    artists = (tracks.groupBy("track_genre", "artist_key").agg(F.count(F.lit(1)).alias("n"), F.sum("popularity").alias("total"))
               .select("artist_key", "n", "total", F.explode(F.array("track_genre", F.lit(None))).alias("genre"))
               .groupBy("genre", "artist_key").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
               .join(won, "artist_key", "left").withColumn("won", F.coalesce("won", F.lit(False))))
    sides = artists.groupBy("genre", "won").agg(F.sum("n").alias("tracks"), F.count(F.lit(1)).alias("artists"),
                                                (F.sum("total") / F.sum("n")).alias("mean"))
    a, s = artists.alias("a"), sides.alias("s")
    share = (F.col("a.total") - F.col("s.mean") * F.col("a.n")) / F.col("s.tracks")
    spread = (a.join(s, F.col("a.genre").eqNullSafe(F.col("s.genre")) & (F.col("a.won") == F.col("s.won")))
              .groupBy("s.genre", "s.won", "s.tracks", "s.artists", "s.mean").agg(F.sum(share * share).alias("variance")))

    def side(column: str, won: bool) -> Column:
        return F.max(F.when(F.col("won") == won, F.col(column)))

    def count(column: str, won: bool) -> Column:
        return F.coalesce(side(column, won), F.lit(0)).cast("bigint")

    variances = [F.when(side("artists", w) >= 2, side("variance", w)) for w in (True, False)]
    return spread.groupBy("genre").agg(
        count("tracks", True).alias("winner_tracks"), count("tracks", False).alias("other_tracks"),
        count("artists", True).alias("winner_artists"), count("artists", False).alias("other_artists"),
        F.round(side("mean", True) - side("mean", False), 6).alias("gap"),
        F.round(F.sqrt(variances[0] + variances[1]), 6).alias("std_error"))
