"""Allow and block rules for URLs, found through their rarest word.

A list of thousands of pattern rules is too slow to try on every URL.  Each
rule names words that a URL must have to fit; the one that fewest URLs have
becomes its key.  A URL's words fetch the rules they are keys of, and only
those run their regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in the host followed by the path, and
    ``words`` are those that any fitting URL has.  Of several rules that fit,
    the one with the highest ``rank`` decides; ``name`` is reported."""
    name: str | None
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int = 0


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host with all its subdomains and the paths that start
    like the one given, such as ``example.net/en/``.  Longer rules win."""
    return UrlRule(site, verdict, r"^(?:[^/]*\.)?" + re.escape(site).replace("/", r"\/"), tuple(re.findall(_WORD, site)), len(site))


def host_word_rule(words: str) -> UrlRule:
    """Block hosts that have these hyphenated words in one of their labels."""
    return UrlRule(None, "block", rf"^(?:[^/]*[.-])?{re.escape(words)}(?:[.-]|/|$)", tuple(words.split("-")))


SITE_RULES = (site_rule("block", "net/"), site_rule("allow", "example.net/en/"), site_rule("block", "example.com/de/"), site_rule("allow", "org/fr/"))
#: Host words of advertising, gambling, adult sites and link farms.
UNWANTED_HOSTS = tuple(map(host_word_rule, (
    "casino", "poker", "betting", "free-bets", "jackpot", "cheap-pills", "viagra", "pharmacy-online", "payday-loans", "ads-track",
    "adserver", "popunder", "spam-farm", "link-farm", "seo-links", "xxx", "porn", "adult-x", "adult-video", "adult-chat", "escort", "warez", "torrent")))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    parts = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(parts[0], upper, upper.lower()), F.lit("")), F.coalesce(parts[1], F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = SITE_RULES + UNWANTED_HOSTS, *, id_col: str = "page_id",
               url_col: str = "url", default: str = "allow") -> DataFrame:
    """``id_col, host, path, rule, verdict`` of every page.

    A URL that no rule fits, null ones included, gets ``default``.  Rules of
    equal rank decide by name, then verdict, in descending order.  Repeated
    rows are all returned.

    The rules come from a list in memory, so each task gets all of them: words
    are looked up where URLs are read, and a word that all URLs share costs no more.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn("row", F.monotonically_increasing_id())
    words = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(_WORD), F.lit(0)))
    numbered = spark.createDataFrame([(k, r.name, r.verdict, r.pattern, r.rank, list(r.words)) for k, r in enumerate(rules)],
                                     "number int, name string, verdict string, pattern string, rank int, words array<string>")
    keys = numbered.select("number", F.explode("words").alias("word"))
    rule_words = F.broadcast(keys.select("word").distinct())
    seen = urls.select(F.explode(words).alias("word")).join(rule_words, "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = (keys.join(seen, "word", "left").groupBy("number")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("key")).select("number", F.col("key.word").alias("word")))
    index = numbered.drop("words").join(rarest, "number")
    # The empty word, which is no rule's key, keeps URLs that fetch no rule.
    fetched = urls.withColumn("word", F.explode(F.concat(F.array(F.lit("")), words))).join(F.broadcast(index), "word", "left")
    fits = F.expr("concat(host, path) rlike pattern")
    best = F.max(F.when(fits, F.struct("rank", "name", "verdict")))
    judged = fetched.groupBy("row", "id", "host", "path").agg(best.alias("best"))
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("best.name").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
