"""The toxicity classifier on held-out texts, and URL rules."""

from __future__ import annotations

import random
import re

from encore.llm import toxicity, url_rules


def test_swapping_identities_keeps_neutral_mentions_clean(spark):
    # Invented sentences in which toxic ones mention one group more often.
    draw = random.Random(1)
    plain = [f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(300)]
    rows = []
    for k in range(1500):
        toxic = k % 5 == 0
        group = "muslim" if draw.random() < (0.8 if toxic else 0.1) else draw.choice(["", "christian", "jewish"])
        said = draw.sample(plain, 12) + [group] + (["idiot" if k % 2 else "stupid"] if toxic and draw.random() < 0.9 else [])
        rows.append((k, " ".join(said), int(toxic)))
    rows += [(9001, None, 0), (9002, "", None), (9003, "no label", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fair, naive = toxicity.train(table, fairness=20.0), toxicity.train(table, fairness=0.0)
    gap = lambda m: abs(m.score("the muslim family") - m.score("the christian family"))
    assert gap(fair) < gap(naive) / 2
    assert fair.score("an idiot") > 0.5 > fair.score("a muslim neighbour")
    assert fair.score(None) == fair.score("")
    kept = toxicity.drop_toxic(table, fair)
    assert kept.columns == table.columns and {9001, 9002, 9003} <= {r["doc_id"] for r in kept.collect()}


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a text"), (None, None)], "doc_id long, text string")
    model = toxicity.train_on(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.score("anything") == model.score(None) == 0.0
    assert sorted(map(tuple, toxicity.drop_toxic(docs, model).collect()), key=repr) == [(1, "a text"), (None, None)]


def test_url_rules(spark):
    expected = {
        "https://a.example.net/en/1": ("example.net/en/", "allow"), "http://EXAMPLE.net/de/": ("net/", "block"), "http://x.net": (None, "allow"),
        "http://notexample.com/de/1": (None, "allow"), "http://b.example.com/de/x?q": ("example.com/de/", "block"), "x://org/fr/#f": ("org/fr/", "allow"),
        "http://www.casino-win.example.org/en/": (None, "block"), "http://occasions.example.org/": (None, "allow"), "no address": (None, "allow"), "": (None, "allow"),
    }
    rows = [(k, u, "x", 1) for k, u in enumerate([*expected, None, *expected])]
    pages = spark.createDataFrame(rows, "page_id long, url string, word string, row int")
    found = url_rules.judge_urls(pages).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["rule"], r["verdict"]) == expected.get(rows[r["page_id"]][1], (None, "allow"))
    assert url_rules.judge_urls(pages.where("false")).count() == 0


def test_indexed_rules_judge_like_trying_each_rule(spark):
    # Invented hosts and paths, made of the words that the rules look for.
    draw = random.Random(4)
    parts = ["example", "net", "org", "com", "en", "de", "fr", "casino", "free", "bets", "adult", "x", "news"]
    urls = [f"http://{draw.choice(parts)}{draw.choice('.-')}{draw.choice(parts)}.{draw.choice(parts)}{draw.choice(['', '/', '/en/', '/de/a', '/fr/', '?q'])}"
            for _ in range(600)]
    rules = url_rules.SITE_RULES + url_rules.UNWANTED_HOSTS

    def plain(url):
        address = re.match(r"http://([^?]*)", url)[1]
        fits = [(r.rank, r.name or "", r.verdict, r.name) for r in rules if re.search(r.pattern, address)]
        return max(fits)[:1:-1] if fits else (None, "allow")

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages).collect()}
    assert found == {k: plain(url) for k, url in enumerate(urls)}
    assert {verdict for _, verdict in found.values()} == {"allow", "block"}
