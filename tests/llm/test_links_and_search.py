"""Token alignment, ranked search and shingle overlap against plain versions."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from encore.llm import lexical_search, minhash, queries, token_alignment
from tests.llm.test_documents import IDS, PASSAGE, TEXTS, by_id, docs, lower, words  # noqa: F401


@pytest.fixture(scope="module")
def vocabularies():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def plain_groups(text, vocabularies):
    """Groups of tokens of a whole text, from the lengths of their decoded
    bytes alone."""
    if not text:
        return []
    a, b = vocabularies
    whole, own, other = (" " + text).encode(), a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    decoded = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in other]
    if b"".join(decoded) != whole:
        return []
    # The first vocabulary writes one letter for each byte.
    ends = [np.cumsum([len(a.id_to_token(i)) for i in own]), np.cumsum([len(x) for x in decoded])]
    cuts = np.intersect1d(*ends)
    sides = [np.split(ids, np.searchsorted(e, cuts, "right"))[:-1] for ids, e in zip((own, other), ends)]
    return [(tuple(x.tolist()), tuple(y.tolist())) for x, y in zip(*sides)]


def test_token_groups_and_counts_match_whole_texts(docs, vocabularies):  # noqa: F811
    groups = {i: plain_groups(t, vocabularies) for i, t in zip(IDS, TEXTS)}
    links = {i: [(a, b) for own, other in g for a in own for b in other] for i, g in groups.items()}
    count = Counter(pair for l in links.values() for pair in set(l))
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    aligned = token_alignment.align_tokens(docs)
    found = by_id(token_alignment.with_link_counts(aligned))
    for i in IDS:
        r, g = found[i], groups[i]
        assert r["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links[i]))
        assert (r["n_best"], r["count_sum"]) == (sum(count[p] == highest[p[0]] for p in links[i]), sum(count[p] for p in links[i]))


def test_words_are_aligned_as_in_their_texts(vocabularies):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        aligner = token_alignment.TokenAligner(a.read(), b.read())
    parts = ["a", "word", " ", "  ", "\n", "\r", "\t", "é", "漢", "𝄞", "▁", ".", "\r\n", "\xa0", "　", "don't", "12", "<|endoftext|>", "</s>", "<0x0A>", "\x1c", "́", "{", "}", " x"]
    draw = random.Random(1)
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(3000)]
    found = aligner.align(texts).column(4).to_pylist()
    assert found == [";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in plain_groups(t, vocabularies)) for t in texts]


def test_an_aligner_that_forgets_words_finds_the_same():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        definition, model = a.read(), b.read()
    rng = random.Random(3)
    texts = [[f"the word {rng.random()} and {rng.randrange(20)}" for _ in range(10)] for _ in range(30)]
    plenty, little = token_alignment.TokenAligner(definition, model), token_alignment.TokenAligner(definition, model, cached_characters=2_000)
    for part in texts:
        assert little.align(part).equals(plenty.align(part))
        assert little.held <= 2_000 + 10 * 200
        assert " the" in little.number


def test_ranks_match_scoring_every_document(spark, docs):  # noqa: F811
    twice = docs.unionByName(docs.where("doc_id is not null").limit(4)).unionByName(docs.where(f"text = '{PASSAGE}'").selectExpr("cast(null as long) doc_id", *docs.columns[1:]))
    items = [("1", PASSAGE), ("1", "two words and two WORDS"), (None, "café one"), ("3", ""), ("4", None), ("5", "nowhere"), ("6", "word1 word2 word3 spam")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    held = [(r["doc_id"], c) for r in twice.select("doc_id", "text").collect() if (c := Counter(split(r["text"])))]
    n, total, df = len(held), sum(sum(c.values()) for _, c in held), Counter(w for _, c in held for w in c)
    expected = []
    for name, text in items:
        scores = []
        for doc_id, c in held:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in split(text) if c[w])
            scores.append((-score, doc_id is None, doc_id))
        expected += [(name, k + 1, doc_id, -s) for k, (s, _, doc_id) in enumerate(sorted(x for x in scores if x[0] < 0)[:10])]
    table = spark.createDataFrame(items, "item_id string, text string")
    assert sorted(map(tuple, lexical_search.rank_documents(twice, table).collect()), key=str) == sorted(expected, key=str)


def test_search_in_blocks_finds_the_same(spark, docs, monkeypatch):  # noqa: F811
    table = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS) if t and len(t) < 500], "item_id int, text string")
    whole = sorted(lexical_search.rank_documents(docs, table).collect())
    monkeypatch.setattr(lexical_search, "ITEMS_TOGETHER", 5)
    assert sorted(lexical_search.rank_documents(docs, table).collect()) == whole


def test_bounds_spare_most_scores():
    # Items and documents of 30 topics, each with ten terms of its own.
    draw = np.random.default_rng(2)
    topic = lambda n: np.arange(300) // 10 == draw.integers(0, 30, n)[:, None]
    weights = draw.integers(1, 9, (40, 300)) * (topic(40) & (draw.random((40, 300)) < 0.6)).astype(float)
    values = draw.integers(1, 9, (20_000, 300)) * (topic(20_000) & (draw.random((20_000, 300)) < 0.6)).astype(float)
    search = lexical_search.Search(weights, 10)
    for i in range(0, 20_000, 4000):
        search.add(list(range(i, i + 4000)), values[i:i + 4000])
    scores = weights @ values.T
    assert search.best == [sorted((-int(s), False, d) for d, s in enumerate(row) if s > 0)[:10] for row in scores]
    assert search.compared < scores.size / 2


def plain_classes(ids, texts, percent=85):
    """Smallest id within reach of each text, and its number of shingles."""
    sets = []
    for t in texts:
        w = words(lower(t))
        k = min(3, len(w))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set())
    root = list(range(len(ids)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for x in range(len(ids)):
        for y in range(x):
            if sets[x] and sets[y] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]):
                root[find(x)] = find(y)
    lowest = {}
    for x, i in enumerate(ids):
        lowest[find(x)] = min(lowest.get(find(x), i), i)
    return {i: (len(sets[x]), lowest[find(x)]) for x, i in enumerate(ids)}


def test_similar_texts_match_comparing_all_pairs(docs):  # noqa: F811
    found = by_id(minhash.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == plain_classes(IDS, TEXTS)
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())


@pytest.mark.parametrize("changes", [7, 12])
def test_a_dense_group_of_near_copies_loses_no_link(spark, changes):
    # Texts of made-up words, some of them edited again after a first edit.
    draw = random.Random(changes)
    base = [f"w{draw.randrange(10**6)}" for _ in range(150)]
    texts = [base]
    while len(texts) < 260:
        text = list(draw.choice(texts[:40]))
        for _ in range(draw.randrange(1, changes)):
            at = draw.randrange(len(text))
            text[at:at + draw.randrange(2)] = [f"w{draw.randrange(10**6)}"] * draw.randrange(2)
        texts.append(text)
    ids = draw.sample(range(10_000), len(texts))
    texts = [" ".join(t) for t in texts]
    found = by_id(minhash.near_duplicates(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")))
    expected = plain_classes(ids, texts)
    assert len({c for _, c in expected.values()}) > 3
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == expected


def test_rows_without_an_id_link_others(spark):
    text = " ".join(f"word{k}" for k in range(40))
    rows = [(9, text + " a"), (None, text), (4, text + " b"), (None, None), (None, "alone"), (4, text + " b")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(tuple(r) for r in minhash.near_duplicates(table).collect())
    assert found == Counter({(9, 39, 4, False): 1, (None, 38, 4, False): 1, (4, 39, 4, True): 2, (None, 0, None, True): 1, (None, 1, None, True): 1})


def test_empty_tables(docs):  # noqa: F811
    none = docs.where("false")
    assert minhash.near_duplicates(none).count() == lexical_search.rank_documents(none, docs.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert token_alignment.with_link_counts(token_alignment.align_tokens(none)).count() == 0


def test_query_columns(spark, data_dir):
    for query, columns in {queries.token_links: "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256", queries.documents_for_items: "item_id rank doc_id score",
                           queries.similar_text_groups: "doc_id n_shingles component_id kept"}.items():
        found = query(spark, f"{data_dir}/sf0.001")
        assert found.columns == columns.split() and found.count() > 0
