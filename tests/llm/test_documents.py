"""Corpus operators against plain versions, on rows that include odd ones."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from encore.llm import (compression_bands, kd_shards, personal_data, phrase_index, simhash, source_mixing, token_counts, token_shards)

PASSAGE = "seven small boats left the old harbour before dawn and sailed north towards the ice"
#: Invented texts: nulls, empty and blank ones, a long one, copies, near
#: copies, made-up addresses and numbers, and marks of several alphabets.
TEXTS = [
    None, "", " \n\t ", "one", "two words", PASSAGE, PASSAGE, f"Before it. {PASSAGE.upper()}! After it.", PASSAGE.replace("dawn", "noon"),
    " ".join(f"word{i % 700} and" for i in range(9000)), "the same line\nthe same line\nanother line\n the same line\n", "a  b   c ", " lead and trail ",
    "Straße, ÉTÉ. naïve don't I'LL ½ ² 漢字 <|endoftext|> \x1c x\ty # ##", "mail a.b+c@mail.example.org. or x@y now, 10.0.0.256 or 10.0.0.25.7, call +1 (555) 010-0199",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112; password=abc123def456abc1 token = \"0f0f0f0f0f0f0f0f1a2b\" id 123456789012",
    "spam " * 4000, "café\u0301 ▁x▁ y", "@@@ +++ 1.2.3 +12 12345",
]
IDS = [(7 * k) % 101 for k in range(len(TEXTS))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None, "é"][k % 4], "en", -1, -1) for k, (i, t) in enumerate(zip(IDS, TEXTS))]
    # The last two columns have names that the operators might use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, _copies int, fp int").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_a_task_holds_few_blocks_of_the_phrase_index(spark):
    long_texts = [(k, "word " * phrase_index.BLOCK_WORDS) for k in range(6)]
    index = phrase_index.build_index(spark.createDataFrame(long_texts, "doc_id long, text string").coalesce(1))
    assert index.count() == 6
    for path in index.inputFiles():
        groups = pq.ParquetFile(path.removeprefix("file://")).metadata
        assert max(groups.row_group(k).num_rows for k in range(groups.num_row_groups)) <= phrase_index.BLOCKS_HELD


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_comparing_all_pairs(docs):
    prints = {}
    for i, t in zip(IDS, TEXTS):
        w = words(lower(t))
        h = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]).encode(), 42) for k in range(max(1, len(w) - 2))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    root = {i: i for i in IDS}
    for _ in IDS:
        for a in IDS:
            root[a] = min(root[b] for b in IDS if (prints[a] ^ prints[b]).bit_count() <= 2)
    found = by_id(simhash.near_duplicates(docs))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {i: (f"{prints[i]:016x}", root[i]) for i in IDS}
    without = simhash.near_duplicates(docs.selectExpr("nullif(doc_id, 0) doc_id", "text")).collect()
    ids = [i for i in IDS if i]
    lowest = {i: min((k for k in ids if root[k] == root[i]), default=None) for i in IDS}
    assert {r["doc_id"]: r["component_id"] for r in without} == {i or None: lowest[i] for i in IDS}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i in IDS if root[i] == i}


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_dense_groups_of_fingerprints_lose_no_link(spark, distance):
    random = np.random.default_rng(distance)
    base = random.integers(0, 1 << 63, 30)
    prints = sorted({int(b) ^ sum(1 << int(k) for k in random.choice(62, random.integers(0, 6))) for b in base for _ in range(12)})
    root = list(range(len(prints)))
    for _ in range(20):
        root = [min(root[b] for b in range(len(prints)) if (prints[a] ^ prints[b]).bit_count() <= distance) for a in range(len(prints))]
    table = spark.createDataFrame([(p, k) for k, p in enumerate(prints)], "fp long, rep long")
    links = simhash._links(simhash._sift(table, distance), distance)
    found = {r["node"]: r["root"] for r in simhash.connected_components(links, "rep", "head").collect()}
    assert [found.get(k, k) for k in range(len(prints))] == root


def test_passages_match_a_plain_search(spark, docs):
    items = [("1", PASSAGE), ("2", "two WORDS"), ("2", "two words"), ("3", ""), (None, "one"), ("4", None), ("10", "before noon, and sailed")]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = {}
    for i, t in zip(IDS, TEXTS):
        w, hit, names = re.findall(pattern, lower(t)), set(), set()
        for name, text in items:
            v = re.findall(pattern, lower(text))
            for k in range(max(1, len(v) - 9) if v and name else 0):
                part = v[k:k + 10]
                for at in range(len(w) - len(part) + 1):
                    if w[at:at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        names.add(name)
        expected[i] = (len(w), len(hit), sorted(names), bool(hit))
    table = spark.createDataFrame(items, "item_id string, text string")
    found = by_id(phrase_index.contamination(docs, table))
    assert {i: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for i, r in found.items()} == expected
    clean = phrase_index.drop_contaminated(docs, table)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {i for i in IDS if not expected[i][3]}


def test_many_items_are_searched_in_blocks(spark, docs, monkeypatch):
    table = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS) if t and len(t) < 500], "item_id int, text string")
    whole = by_id(phrase_index.contamination(docs, table))
    monkeypatch.setattr(phrase_index, "QUERY_BYTES", 200)
    assert by_id(phrase_index.contamination(docs, table)) == whole


def test_words_near_each_other(spark, docs):
    table = spark.createDataFrame([("x", "ice boats harbour")], "item_id string, text string")
    index = phrase_index.build_index(docs)
    near = lambda reach: {r["doc_id"] for r in phrase_index.search(index, table, reach=reach).collect() if r["matches"]}
    assert near(3) == set() and near(14) == {i for i, t in zip(IDS, TEXTS) if t and "boats" in t.lower()}


def test_token_shards_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, expected, start = Tokenizer.from_file(file), {}, 0
    for i, t in sorted(zip(IDS, TEXTS)):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 2]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_shards.write_token_shards(docs, file, f"{scratch}/shards")
    found = by_id(token_shards.read_token_shards(spark, f"{scratch}/shards"))
    assert {i: (r["start"], r["n_tokens"], r["ids_crc32"]) for i, r in found.items()} == expected


def test_one_document_decodes_without_the_rest():
    random = np.random.default_rng(0)
    held = [np.append(random.choice([5, 5, 6, 7, 2], n), 2).astype("<u4") for n in (0, 1, 4000, 0, 7, 9000)]
    content = token_shards.write_shard([1, 2, 3, None, 5, 6], [h.tobytes() for h in held])
    shard = token_shards.Shard(content)
    assert len(shard.left) > 0 and len(content) < 4 * sum(map(len, held))
    assert all((shard.document(k) == h).all() and len(shard.document(k)) == len(h) for k, h in enumerate(held))
    assert (shard.all_ids() == np.concatenate(held)).all()
    for start, stop in [(0, 0), (0, 1), (17, 3000), (3999, 4001), (4000, None), (5000, 9000), (-3, None), (9, 4)]:
        assert shard.document(2, start, stop).tolist() == held[2][start:stop].tolist()


def test_no_frequent_pair_is_left():
    """Runs of one id, overlapping pairs and more symbols than 16 bits hold."""
    random = np.random.default_rng(1)
    words = [random.integers(0, 65_500, n) for n in random.integers(1, 6, 400)]
    parts = [np.concatenate([words[min(i, 399)] for i in random.zipf(1.3, 300)] + [np.full(run, 7), [2]]) for run in [0, 1, 2, 999] * 20]
    ids, ends = np.concatenate(parts).astype(np.uint32), np.cumsum([len(p) for p in parts])
    last = np.isin(np.arange(len(ids)), ends - 1)
    symbols, last, left, right = token_shards.compress(ids, last)
    pairs = Counter((a, b) for a, b, end in zip(symbols.tolist(), symbols[1:].tolist(), last.tolist()) if not end)
    assert max(pairs.values()) < 16 and len(symbols) < len(ids) / 2
    shard = token_shards.Shard(token_shards.write_shard(list(range(len(parts))), [p.astype("<u4").tobytes() for p in parts]))
    assert (shard.all_ids() == ids).all() and shard.symbols.max() > 1 << 16


def test_token_counts_match_encoding_whole_texts(docs):
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = by_id(token_counts.token_counts(docs))
    assert {i: (r["n_bytes"], r["n_tokens"]) for i, r in found.items()} == {i: (len((t or "").encode()), len(sp.encode(t or ""))) for i, t in zip(IDS, TEXTS)}


def test_personal_data_matches_plain_patterns(docs):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def fits(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits[::-1])) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in value.split(".")), "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    found = by_id(personal_data.find_personal_data(docs))
    for i, t in zip(IDS, TEXTS):
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, t or "") if fits(kind, m[0]))
        base = [f"{kind}:{a}:{b}" for a, _, b, kind in spans]
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest(), t
        assert [s for s in found[i]["spans"].split(",") if s and not s.startswith("secret")] == base


def test_secrets_names_and_addresses_of_any_form(spark):
    # All people, places and credentials are made up for this test.
    expected = {
        "my pin: 4821 and more": "secret 4821", "ssn: 123-45-6789.": "secret 123-45-6789", "password: hunter2, then": "secret hunter2",
        "password = 'correct horse' it": "secret correct horse", "passwort: geheimnisvoll": "secret geheimnisvoll", "the password is required": "",
        "iban: GB29 NWBK 6016 1331 9268 19 please": "secret GB29 NWBK 6016 1331 9268 19", "order 123456789012 arrived": "",
        "passphrase: battery staple tree. Then": "secret battery staple tree", "token = \"0f0f0f0f0f0f0f0f1a2b3c\" id": "secret 0f0f0f0f0f0f0f0f1a2b3c",
        "Dear Anna Schmidt, hello": "name Anna Schmidt", "we met Dr. Okonkwo there": "name Okonkwo", "name: Ludwig van Beek": "name Ludwig van Beek",
        "the United States and New York City": "", "at 12 Baker Street, London NW1 6XE.": "address 12 Baker Street, London NW1 6XE",
        "Adresse: Hauptstraße 5, 10115 Berlin": "address Hauptstraße 5, 10115 Berlin", "au 8 rue de Rivoli, 75001 Paris": "address 8 rue de Rivoli, 75001 Paris",
        "In March 12 people came": "", "see Chapter 12 of it": "",
    }
    texts = [*expected, *(f"some words follow Here And There in Line {k}" for k in range(30))]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    spans = {t: [s.split(":") for s in found[k]["spans"].split(",") if s] for k, t in enumerate(texts)}
    assert {t: ", ".join(f"{kind} {t[int(a):int(b)]}" for kind, a, b in s) for t, s in spans.items()} == {t: expected.get(t, "") for t in texts}


def test_a_very_long_text_is_searched_in_blocks(spark):
    # Made-up people, addresses and credentials.
    part = "We met Dr. Okonkwo at 10.0.0.1 and the password: hunter2 came by mail@example.org. "
    found = personal_data.find_personal_data(spark.createDataFrame([(1, part * 3000), (2, part)], "doc_id long, text string"))
    long, short = (r["spans"].split(",") for r in found.orderBy("doc_id").collect())
    spans = [s.split(":") for s in short]
    assert len(short) == 4 and long == [f"{kind}:{int(a) + k * len(part)}:{int(b) + k * len(part)}" for k in range(3000) for kind, a, b in spans]


def test_quality_measures_match_plain_counts(docs):
    found = by_id(compression_bands.judge_quality(docs))
    for i, t in zip(IDS, TEXTS):
        w, lines = words(t), [x for x in (t or "").split("\n") if words(x)]
        seen, repeated = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4)), set()
        for k in range(len(w) - 4):
            if seen[tuple(w[k:k + 5])] > 1:
                repeated.update(range(k, k + 5))
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))
    assert found[IDS[TEXTS.index(PASSAGE)]]["kept"] and not found[IDS[TEXTS.index("spam " * 4000)]]["kept"]


def test_compression_alone_rejects_repetition_and_noise():
    import zstandard

    c = zstandard.ZstdCompressor(level=3)
    noise = np.random.default_rng(0).integers(0x4E00, 0x9FFF, 5000)
    assert compression_bands.measure("".join(map(chr, noise)), c)[5] < 1.5 < 6 < compression_bands.measure("abc " * 5000, c)[5]


def varied_prose(n_bytes):
    """Made-up sentences that hardly repeat."""
    draw = np.random.default_rng(3)
    syllables = "ta re mi son lo ver ing and der est ou pra ki nel um sho".split()
    vocabulary = ["".join(draw.choice(syllables, draw.integers(1, 4))) for _ in range(900)]
    return " ".join(draw.choice(vocabulary, n_bytes // 3))[:n_bytes]


def kept_texts(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["kept"] for r in compression_bands.judge_quality(table).orderBy("doc_id").collect()]


def test_stretches_of_random_characters_are_rejected(spark):
    # The junk is random, made up for this test.
    draw, prose = np.random.default_rng(4), varied_prose(40_000)
    encoded = base64.encodebytes(draw.bytes(30_000)).decode()
    printable = "".join(map(chr, draw.integers(32, 127, 40_000)))
    texts = [prose, prose[:2000], prose[:500], prose + encoded, prose + printable, encoded[:2000], encoded[:900], printable[:2000]]
    assert kept_texts(spark, texts) == [True] * 3 + [False] * 5


def test_the_end_of_a_text_is_judged_too(spark):
    # The junk is random, made up for this test.
    prose, encoded = varied_prose(16_384), base64.encodebytes(np.random.default_rng(5).bytes(6_000)).decode()
    assert kept_texts(spark, [prose, prose[:9000], prose + "a" * 8100, prose + encoded, prose[:4000] + encoded]) == [True, True, False, False, False]


def test_mix_meets_targets_and_is_repeatable(docs):
    rows = source_mixing.balance_sources(docs).collect()
    assert sorted(rows, key=str) == sorted(source_mixing.balance_sources(docs.repartition(5)).collect(), key=str)
    size, target, taken = Counter(), {}, Counter()
    for r in rows:
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 2
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert all(target[s] <= 2 * size[s] + 1e-6 for s in size)
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and Counter(r["doc_id"] for r in mixed.collect()) == +Counter({r["doc_id"]: r["copies"] for r in rows})


def test_rates_follow_from_a_plain_solver(spark):
    draw = np.random.default_rng(8)
    sizes = {"a": draw.integers(0, 300, 400), "b": draw.integers(1, 40, 200), None: np.array([5, 5, 900])}
    targets = {"a": 1.4, "b": 0.3, None: 2.0}
    rows = spark.createDataFrame([(s, int(n)) for s, held in sizes.items() for n in held], "source string, size long")
    table = spark.createDataFrame([(s, int(held.sum()), len(held), float(targets[s] * held.sum())) for s, held in sizes.items()],
                                  "source string, source_size long, n_docs long, target double")
    for r in source_mixing.balanced_rates(rows, table, most=2.0).collect():
        held, low, high = sizes[r["source"]], -50.0, 50.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if (held * np.minimum(2, np.exp(middle * held))).sum() < r["target"] else (low, middle)
        rates = np.minimum(2, np.exp(r["multiplier"] * held / r["unit"]))
        assert np.allclose(rates[held > 0], np.minimum(2, np.exp(high * held))[held > 0], atol=1e-3)
        assert r["source"] is None or len(set(rates.round(3))) > 30


def test_rows_without_an_id_of_their_own_count_for_themselves(spark):
    draw = np.random.default_rng(6)
    texts = [" ".join(f"w{x}" for x in draw.integers(0, 10_000, 40)) for _ in range(90)]
    rows = [(None if k % 3 else 7, t, f"s{k % 3}") for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    expected = sum(r["size"] * r["copies"] for r in source_mixing.balance_sources(table).collect())
    assert 40 * source_mixing.mix_documents(table).count() == expected > 0
    kept = simhash.keep_one_of_each_group(table.unionByName(table)).collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)


def test_shards_are_even_and_gapless(spark):
    rows = [(k, f"text {k % 900} " * (1 + k % 13), f"s{k % 5}", "en") for k in range(3000)] + [(k, "copy", "s0", None) for k in range(3000, 5000)] + [(5000, None, None, None)]
    placed = kd_shards.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), n_shards=8).collect()
    size, slots = Counter(), defaultdict(list)
    for r in sorted(placed, key=lambda r: r["doc_id"]):
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(placed) == len(rows) and set(size) == set(range(8)) and max(size.values()) < 1.1 * min(size.values())
    assert all(s == list(range(len(s))) for s in slots.values())


def test_repeated_rows_and_empty_tables(spark, docs):
    items = spark.createDataFrame([("1", PASSAGE)], "item_id string, text string")
    operators = [simhash.near_duplicates, lambda d: phrase_index.contamination(d, items), token_shards.encode_corpus, token_counts.token_counts,
                 personal_data.find_personal_data, compression_bands.judge_quality, source_mixing.balance_sources, lambda d: kd_shards.shard_documents(d, n_shards=3)]
    short = docs.where("length(text) < 300")
    twice = short.unionByName(short).unionByName(short.limit(1).selectExpr("cast(null as long) doc_id", *docs.columns[1:]))
    for operator in operators:
        assert operator(docs.where("false")).count() == 0
        assert operator(twice).count() == twice.count()
