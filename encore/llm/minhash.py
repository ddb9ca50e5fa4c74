"""Near-duplicate documents by the overlap of their word shingles.

Min-max hashing keeps the smallest and the largest hash under each
permutation.  Both are equal for two sets as often as the sets are similar,
so half the permutations give a signature of the same length.  Documents that
agree in a band of their signatures are candidates, and links are confirmed on
the full sets.

A group of near copies is never compared pair by pair:

* In each band value, all documents are compared with the most central one.
* Two others can still be linked, without it in between, if one of them is too
  far from it.  They must then have differences from it in common, and more
  than a few.  Documents are therefore looked up by their rarest differences,
  which for most are theirs alone, and only those that meet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.storage import stored

#: Two sets with a similarity of 0.85 miss each other in all bands once in 10^8 times.
BANDS, ROWS = 32, 5
_PERMUTATIONS = BANDS * ROWS // 2
_CHUNK = 8192
_BIT_WORDS = 8
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_DRAW = np.random.default_rng(20)
_FACTORS = _DRAW.integers(0, 1 << 63, _PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _DRAW.integers(0, 1 << 63, _PERMUTATIONS, dtype=np.uint64)
#: Nodes that are few enough to send to every task.
BROADCAST_NODES = 2_000_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


_words = _WordHashes()


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(29)


def shingles(text: str | None, size: int = 3) -> np.ndarray:
    """The distinct hashed word shingles of a text; a shorter text is one
    shingle, one without words has none."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(_words) > 1_000_000:
        _words.clear()
    codes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    h = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        h = _mixed(h * _ODD + codes[k:k + len(h)])
    return np.unique(h)


def signature(h: np.ndarray) -> np.ndarray:
    """The smallest hash under each permutation, then the largest ones."""
    low, high = np.full(_PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64), np.zeros(_PERMUTATIONS, np.uint64)
    for i in range(0, len(h), _CHUNK):
        x = h[i:i + _CHUNK, None] * _FACTORS + _SHIFTS
        low, high = np.minimum(low, x.min(axis=0)), np.maximum(high, x.max(axis=0))
    return np.concatenate([low, high])


def band_keys(h: np.ndarray) -> np.ndarray:
    """One number for each band of the signature."""
    out = np.arange(BANDS, dtype=np.uint64)
    for column in signature(h).reshape(BANDS, ROWS).T:
        out = _mixed(out * _ODD + column)
    return out.view(np.int64)


def _parities(h: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls into each of some slots.  Two
    sets differ in at least as many shingles as parities."""
    odd = np.bincount((h >> np.uint64(40)).astype(np.int64) % (64 * _BIT_WORDS), minlength=64 * _BIT_WORDS) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sets(text: Column, size: int) -> Column:
    """Identity, size and band keys of a text's set."""
    @F.pandas_udf("set binary, n long, bands array<long>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        found = [shingles(t, size) for t in texts]
        return pd.DataFrame({"set": [xxhash.xxh3_128_digest(h) if len(h) else None for h in found], "n": list(map(len, found)),
                             "bands": [band_keys(h) if len(h) else np.zeros(0, np.int64) for h in found]})

    return describe(text)


def _ranked_shingles(texts: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node, n, items, bits0...``: the sorted shingles of the texts whose
    keys are ``nodes``, as numbers that begin with how common a shingle is, and
    their parities."""
    @F.pandas_udf(f"shingles array<long>, {', '.join(f'bits{k} long' for k in range(_BIT_WORDS))}")
    def of(column: pd.Series) -> pd.DataFrame:
        found = [shingles(t, size) for t in column]
        bits = np.array([_parities(h) for h in found], np.int64).reshape(-1, _BIT_WORDS)
        return pd.DataFrame({"shingles": [h.view(np.int64) for h in found], **{f"bits{k}": bits[:, k] for k in range(_BIT_WORDS)}})

    if nodes.count() <= BROADCAST_NODES:
        nodes = F.broadcast(nodes)
    chosen = texts.join(nodes, texts["key"] == nodes["node"], "left_semi")
    chosen = stored(chosen.select(F.col("key").alias("node"), of(F.col("text")).alias("s")).select("node", "s.*"), "minhash-shingles")
    each = chosen.select("node", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.least(F.floor(2 * F.log2(F.count(F.lit(1)))), F.lit(127)).cast("long").alias("common"))
    number = F.shiftleft("common", 56).bitwiseOR(F.col("shingle").bitwiseAND(F.lit((1 << 56) - 1)))
    ranked = each.join(common, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(number)).alias("items"))
    return stored(ranked.join(chosen.drop("shingles"), "node").withColumn("n", F.size("items")), "minhash-sets")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b`` pairs with the sizes and items of both sets, and whether they
    are linked."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("items").alias(f"items_{side}")), side)
    shared = F.size(F.array_intersect("items_a", "items_b"))
    return pairs.withColumn("linked", 100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared))


def _stars(buckets: DataFrame) -> DataFrame:
    """``a, b``: the most central node of each bucket with all others.  A node
    is central if its buckets are full."""
    full = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(buckets.join(full, "bucket"), "minhash-buckets")
    weight = members.groupBy("node").agg(F.sum("size").alias("weight"))
    heads = members.join(weight, "node").groupBy("bucket").agg(F.max_by("node", F.struct("weight", "node")).alias("a"))
    return members.join(heads, "bucket").where("node != a").select("a", F.col("node").alias("b")).distinct()


def _by_differences(stars: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: pairs with the same centre that may be linked although they
    aren't in one component yet.

    With D the differences of a node from the centre, two linked sets have at
    least (|D1| + |D2| - t * (n1 + n2)) / 2 of them in common, where t is
    (1 - similarity) / (1 + similarity).  One of the two is farther from the
    centre than t allows, which leaves more than (1 - t) / 2 of either's
    differences in common.  So the two meet in the rarest others.  Most that
    meet are told apart by their parities.
    """
    t = (100 - percent) / (100 + percent)
    open_centres = stars.groupBy("a").agg(F.count(F.lit(1)).alias("members"), F.min("linked").alias("all_linked")).where("members > 1 and not all_linked")
    rows = stars.join(open_centres.select("a"), "a").join(roots, stars["b"] == roots["node"], "left")
    other = F.sort_array(F.concat(F.array_except("items_a", "items_b"), F.array_except("items_b", "items_a")))
    bits = [f"bits{k}" for k in range(_BIT_WORDS)]
    rows = rows.select("a", "b", "linked", F.coalesce("root", "b").alias("root"), F.col("n_a"), F.col("n_b").alias("n"), other.alias("other")).withColumn("d", F.size("other"))
    rows = rows.join(sets.select(F.col("node").alias("b"), *bits), "b")
    common = F.floor(F.col("d") * (1 - t) / 2 - 1e-9) + 1
    if_far = F.greatest(F.lit(1), F.ceil((F.col("d") - t * (F.col("n") + F.col("n_a"))) / (1 + t) - 1e-9))
    common = F.when(F.col("linked"), common).otherwise(F.least(common, if_far))
    posted = rows.select("a", "b", "linked", "root", "n", "d", *bits, F.posexplode(F.slice("other", F.lit(1), (F.col("d") - common + 1).cast("int"))).alias("at", "item"))
    posted = stored(posted, "minhash-differences")
    x, y = posted.alias("x"), posted.alias("y")
    left = F.least(F.col("x.d") - F.col("x.at"), F.col("y.d") - F.col("y.at"))
    meet = ((F.col("x.a") == F.col("y.a")) & (F.col("x.item") == F.col("y.item")) & (F.col("x.root") != F.col("y.root")) & ~F.col("x.linked")
            & (F.col("y.linked") | (F.col("x.b") < F.col("y.b"))) & (2 * left + 1e-9 >= F.col("x.d") + F.col("y.d") - t * (F.col("x.n") + F.col("y.n"))))
    apart = sum((F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in bits), F.lit(0))
    meet = meet & (apart <= t * (F.col("x.n") + F.col("y.n")) + 1e-9)
    return x.join(y, meet).select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, percent: int = 85) -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` of every row.

    Sets of distinct shingles are linked if they share at least ``percent``
    of all their shingles.  ``component_id`` is the smallest id that a row
    reaches over links, its own included, and ``kept`` marks the row with that
    id.  A text without words is linked with nothing.  A row without an id
    links others but names no component; if none in it has an id, all are
    kept.  Repeated rows are all returned.
    """
    texts = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text")), "minhash-texts")
    rows = stored(texts.select("key", "id", _sets(F.col("text"), words_per_shingle).alias("s")).select("key", "id", "s.*"), "minhash-signatures")
    # Equal sets are one node, with the smallest key as its name.
    nodes = stored(rows.where("n > 0").groupBy("set").agg(F.min(F.struct("key", "bands")).alias("first"), F.min("id").alias("id"))
                   .select("set", F.col("first.key").alias("node"), "first.bands", "id"), "minhash-nodes")
    pairs = stored(_stars(nodes.select("node", F.explode("bands").alias("bucket"))), "minhash-pairs")
    sets = _ranked_shingles(texts, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), words_per_shingle)
    stars = stored(_compared(pairs, sets, percent), "minhash-stars")
    links = stars.where("linked").select("a", "b")
    roots = connected_components(links, "a", "b")
    others = stored(_compared(_by_differences(stars, roots, sets, percent), sets, percent).where("linked").select("a", "b"), "minhash-others")
    roots = connected_components(links.unionByName(others), "a", "b")
    placed = nodes.join(roots, "node", "left").select("set", "id", F.coalesce("root", "node").alias("root"))
    lowest = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    placed = stored(placed.join(lowest, "root").select("set", "component_id"), "minhash-components")
    found = rows.join(placed, "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
    return found.select("*", F.col(id_col).eqNullSafe(F.col("component_id")).alias("kept"))
