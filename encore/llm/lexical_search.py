"""Ranked lexical search for many items at once, by two hierarchies.

A document's score is a sum over terms: the item's weight times what the
document holds of the term.  Both are never negative.  So the largest values
that any item and any document of two groups have for each term bound all
scores between them.  Items and documents are kept in such groups, which split
in halves.  Where a pair of groups can't reach the weakest score that its items
still list, none of its scores are computed.  The result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.phrase_index import words_of
from encore.llm.storage import stored

#: Items that are searched together, and their words.
ITEMS_TOGETHER, WORDS_TOGETHER = 512, 20_000
#: Values of a block of documents, one for each document and term.
BLOCK_CELLS = 8_000_000
LEAF_DOCUMENTS, LEAF_ITEMS = 32, 8


def term_weights(counts: dict[int, int], n_terms: int, n_docs: int) -> np.ndarray:
    """The rarer a term, the more it weighs: ``counts`` says how many of
    ``n_docs`` documents have it."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(t, 0) + 1))) for t in range(n_terms)], float)


def contributions(times: np.ndarray, length: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
    """What a term gives that stands ``times`` times in a document of
    ``length`` words.  Repeats count less and less, and less in long texts."""
    relative = np.array([25 + 75 * n * n_docs // n_words for n in length.tolist()], np.int64)
    return 1_000_000_000 * times // (1000 * times + 8 * relative)


class _ItemGroup:
    """Items with the largest weight that any of them has for each term."""

    def __init__(self, items: np.ndarray, weights: np.ndarray):
        self.items, self.largest, self.halves = items, weights[items].max(axis=0), []
        if len(items) > LEAF_ITEMS:
            # Items that share their heaviest terms stay together.
            order = items[np.argsort(weights[items] @ self.largest, kind="stable")]
            self.halves = [_ItemGroup(half, weights) for half in np.array_split(order, 2)]


class Search:
    """The best ``k`` documents of every item among those seen so far."""

    def __init__(self, weights: np.ndarray, k: int):
        self.weights, self.k = weights, k
        self.root = _ItemGroup(np.arange(len(weights)), weights)
        self.best: list[list[tuple]] = [[] for _ in weights]
        self.weakest = np.ones(len(weights))  # only scores above 0 are listed
        self.compared = 0

    def add(self, ids: list, values: np.ndarray) -> None:
        """Search a block of documents, given the value of each term."""
        # Alike documents stand next to each other: by the term that can give most, then by how much they hold in all.
        order = np.lexsort((values @ self.root.largest, (values * self.root.largest).argmax(axis=1)))
        self.ids, self.values = [ids[i] for i in order], values[order]
        level = np.maximum.reduceat(self.values, np.arange(0, len(ids), LEAF_DOCUMENTS))
        self.levels = [level]
        while len(level) > 1:
            level = np.maximum.reduceat(level, np.arange(0, len(level), 2))
            self.levels.insert(0, level)
        self._visit(self.root, 0, np.zeros(1, np.int64))

    def _visit(self, group: _ItemGroup, depth: int, nodes: np.ndarray) -> None:
        """Search for a group's items in some document groups of one level."""
        bounds = self.levels[depth][nodes] @ group.largest
        # An equal score can still win by its id.
        alive = bounds >= self.weakest[group.items].min()
        nodes, bounds = nodes[alive], bounds[alive]
        if not len(nodes):
            return
        if depth + 1 < len(self.levels):
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            nodes = np.sort(nodes[nodes < len(self.levels[depth + 1])])
            for half in group.halves or [group]:
                self._visit(half, depth + 1, nodes)
        elif group.halves:
            for half in group.halves:
                self._visit(half, depth, nodes)
        else:
            for k in np.argsort(-bounds, kind="stable"):
                if bounds[k] >= self.weakest[group.items].min():
                    self._score(group.items, int(nodes[k]) * LEAF_DOCUMENTS)

    def _score(self, items: np.ndarray, start: int) -> None:
        # Whole numbers below 2 ** 53, so the sums are exact.
        scores = self.weights[items] @ self.values[start:start + LEAF_DOCUMENTS].T
        self.compared += scores.size
        rows, docs = np.nonzero(scores >= self.weakest[items, None])
        for row in np.unique(rows):
            item = items[row]
            found = [(-int(scores[row, d]), self.ids[start + d] is None, self.ids[start + d] or 0) for d in docs[rows == row]]
            self.best[item] = sorted(self.best[item] + found)[:self.k]
            if len(self.best[item]) == self.k:
                self.weakest[item] = -self.best[item][-1][0]


def _search_block(docs: DataFrame, items: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """``item, doc_id, score`` with at least the best ``k`` of each item."""
    number = {w: i for i, w in enumerate(sorted({w for _, words in items for w in words}))}
    context = docs.sparkSession.sparkContext
    terms = context.broadcast(number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                sizes, found = [], []
                for text in part.column(1):
                    words = words_of(text.as_py())
                    sizes.append(len(words))
                    held = Counter(words)
                    found.append([(terms.value[w], held[w]) for w in held.keys() & terms.value.keys()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), *[pa.array([[x[j] for x in f] for f in found], pa.list_(pa.int32())) for j in (0, 1)]],
                                                 ["doc_id", "n", "terms", "times"])

    vectors = stored(docs.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>").where("n > 0"), "search-terms")
    n_docs, n_words = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row for each of at most WORDS_TOGETHER terms.
    counts = {r["term"]: r["n"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    weight = term_weights(counts, len(number), n_docs)
    weights = np.zeros((len(items), len(number)))
    for row, (_, words) in enumerate(items):
        for w, times in Counter(words).items():
            weights[row, number[w]] = times * weight[number[w]]
    sent = context.broadcast(weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n_terms = Search(sent.value, k), sent.value.shape[1]
        step = max(LEAF_DOCUMENTS, BLOCK_CELLS // n_terms)
        for batch in batches:
            for i in range(0, batch.num_rows, step):
                ids, n, held, times = batch.slice(i, step).columns
                sizes = held.value_lengths().to_numpy()
                values, row = np.zeros((len(ids), n_terms)), np.repeat(np.arange(len(ids)), sizes)
                values[row, held.flatten().to_numpy()] = contributions(times.flatten().to_numpy().astype(np.int64), np.repeat(n.to_numpy(), sizes), n_docs, n_words)
                found.add(ids.to_pylist(), values)
        listed = [(items[i][0], None if missing else doc_id, -score) for i, best in enumerate(found.best) for score, missing, doc_id in best]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*listed) if listed else ([], [], []))], ["item", "doc_id", "score"])

    return vectors.mapInArrow(search, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, *, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_col, rank, id_col, score``: the ``k`` documents that suit each
    item best, those with a score above 0.

    Equal scores are ranked by ascending id, rows without one last.  Every
    row of both tables counts for itself, also where ids or texts repeat.  An
    item without words finds nothing.  Items are taken in blocks of bounded
    size, each of which is searched in all documents.
    """
    spark = docs.sparkSession
    numbered = stored(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_col).alias("name"), F.col(item_text_col).alias("text")), "search-items")
    size = numbered.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.regexp_count("text", F.lit("[0-9A-Za-z\\x80-\\x{10FFFF}]+"))), F.lit(0))).first()
    blocks = max(1, math.ceil(size[0] / ITEMS_TOGETHER), math.ceil(size[1] / WORDS_TOGETHER))
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = spark.createDataFrame([], "item long, doc_id long, score long")
    for part in range(blocks):
        rows = numbered.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == part).select("item", "text").collect()
        block = [(r["item"], words) for r in sorted(rows) if (words := words_of(r["text"]))]
        if block:
            found = found.unionByName(_search_block(plain, block, k))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    best = stored(found, "search-found").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(numbered.select("item", "name"), "item").select(F.col("name").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score")
