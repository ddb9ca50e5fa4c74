"""Benchmark passages in training documents, by a positional inverted index.

The index is split by document: one row holds the words of a block of whole
documents, and for each word the sorted positions at which it occurs.  Blocks
are built where the documents are read, so no word is ever shuffled and a
word or passage that a third of all documents share makes no block larger.
A search intersects the position lists of a phrase inside each block, from
its rarest word on, so most phrases end at the first empty list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.storage import stored, with_keys

#: Lower-cases A-Z; every other ASCII character but a-z and 0-9 separates words.
_WORD_BYTES = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
#: Free positions between two documents, so that no match can span both.
DOCUMENT_GAP = 1024
BLOCK_WORDS = 500_000
#: Blocks that a task holds at once while it writes or reads the index.
BLOCKS_HELD = 4
#: Text of search phrases that every task may hold at once.
QUERY_BYTES = 4 << 20

_INDEX_SCHEMA = "block long, doc_ids array<long>, starts array<int>, sizes array<int>, terms array<binary>, ends array<int>, positions binary"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def _block(number: int, ids: list, docs: list[list[bytes]]) -> dict:
    sizes = np.array([len(d) for d in docs], np.int64)
    words = [w for d in docs for w in d]
    starts = np.concatenate([[0], np.cumsum(sizes + DOCUMENT_GAP)[:-1]])
    at = np.arange(len(words)) + np.repeat(DOCUMENT_GAP * np.arange(len(docs)), sizes)
    terms = list(dict.fromkeys(words))
    number_of = dict(zip(terms, range(len(terms))))
    codes = np.fromiter(map(number_of.__getitem__, words), np.int32, len(words))
    positions = at[np.argsort(codes, kind="stable")].astype("<i4")
    return {"block": number, "doc_ids": ids, "starts": starts.astype(np.int32), "sizes": sizes.astype(np.int32), "terms": terms,
            "ends": np.cumsum(np.bincount(codes, minlength=len(terms))).astype(np.int32),
            "positions": np.diff(positions, prepend=np.int32(0)).astype("<i4").tobytes()}


def build_index(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the positional index of all documents and return it.  A null or
    wordless text takes part with no words."""
    fields = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32())), ("sizes", pa.list_(pa.int32())),
                        ("terms", pa.list_(pa.binary())), ("ends", pa.list_(pa.int32())), ("positions", pa.binary())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, held, n = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                held.append(words_of(text.as_py()))
                n += len(held[-1]) + 10
                if n >= BLOCK_WORDS:
                    yield pa.RecordBatch.from_pylist([_block(number, ids, held)], schema=fields)
                    ids, held, n, number = [], [], 0, number + 1
        if ids:
            yield pa.RecordBatch.from_pylist([_block(number, ids, held)], schema=fields)

    return stored(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(build, _INDEX_SCHEMA), "phrase-index", rows_held=BLOCKS_HELD)


class _Phrases:
    """The distinct windows of the search items, as rows of term numbers."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for k, (_, text) in enumerate(items):
            codes = [numbers.setdefault(w, len(numbers)) for w in words_of(text)]
            for i in range(max(1, len(codes) - window + 1) if codes else 0):
                owners.setdefault(tuple(codes[i:i + window]), set()).add(k)
        self.names = [name for name, _ in items]
        self.terms = pa.array(list(numbers), pa.binary())
        self.windows, self.owners = list(owners), list(owners.values())
        self.padded = np.full((len(owners), window), len(numbers), np.int64)
        for k, codes in enumerate(self.windows):
            self.padded[k, :len(codes)] = codes


def _exact(codes: tuple[int, ...], lists: dict[int, np.ndarray]) -> np.ndarray:
    """Where the words stand in this order: lists moved by each word's offset,
    intersected from the shortest on."""
    found = None
    for k in sorted(range(len(codes)), key=lambda i: len(lists[codes[i]])):
        at = lists[codes[k]]
        if found is None:
            found = at - k
        else:
            slot = np.searchsorted(at, found + k)
            found = found[at[np.minimum(slot, len(at) - 1)] == found + k]
        if not len(found):
            break
    return found


def _within(codes: tuple[int, ...], lists: dict[int, np.ndarray], reach: int) -> np.ndarray:
    """Positions of the rarest word with every other word at most ``reach``
    words away, in any order."""
    order = sorted(set(codes), key=lambda c: len(lists[c]))
    found = lists[order[0]]
    for code in order[1:]:
        at = lists[code]
        slot = np.searchsorted(at, found - reach)
        found = found[(slot < len(at)) & (at[np.minimum(slot, len(at) - 1)] <= found + reach)]
    return found


def _search_block(row: dict, phrases: _Phrases, reach: int | None) -> Iterator[tuple[int, int, int, int]]:
    """``document, item, start, end`` of matches; an item's overlapping ones
    are merged."""
    where = pc.index_in(phrases.terms, value_set=row["terms"].values).to_numpy(zero_copy_only=False)
    known = ~np.isnan(where.astype(float))
    where = np.where(known, where, 0).astype(np.int64)
    ends = row["ends"].values.to_numpy()
    begins = np.concatenate([[0], ends[:-1]])
    alive = np.append(known, True)[phrases.padded].all(axis=1).nonzero()[0]
    if not len(alive):
        return
    positions = np.cumsum(np.frombuffer(row["positions"].as_py(), "<i4"), dtype=np.int64)
    lists: dict[int, np.ndarray] = {}
    starts = row["starts"].values.to_numpy()
    hits: dict[int, list[np.ndarray]] = {}
    for k in alive:
        codes = phrases.windows[k]
        for c in codes:
            if c not in lists:
                lists[c] = positions[begins[where[c]]:ends[where[c]]]
        found = _exact(codes, lists) if reach is None else _within(codes, lists, reach)
        if len(found):
            spans = np.stack([found, found + (len(codes) if reach is None else 1)], axis=1)
            for item in phrases.owners[k]:
                hits.setdefault(item, []).append(spans)
    for item, found in hits.items():
        spans = np.concatenate(found)
        spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
        reached = np.maximum.accumulate(spans[:, 1])
        first = np.append(True, spans[1:, 0] > reached[:-1]).nonzero()[0]
        for a, b in zip(spans[first, 0], reached[np.append(first[1:], len(spans)) - 1]):
            doc = int(np.searchsorted(starts, a, side="right")) - 1
            yield doc, item, int(a - starts[doc]), int(b - starts[doc])


def search(index: DataFrame, items: DataFrame, *, item_col: str = "item_id", text_col: str = "text",
           window: int = 10, reach: int | None = None) -> DataFrame:
    """``doc_key, doc_id, n_words, matches`` for every indexed document.

    ``matches`` lists ``item, start, end`` (word offsets, end exclusive) where
    a window of ``window`` consecutive words of an item occurs; an item with
    fewer words is one window, one without words none.  With ``reach`` the
    words may stand in any order, each at most so many words from the rarest
    one.  Items are searched in blocks of at most ``QUERY_BYTES`` of text
    (single longer items aside), so the phrases sent to the tasks stay bounded
    however many there are.  Items with a null id or text never match.
    """
    if reach is not None and not 0 <= reach < DOCUMENT_GAP:
        raise ValueError(f"reach must be from 0 to {DOCUMENT_GAP - 1}")
    items = items.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).dropna().distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / QUERY_BYTES))
    match_type = T.ArrayType(T.StructType([T.StructField("item", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    schema = T.StructType([T.StructField("doc_key", T.StringType()), T.StructField("doc_id", T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("matches", match_type)])
    fields = pa.schema([("doc_key", pa.string()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
                        ("matches", pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])
    found = None
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        sent = index.sparkSession.sparkContext.broadcast(sorted((r["item"], r["text"]) for r in part))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            phrases = _Phrases(sent.value, window)
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch.column(name)[i] for name in batch.schema.names}
                    matches: dict[int, list[dict]] = {}
                    for doc, item, start, end in _search_block(row, phrases, reach):
                        matches.setdefault(doc, []).append({"item": phrases.names[item], "start": start, "end": end})
                    ids = row["doc_ids"].values
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([f"{row['block'].as_py()}:{d}" for d in range(len(ids))]), ids, row["sizes"].values.cast(pa.int64()),
                         pa.array([matches.get(d, []) for d in range(len(ids))], fields.field("matches").type)], schema=fields)

        one = index.mapInArrow(run, schema)
        found = one if found is None else found.unionByName(one)
    if blocks > 1:
        found = found.groupBy("doc_key").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                             F.flatten(F.collect_list("matches")).alias("matches"))
    return found


def words_hit(matches: Column) -> Column:
    """Number of words inside at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].cast("long").alias("a"), m["end"].cast("long").alias("b"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(spans, zero, lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0).cast("long"), s["b"] - F.greatest(acc["upto"], s["a"]))).alias("n"),
        F.greatest(acc["upto"], s["b"]).alias("upto")), lambda acc: acc["n"])


def contamination(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", window: int = 10) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items they
    belong to (sorted as strings) and whether there are any."""
    found = search(build_index(docs, id_col=id_col, text_col=text_col), items, item_col=item_col, window=window)
    return found.select(F.col("doc_id").alias(id_col), "n_words", words_hit(F.col("matches")).alias("n_hit"),
                        F.array_sort(F.array_distinct(F.col("matches.item"))).alias("items"),
                        (F.size("matches") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage.  Each row is
    judged by its own text, whether it has an id of its own or not."""
    rows = with_keys(docs, "phrase-rows")
    found = contamination(rows.select("key", F.col("row")[text_col].alias("text")), items, id_col="key")
    return rows.join(found.where("contaminated").select("key"), "key", "left_anti").select("row.*")
