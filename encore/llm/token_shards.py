"""Token ids in binary shards, compressed by a grammar.

Each shard holds the ids of consecutive documents.  Re-Pair compression
replaces frequent pairs of neighbouring ids by new symbols, again and again,
and keeps the pairs as rules.  The shard also stores how many ids each symbol
expands to, so that any one document can be decoded without the rest.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.word_encoder import shared_encoder
from encore.session import default_partitions, new_work_dir

MAGIC = b"RPSHARD2"
SHARD_TOKENS = 2_000_000
_HASH_BITS = 20


def _replaceable(at: np.ndarray) -> np.ndarray:
    """Which of the ascending places of pairs to replace: of overlapping ones
    in a row, the first, third and so on."""
    first = np.append(True, np.diff(at) > 1)
    start = at[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
    return (at - start) % 2 == 0


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _HASH_BITS)).astype(np.int64)


def _count_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array and how often each occurs."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[starts], np.diff(np.append(starts, len(values)))


def compress(ids: np.ndarray, last: np.ndarray, *, min_count: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``symbols, last, left, right``: the shortened sequence and its rules.

    ``last`` marks the ids, and then the symbols, that end a document; no symbol
    reaches over one.  Symbol ``base + k`` stands for ``left[k], right[k]``, where
    ``base`` is one more than the largest id.

    Each round counts all pairs of neighbours exactly and replaces the frequent
    ones together.  Where two pairs overlap, the more frequent one is replaced;
    a pair that loses most of its places so waits for the next count.  Rounds end
    when no pair occurs ``min_count`` times.  Old pairs only become rarer, so after
    the first round only waiting pairs and those with a new symbol are counted.
    """
    base = int(ids.max()) + 1 if len(ids) else 0
    symbols, last = ids.astype(np.uint32), last.copy()
    left, right = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint32)]
    n_rules, may_be_frequent = 0, ~last
    while True:
        may_be_frequent[-1:] = False
        at = np.flatnonzero(may_be_frequent)
        pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        slots = _slot(pairs)
        # A slot with few pairs holds no frequent one.
        likely = (np.bincount(slots, minlength=1 << _HASH_BITS) >= min_count)[slots]
        at, pairs, slots = at[likely], pairs[likely], slots[likely]
        found, counts = _count_sorted(np.sort(pairs))
        found, counts = found[counts >= min_count], counts[counts >= min_count]
        if not len(found):
            return symbols, last, np.concatenate(left), np.concatenate(right)
        found = found[np.argsort(counts, kind="stable")]
        # The most frequent pair of a slot comes last and stays; others wait for the next round.
        rank_of = np.full(1 << _HASH_BITS, -1, np.int32)
        rank_of[_slot(found)] = np.arange(len(found))
        rank = rank_of[slots]
        may_be_frequent[:] = False
        may_be_frequent[at[rank >= 0]] = True
        frequent = (rank >= 0) & (found[rank] == pairs)
        at, rank = at[frequent], rank[frequent]

        overlap = np.diff(at) == 1
        wins = np.ones(len(at), bool)
        wins[1:] &= ~(overlap & (rank[:-1] > rank[1:]))
        wins[:-1] &= ~(overlap & (rank[1:] > rank[:-1]))
        at, rank = at[wins], rank[wins]
        chosen = _replaceable(at)
        at, rank = at[chosen], rank[chosen]
        used = np.bincount(rank, minlength=len(found)) >= min_count // 2
        at, rank = at[used[rank]], rank[used[rank]]

        symbols[at] = base + n_rules + (np.cumsum(used) - 1)[rank]
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        may_be_frequent[at] = may_be_frequent[at - 1] = True
        symbols, last, may_be_frequent = symbols[keep], last[keep], (may_be_frequent & ~last)[keep]
        left.append((found[used] >> np.uint64(32)).astype(np.uint32))
        right.append((found[used] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        n_rules += int(used.sum())


def expansion_lengths(left: np.ndarray, right: np.ndarray, base: int) -> np.ndarray:
    """How many ids each rule stands for; rules use earlier ones only."""
    out: list[int] = []
    for a, b in zip(left.tolist(), right.tolist()):
        out.append((out[a - base] if a >= base else 1) + (out[b - base] if b >= base else 1))
    return np.array(out, np.uint32)


def _expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, base: int) -> np.ndarray:
    while len(symbols) and (rule := symbols >= base).any():
        at = np.arange(len(symbols)) + np.cumsum(rule) - rule
        out = np.empty(len(symbols) + int(rule.sum()), np.uint32)
        out[at] = symbols
        which = symbols[rule] - np.uint32(base)
        out[at[rule]], out[at[rule] + 1] = left[which], right[which]
        symbols = out
    return symbols


def write_shard(doc_ids: list[int | None], token_bytes: list[bytes], *, compressed: bool = True) -> bytes:
    """The file content for documents whose ids are given as little-endian
    32-bit integers: magic, counts, document ids (the smallest number for a
    missing one), first id and first symbol of each document, rules, expansion
    lengths, the lower halves of all symbols, and their upper halves if any is
    needed.  Every document needs at least one id, its end mark."""
    ids = np.frombuffer(b"".join(token_bytes), "<u4")
    ends = np.cumsum([len(b) // 4 for b in token_bytes], dtype=np.int64)
    last = np.zeros(len(ids), bool)
    last[ends - 1] = True
    none = np.zeros(0, np.uint32)
    symbols, last, left, right = compress(ids, last) if compressed else (ids, last, none, none)
    base = int(ids.max()) + 1
    upper = (symbols >> 16).astype("<u2") if base + len(left) > 1 << 16 else none
    keys = np.array([-(1 << 63) if i is None else i for i in doc_ids], "<i8")
    return b"".join([MAGIC, struct.pack("<5Q", len(keys), len(left), len(symbols), base, len(upper)), keys.tobytes(),
                     np.append(0, ends).astype("<i8").tobytes(),
                     np.append(0, np.flatnonzero(last) + 1).astype("<i8").tobytes(), left.astype("<u4").tobytes(), right.astype("<u4").tobytes(),
                     expansion_lengths(left, right, base).astype("<u4").tobytes(), (symbols & 0xFFFF).astype("<u2").tobytes(), upper.tobytes()])


class Shard:
    """A shard's content, decoded as a whole or document by document."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token shard")
        docs, rules, n, self.base, n_upper = struct.unpack_from("<5Q", content, 8)
        at = 48

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(content, kind, count, at)
            at += out.nbytes
            return out

        self.doc_ids, self.starts, self.first_symbols = take("<i8", docs), take("<i8", docs + 1), take("<i8", docs + 1)
        self.left, self.right, self.lengths = (take("<u4", rules) for _ in range(3))
        self.symbols = take("<u2", n).astype(np.uint32)
        if n_upper:
            self.symbols |= take("<u2", n_upper).astype(np.uint32) << 16

    def all_ids(self) -> np.ndarray:
        """All ids in order.  Each rule is expanded once, not wherever it stands."""
        plain = np.arange(self.base, dtype="<u4").tobytes()
        expanded = [plain[i:i + 4] for i in range(0, len(plain), 4)]
        for a, b in zip(self.left.tolist(), self.right.tolist()):
            expanded.append(expanded[a] + expanded[b])
        return np.frombuffer(b"".join(map(expanded.__getitem__, self.symbols.tolist())), "<u4")

    def document(self, k: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids of the ``k``-th document from ``start`` up to ``stop``; only
        symbols that stand for some of them are expanded."""
        size = int(self.starts[k + 1] - self.starts[k])
        start, stop, _ = slice(start, stop).indices(size)
        symbols = self.symbols[self.first_symbols[k]:self.first_symbols[k + 1]]
        lengths = np.ones(len(symbols), np.int64)
        rule = symbols >= self.base
        lengths[rule] = self.lengths[symbols[rule] - self.base]
        ends = np.cumsum(lengths)
        a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
        before = int(ends[a - 1]) if a else 0
        return _expand(symbols[a:b], self.left, self.right, self.base)[start - before:max(start, stop) - before]


def write_token_shards(docs: DataFrame, tokenizer_file: str, path: str, *, id_col: str = "doc_id", text_col: str = "text",
                       end_id: int = 2) -> None:
    """Encode every text and write the shards, in ascending order of ids, to
    ``path``: one row per shard with its place and its file content.

    Each document gets ``end_id`` at its end; a null text has only that.
    Documents without an id come first; rows that share one follow each other.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(definition.value), struct.pack("<I", end_id)
        ids, held, n, number = [], [], 0, 0

        def shard() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([n // 4], pa.int64()),
                                               pa.array([write_shard(ids, held)], pa.binary())], ["number", "n_tokens", "content"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                held.append(encoder.encode(text.as_py()) + end)
                n += len(held[-1])
                if n >= 4 * SHARD_TOKENS:
                    yield shard()
                    ids, held, n, number = [], [], 0, number + 1
        if ids:
            yield shard()

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange(default_partitions(docs.sparkSession), "id").sortWithinPartitions("id")
    (ordered.mapInArrow(encode, "number int, n_tokens long, content binary")
     .select(F.spark_partition_id().alias("part"), "*").write.option("compression", "zstd").parquet(path))


def read_token_shards(spark: SparkSession, path: str, *, id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, n_tokens, ids_crc32`` of every document, decoded from
    the shards at ``path``.  ``start`` counts the ids of all documents before
    it."""
    shards = spark.read.parquet(path)
    # One small row per shard: the running total over them fits one task.
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("part", "number", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, content in zip(*(batch.column(c).to_pylist() for c in ("part", "number", "content"))):
                shard = Shard(content)
                data = memoryview(shard.all_ids()).cast("B")
                n = len(shard.doc_ids)
                crcs = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(shard.starts.tolist(), shard.starts[1:].tolist())]
                ids = [None if i == -(1 << 63) else i for i in shard.doc_ids.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * n, pa.int32()), pa.array([number] * n, pa.int32()), pa.array(ids, pa.int64()),
                     pa.array(shard.starts[:-1]), pa.array(np.diff(shard.starts)), pa.array(crcs, pa.int64())],
                    ["part", "number", "id", "local", "n_tokens", "ids_crc32"])

    found = shards.select("part", "number", "content").mapInArrow(decode, "part int, number int, id long, local long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(offsets), ["part", "number"]).select(
        F.col("id").alias(id_col), (F.col("before") + F.col("local")).alias("start"), "n_tokens", "ids_crc32")


def encode_corpus(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write token shards for ``docs`` to a fresh folder and list what they
    hold.  The vocabulary defaults to ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names."""
    path = new_work_dir(docs.sparkSession, "token-shards")
    write_token_shards(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_token_shards(docs.sparkSession, path)
