"""Which tokens of two vocabularies stand for the same text.

A byte-level vocabulary (``tokenizers``) and one of pieces (``sentencepiece``)
cut a text at different places.  Between two places where both cut, their
tokens form a group and are linked.  The spans that both libraries report are
coarse cuts, as they can't part the bytes of one character.  Where several
tokens share a character, their decoded bytes give the exact ends.

Neither vocabulary joins a word to the white space behind it, so words are
aligned one by one, and each worker remembers those that it has seen.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import stored

_WHITE = "\t-\r \x85\xa0  -     　"
#: Text that is aligned together.
BATCH_CHARACTERS = 1_000_000
#: Linked pairs of ids that are few enough to send to every task.
BROADCAST_PAIRS = 2_000_000
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,n:long>>"


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes:
    printable ones stand for themselves, the others for those from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _true_ends(spans: np.ndarray, sizes: np.ndarray) -> np.ndarray | None:
    """Where tokens end, from ``begin, end`` of their spans in bytes and the
    lengths of their decoded bytes; nothing if the two disagree."""
    decoded = np.cumsum(sizes)
    begins, ends = spans[:, 0], spans[:, 1]
    # A token ends inside a character if the next one starts before its end or has the character to itself.
    inside = np.append((begins[1:] < ends[:-1]) | (begins[:-1] == ends[:-1]), False)
    return decoded if (inside | (decoded == ends)).all() else None


class TokenAligner:
    """Aligned words, by number: how many tokens and links they have, their
    groups as text, and their linked pairs of ids."""

    def __init__(self, definition: str, model: bytes, cached_characters: int = 14_000_000):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True  # their names in a text are plain text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = _byte_letters()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_bytes = {i: bytes(letters.get(c, 63) for c in t) for t, i in self.a.get_vocab().items()}
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes = np.zeros(max(self.a_bytes) + 1, np.int64)
        for i, b in self.a_bytes.items():
            self.a_sizes[i] = len(b)
        self.b_sizes = np.array([len(b) for b in self.b_bytes], np.int64)
        self.written = [f"{i}{mark}" for i in range(max(len(self.a_sizes), len(self.b_sizes))) for mark in ",|;"]
        # White space that some piece holds behind another character doesn't begin a word.
        joined = "".join(sorted({c for p in pieces for c in re.findall(f"[^▁](?=([{_WHITE}▁]))", p)}))
        if "▁" in joined:
            raise ValueError("the pieces span words")
        inner = f"(?:[{re.escape(joined)}][{_WHITE}]*(?:[^{_WHITE}]+|\\Z))*" if joined else ""
        self.words = re.compile(f"[{_WHITE}]*[^{_WHITE}]+{inner}|[{_WHITE}]+").findall
        self.cached_characters = cached_characters
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str | None] = []  # nothing for words that a vocabulary changes
        self.totals = np.zeros((0, 4), np.int64)
        self.first, self.links = np.zeros(1, np.int64), np.zeros((0, 3), np.int64)
        self.documents = np.zeros(0, np.int64)  # that hold each word
        self.held = 0

    def _make_room(self) -> None:
        """Forget words that only one document held, and all if that doesn't
        free half of the room."""
        words, keep = list(self.number), np.flatnonzero(self.documents > 1)
        groups, totals, n = self.groups, self.totals[keep], np.diff(self.first)[keep]
        links, documents = self.links[_ranges(self.first[keep], n)], self.documents[keep]
        self._forget()
        kept = [words[i] for i in keep.tolist()]
        held = sum(map(len, kept)) + 30 * len(kept)
        if held <= self.cached_characters // 2:
            self.number, self.groups = dict(zip(kept, range(len(kept)))), [groups[i] for i in keep.tolist()]
            self.totals, self.first, self.links = totals, np.append(0, np.cumsum(n)), links
            self.documents, self.held = documents, held

    def _aligned(self, words: list[str]) -> tuple[list[str | None], np.ndarray, np.ndarray, np.ndarray]:
        """Groups and totals of each word, its number of linked pairs, and
        all pairs with their times."""
        # The mark before the words is a token of its own in both vocabularies, and
        # keeps the second one from putting a blank before them.
        text = "." + "".join(words)
        plain, encoded = text.encode(), self.a.encode(text, add_special_tokens=False)
        a, pieces = encoded.ids, self.b.encode_as_proto(text).pieces
        b, spans = [p.id for p in pieces], [(p.begin, p.end) for p in pieces]
        a_ends = b_ends = None
        if b"".join(map(self.a_bytes.__getitem__, a)) == plain and b"".join(map(self.b_bytes.__getitem__, b)) == b" " + plain:
            byte_at = np.arange(len(text) + 1)
            if len(plain) > len(text):
                points = np.frombuffer(text.encode("utf-32-le"), "<u4")
                byte_at = np.append(0, np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)))
            a_ends = _true_ends(byte_at[np.array(encoded.offsets)], self.a_sizes[a])
            sizes = self.b_sizes[b]
            sizes[0] -= 1  # the blank that encoding adds
            b_ends = _true_ends(np.array(spans), sizes)
        if a_ends is None or b_ends is None:
            if len(words) == 1:
                return [None], np.zeros((1, 4), np.int64), np.zeros(1, np.int64), np.zeros((0, 3), np.int64)
            halves = [self._aligned(words[:len(words) // 2]), self._aligned(words[len(words) // 2:])]
            return halves[0][0] + halves[1][0], *(np.concatenate(x) for x in zip(*(h[1:] for h in halves)))
        a, b, a_ends, b_ends = np.array(a)[1:], np.array(b)[1:], a_ends[1:], b_ends[1:]
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        n_a, n_b = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        word_end = np.cumsum([len(w) if w.isascii() else len(w.encode()) for w in words]) + 1
        last = np.searchsorted(cuts, word_end)  # group at the end of each word
        upto = np.cumsum([n_a, n_b, np.ones_like(n_a), n_a * n_b], axis=1)[:, last]
        totals = np.diff(upto, axis=1, prepend=0).T
        # Tokens in the order of their groups, each with the mark that follows it.
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        ids, side = np.concatenate([a, b])[order], (order >= len(a)).astype(np.int64)
        group = np.concatenate([a_group, b_group])[order]
        ends_side = np.append((side[1:] != side[:-1]) | (group[1:] != group[:-1]), True)
        written = list(map(self.written.__getitem__, (3 * ids + np.where(ends_side, 1 + side, 0)).tolist()))
        end = np.cumsum(totals[:, 0] + totals[:, 1]).tolist()
        groups = ["".join(written[i:j])[:-1] for i, j in zip([0, *end], end)]
        # Every id of a group with every one of the other side, repeated ones once with their times.
        (ga, a, times_a), (gb, b, times_b) = (_counted(g, x, np.ones(len(x), np.int64)) for g, x in ((a_group, a), (b_group, b)))
        n, first = np.bincount(gb, minlength=len(cuts)), np.searchsorted(gb, np.arange(len(cuts)))
        left = np.repeat(np.arange(len(a)), n[ga])
        right = _ranges(first[ga], n[ga])
        width = len(self.b_bytes)
        word, pair, times = _counted(np.searchsorted(last, ga[left]), a[left] * width + b[right], times_a[left] * times_b[right])
        return groups, totals, np.bincount(word, minlength=len(words)), np.stack([pair // width, pair % width, times], axis=1)

    def _learn(self, words: list[str]) -> None:
        # White space at the end of a text is cut otherwise than before a word.
        alone = [[w] for w in words if w[-1].isspace()]
        joined = [w for w in words if not w[-1].isspace()]
        for part in alone + [joined[i:i + 10_000] for i in range(0, len(joined), 10_000)]:
            groups, totals, n_pairs, pairs = self._aligned(part)
            self.number.update(zip(part, range(len(self.groups), len(self.groups) + len(part))))
            self.groups += groups
            self.totals = np.concatenate([self.totals, totals])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(n_pairs)])
            self.links = np.concatenate([self.links, pairs])
            self.documents = np.append(self.documents, np.zeros(len(part), np.int64))
            self.held += sum(map(len, part)) + 30 * len(part)

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """One row for each text; one that a vocabulary changes, or without
        characters, has no tokens."""
        if self.held > self.cached_characters:
            self._make_room()
        parts = [self.words(" " + t) if t else [] for t in texts]
        self._learn(sorted(set().union(*parts) - self.number.keys()))
        parts = [list(map(self.number.__getitem__, p)) for p in parts]
        groups = [";".join(g) if None not in (g := list(map(self.groups.__getitem__, p))) else "" for p in parts]
        parts = [p if g else [] for p, g in zip(parts, groups)]
        sizes = np.array([len(p) for p in parts])
        words = np.array([w for p in parts for w in p], np.int64)
        doc = np.repeat(np.arange(len(texts)), sizes)
        totals = np.zeros((len(texts), 4), np.int64)
        filled = np.flatnonzero(sizes)
        if len(filled):
            totals[filled] = np.add.reduceat(self.totals[words], (np.cumsum(sizes) - sizes)[filled])
        doc, words, times = _counted(doc, words, np.ones(len(words), np.int64))
        self.documents += np.bincount(words, minlength=len(self.documents))
        n = self.first[words + 1] - self.first[words]
        found, width = self.links[_ranges(self.first[words], n)], len(self.b_bytes)
        doc, pair, times = _counted(np.repeat(doc, n), found[:, 0] * width + found[:, 1], np.repeat(times, n) * found[:, 2])
        starts = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
        links = pa.StructArray.from_arrays([pa.array((pair // width).astype(np.int32)), pa.array((pair % width).astype(np.int32)), pa.array(times)], fields=list(_LINK))
        return pa.RecordBatch.from_arrays([*map(pa.array, np.ascontiguousarray(totals.T)), pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(starts), links)],
                                          ["n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``n`` numbers from each ``first`` on, one after the other."""
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


def _counted(doc: np.ndarray, value: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values of each document with their summed times."""
    if not len(doc):
        return doc, value, times
    width = int(value.max()) + 1
    key = doc * width + value
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return key[first] // width, key[first] % width, np.add.reduceat(times[order], first)


@lru_cache(maxsize=1)
def _shared_aligner(definition: str, model: bytes) -> TokenAligner:
    """One aligner per worker process, kept between tasks."""
    return TokenAligner(definition, model)


def align_tokens(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_a, n_b, n_groups, n_links, groups, links`` of every row.

    ``groups`` lists the ids of both vocabularies, such as ``a1,a2|b1;a3|b2,b3``;
    ``links`` counts each linked pair of ids.  Both encode the text behind one
    blank.  A null or empty text has no tokens, nor has one that a vocabulary
    can't give back byte by byte.  The vocabularies default to
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.
    """
    with open(byte_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    with open(piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        sent = docs.sparkSession.sparkContext.broadcast((definition, f.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _shared_aligner(*sent.value)
        for batch in batches:
            upto = np.cumsum(np.array([1 + len(t.as_py() or "") for t in batch.column(1)], np.int64))
            start = 0
            while start < batch.num_rows:
                end = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + BATCH_CHARACTERS)))
                part = batch.slice(start, end - start)
                found = aligner.align(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *found.columns], ["id", *found.schema.names])
                start = end

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, {_SCHEMA}").withColumnRenamed("id", id_col)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned rows and drop their links.

    A pair's count is the number of rows that hold it.  ``count_sum`` adds up
    the counts of all of a row's links, and ``n_best`` is how many of them
    have the highest count of all pairs with the same first id.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "token-links")
    counts = rows.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count(F.lit(1)).alias("count"))
    # One id has at most as many partners as the other vocabulary has ids.
    best = F.col("count") == F.max("count").over(Window.partitionBy("a"))
    counts = stored(counts.select("a", "b", "count", best.cast("int").alias("best")), "token-link-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = rows.select("_row", F.explode("links").alias("l")).select("_row", "l.*").join(counts, ["a", "b"])
    sums = links.groupBy("_row").agg(F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return rows.drop("links").join(sums, "_row", "left").drop("_row").withColumns({c: F.coalesce(c, zero) for c in ("n_best", "count_sum")})
