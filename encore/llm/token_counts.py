"""Token counts of whole texts without encoding every word again.

SentencePiece BPE vocabularies whose pieces hold blanks only at their start
never join words, so a text has as many tokens as its words have one by one.
The lengths of the commonest words go to all tasks in one small table; other
words are encoded once per worker and then remembered.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK = "▁"  # how the vocabulary writes a blank
_PRETOKEN = re.compile(" +[^ ]*")


@lru_cache(maxsize=2)
def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def pretokens(text: str) -> list[str]:
    """The words of a text, each with the blanks before it but one, which
    encoding adds to any text."""
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [p[1:] for p in _PRETOKEN.findall(" " + text)]
    return text.split(" ") if text else []


def splits_at_blanks(model: bytes) -> bool:
    """Whether no piece holds a blank behind another character."""
    sp = _processor(model)
    return not any(_MARK in sp.id_to_piece(i).lstrip(_MARK) for i in range(sp.get_piece_size()))


class TokenCounter:
    """Counts tokens with the common words' lengths and a cache of others,
    emptied when it holds ``cached_words``."""

    def __init__(self, model: bytes, common: dict[str, int], cached_words: int = 800_000):
        self.sp, self.cached_words = _processor(model), cached_words
        # One blank at the end of a text is a pre-token without letters.
        self.common = common | {"": len(self.sp.encode("a ")) - len(self.sp.encode("a"))}
        self.lengths = dict(self.common)

    def count_all(self, texts: list[str | None]) -> list[int]:
        parts = [pretokens(t) if t and _MARK not in t else [] for t in texts]
        if len(self.lengths) > self.cached_words + len(self.common):
            self.lengths = dict(self.common)
        missing = [w for w in set().union(*parts) if w not in self.lengths]
        for word, ids in zip(missing, self.sp.encode(missing, num_threads=1)):
            self.lengths[word] = len(ids)
        return [len(self.sp.encode(t)) if t and _MARK in t else sum(map(self.lengths.__getitem__, p)) for t, p in zip(texts, parts)]


def common_pretokens(docs: DataFrame, text_col: str, size: int) -> list[str]:
    """The commonest pre-tokens of all texts.  Every task passes on only its
    own ``size`` commonest, so what moves is bounded by the number of tasks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(pretokens(text or ""))
            if len(seen) > 50 * size:
                seen = Counter(dict(seen.most_common(10 * size)))
        top = seen.most_common(size)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    found = docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in found.orderBy(F.desc("n"), "word").limit(size).collect()]


def token_count_column(docs: DataFrame, model_file: str, *, text_col: str = "text", common_words: int = 8192) -> Column:
    """A column with the number of tokens of ``text_col``, without begin and
    end marks.  A null or empty text has none."""
    with open(model_file, "rb") as f:
        model = f.read()
    if not splits_at_blanks(model):
        raise ValueError(f"{model_file} has pieces that span words, so word lengths don't add up")
    words = common_pretokens(docs, text_col, common_words)
    lengths = dict(zip(words, map(len, _processor(model).encode(words, num_threads=1)))) if words else {}
    sent = docs.sparkSession.sparkContext.broadcast((model, lengths))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(*sent.value)
        for texts in batches:
            yield pd.Series([n for i in range(0, len(texts), 256) for n in counter.count_all(texts[i:i + 256].tolist())], dtype="int64")

    return count(F.col(text_col))


def token_counts(docs: DataFrame, model_file: str | None = None, *, limit: int = 4096) -> DataFrame:
    """Bytes and tokens per document, and whether it has more tokens than
    ``limit``.  The vocabulary defaults to ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count_column(docs, model_file).alias("n_tokens"))
    return counted.select("*", (F.col("n_tokens") > limit).alias("over_limit"))
