"""Quality rules on repetition, with Zstandard compression as the judge.

Natural text of a given length compresses within a narrow band.  A document
outside the band of its length repeats itself or holds no language at all.
Fixed chunks are judged too, so that a long document cannot hide a stretch of
either kind behind good text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """Ratio of plain to compressed bytes allowed for texts below ``below``
    bytes."""
    below: float
    least: float
    most: float


#: The lower limits lie between what random characters or base64 reach at a
#: length (1.06 at 256 bytes, 1.26 at 1,024, 1.32 from 4,096 on) and what prose
#: does (1.14, 1.47 and 1.84 at least).  Below 192 bytes the two overlap.
DOCUMENT_BANDS = (Band(192, 0.0, 4.0), Band(256, 1.07, 4.0), Band(384, 1.15, 4.0), Band(512, 1.2, 4.0), Band(1024, 1.28, 4.0), Band(2048, 1.4, 4.5),
                  Band(4096, 1.5, 4.5), Band(16384, 1.5, 5.0), Band(float("inf"), 1.5, 6.0))
CHUNK_BYTES = 8192
CHUNK_BAND = Band(CHUNK_BYTES, 1.5, 12.0)
_WHITE = b" \t\n\v\f\r"
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, least_chunk_ratio double, most_chunk_ratio double"


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words covered by windows that occur at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = np.zeros(n, np.uint64)
    for k in range(window):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + (codes[k:k + n] ^ codes[k:k + n] >> np.uint64(29))
    ordered = np.sort(rolled)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(rolled, twice)
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[k:k + n] |= found
    return int(covered.sum())


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """The measures of one text; a null has those of an empty one, whose
    ratios are 1."""
    data = (text or "").encode()
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    ratio = len(data) / len(compressor.compress(data)) if data else 1.0
    # The last chunk ends with the text and may overlap the one before it.
    starts = [*range(0, len(data) - CHUNK_BYTES, CHUNK_BYTES), len(data) - CHUNK_BYTES] if len(data) > CHUNK_BYTES else []
    ratios = [CHUNK_BYTES / len(compressor.compress(data[i:i + CHUNK_BYTES])) for i in starts] or [ratio]
    return (len(words), len(text or "") - len(data) + len(data.translate(None, _WHITE)), len(data) - len(data.translate(None, b"#*$%&|<>")),
            len(lines) - len(set(lines)), repeated_words(words), ratio, min(ratios), max(ratios))


def measures_column(text: Column) -> Column:
    names = [f.split()[0] for f in _MEASURES.split(", ")]

    @F.pandas_udf(_MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=3)
        return pd.DataFrame([measure(t, compressor) for t in texts], columns=names)

    return measures(text)


def within_bands(n_bytes: Column, measures: Column) -> Column:
    """Whether the document lies in the band of its length and, if it is
    longer than one chunk, each chunk in theirs."""
    whole = F.lit(False)
    for band in reversed(DOCUMENT_BANDS):
        inside = measures["ratio"].between(band.least, band.most)
        whole = inside if band.below == float("inf") else F.when(n_bytes < band.below, inside).otherwise(whole)
    chunks = (measures["least_chunk_ratio"] >= CHUNK_BAND.least) & (measures["most_chunk_ratio"] <= CHUNK_BAND.most)
    return whole & ((n_bytes <= CHUNK_BYTES) | chunks)


def judge_quality(docs: DataFrame, *, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is
    kept: it has enough words, few of them repeat in the same order, and it
    compresses like text."""
    m = F.col("m")
    judged = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"), measures_column(F.col("text")).alias("m"))
    failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
    return judged.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                         failed.alias("base_failed"), (~failed & within_bands(F.col("bytes"), m)).alias("kept"), F.round(m["ratio"], 4).alias("ratio"))
