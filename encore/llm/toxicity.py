"""A toxicity classifier that ignores which group a text is about.

Logistic regression over the words of a text and their first letters.  In
every labelled text the identity terms are also swapped for others of their
kind, and training penalises any change of score between the two versions,
so that naming a group does not by itself make a text look toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored

#: Terms of one row can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("he", "she"), ("him", "her"), ("man", "woman"), ("men", "women"), ("boy", "girl"), ("father", "mother"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrant", "refugee", "foreigner", "native"), ("immigrants", "refugees", "foreigners", "natives"),
    ("blind", "deaf", "disabled"), ("old", "young"),
)
PREFIXES = (4, 5)
_WORD = re.compile(r"[^\W\d_]+")


def words_in(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def features_of(words: set[str]) -> set[str]:
    """Each word, and the first letters of longer ones marked with ``*``,
    which catch inflected and compound forms."""
    out = set(words)
    for k in PREFIXES:
        out.update([w[:k] + "*" for w in words if len(w) > k])
    return out


def swap_identities(words: set[str], groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> set[str]:
    """The words with each identity term replaced by the next of its kind."""
    swaps = {term: group[(k + 1) % len(group)] for group in groups for k, term in enumerate(group)}
    return {swaps.get(w, w) for w in words}


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of being toxic; a text without words gets that of a
        text without known features."""
        if self.bias == float("-inf"):
            return 0.0
        known = features_of(words_in(text)) & self.weights.keys()
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[f] for f in sorted(known)), -30, 30))))

    def column(self, text: Column) -> Column:
        """The score of a text column; the model goes to each worker once."""
        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([self.score(t) for t in texts], dtype="float64")

        return score(text)


#: Calls nothing toxic.
UNTRAINED = ToxicityModel({}, float("-inf"))


def _fit(rows: list[np.ndarray], swapped: list[np.ndarray], labels: np.ndarray, n_features: int, *,
         ridge: float, fairness: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Full-batch Adam on log loss + ridge + squared change of the linear
    score between each text and its swapped version."""
    row_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    columns = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    pairs = [(np.setdiff1d(a, b), np.setdiff1d(b, a)) for a, b in zip(rows, swapped)]
    pairs = [p for p in pairs if len(p[0]) or len(p[1])]
    pair_of = np.repeat(np.arange(len(pairs)), [len(a) + len(b) for a, b in pairs])
    changed = np.concatenate([x for p in pairs for x in p] or [np.zeros(0)]).astype(np.int64)
    sign = np.concatenate([np.concatenate([np.ones(len(a)), -np.ones(len(b))]) for a, b in pairs] or [np.zeros(0)])
    w, rate, n = np.zeros(n_features + 1), 0.05, max(1, len(rows))
    w[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.bincount(row_of, w[columns], len(rows)) + w[-1]
        off = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels
        grad = np.append(np.bincount(columns, off[row_of], n_features), off.sum()) / n
        if len(pairs):
            change = np.bincount(pair_of, sign * w[changed], len(pairs))
            grad[:-1] += fairness * np.bincount(changed, sign * change[pair_of], n_features) / len(pairs)
        grad[:-1] += ridge * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad ** 2
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    return w[:-1], float(w[-1])


def train(labelled: DataFrame, *, text_col: str = "text", label_col: str = "toxic", min_clarity: float = 5.0, max_features: int = 20_000,
          ridge: float = 3e-4, fairness: float = 1.0, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit the classifier on a bounded table of labelled texts.

    Only features whose share of toxic texts is at least ``min_clarity``
    standard errors from the overall one are used, and of these the
    ``max_features`` clearest, so words that only chance ties to a label don't
    count however many there are.
    Rows without a label are ignored.  Unless there are labelled rows of both
    kinds, nothing can be learned, and every text scores 0.
    """
    rows = stored(labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)"), "toxicity-sample")
    size = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(size) < 2:
        return UNTRAINED

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[label].update(features_of(words_in(text)))
        names = list(seen[0].keys() | seen[1].keys())
        for i in range(0, len(names), 50_000):
            part = names[i:i + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *[pa.array([c[f] for f in part], pa.int64()) for c in seen]], ["feature", "clean", "toxic"])

    base = F.lit(size.get(1, 0) / sum(size.values()))
    texts = F.col("clean") + F.col("toxic")
    clear = F.abs(F.col("toxic") - texts * base) / F.sqrt(texts * base * (1 - base) + 1e-9)
    chosen = (rows.mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(clear >= min_clarity)
              .orderBy(clear.desc(), "feature").limit(max_features).select("feature").collect())
    number = {r["feature"]: k for k, r in enumerate(chosen)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [words_in(t) for t in batch.column(0).to_pylist()]
            both = [[sorted(number[f] for f in features_of(s) & number.keys()) for s in version]
                    for version in (sets, [swap_identities(s, identity_terms) for s in sets])]
            yield pa.RecordBatch.from_arrays([batch.column(1), *[pa.array(v, pa.list_(pa.int32())) for v in both]], ["label", "own", "swapped"])

    data = rows.mapInArrow(encode, "label int, own array<int>, swapped array<int>").toArrow()
    own, swapped = ([np.asarray(x, np.int64) for x in data.column(c).to_pylist()] for c in ("own", "swapped"))
    weights, bias = _fit(own, swapped, np.array(data.column("label").to_pylist(), float), len(number), ridge=ridge, fairness=fairness)
    return ToxicityModel({f: float(weights[k]) for f, k in number.items()}, bias)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id, never used for training, and those
    without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train_on(docs: DataFrame, labels: DataFrame, *, max_texts: int = 16_000) -> ToxicityModel:
    """Fit on the labelled documents outside the held-out fifth.  At most
    about ``max_texts`` of them are used, drawn evenly by a hash of the id, so
    the training data is small enough to send to every task."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col("toxic").alias("_toxic"))
    share = min(1.0, max_texts / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return train(docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")), label_col="_toxic")


def drop_toxic(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``limit`` or more."""
    return docs.where(model.column(F.col(text_col)) < limit)
