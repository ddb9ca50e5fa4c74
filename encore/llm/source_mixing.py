"""Mixing sources to target weights by entropy balancing.

Among all ways to meet the token targets, entropy balancing takes the one
closest to taking every document once.  A document's rate is then the
exponential of its size times a multiplier of its source, up to the most copies
allowed.  The multipliers solve a convex dual: Newton's method adds up the words
that all documents give at the present rates and corrects them, until each
source meets its target.  Rates are then rounded to whole copies such that each
source still does.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored, with_keys
from encore.operators.ordering import add_positions

NEWTON_STEPS = 60
#: Share of a target by which a source may miss it before rates are rounded.
TOLERANCE = 1e-6
#: Documents of a source whose rates are rounded together, in one task.
ROUNDED_TOGETHER = 2000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("long")


def source_targets(sources: DataFrame, *, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size``.

    The sources in code point order, null last, take the weights in turn and
    divide ``share`` times the total size by them.  No target exceeds ``most``
    times its source's size; what is cut off is divided again by weight.
    """
    if share > most:
        raise ValueError("the sources can't give that much")
    placed = add_positions(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    placed = placed.select("source", "source_size", "n_docs", weight.alias("weight"), (F.col("source_size") * most).alias("cap")).checkpoint()
    total = share * (placed.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("cap") <= level * F.col("weight")
        row = placed.agg(F.sum(F.when(full, F.col("cap")).otherwise(0.0)).alias("given"), F.sum(F.when(~full, F.col("weight")).otherwise(0.0)).alias("weight")).first()
        raised = (total - (row["given"] or 0)) / row["weight"] if row["weight"] else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return placed.select("source", "source_size", "n_docs", F.least("cap", F.col("weight") * level).alias("target"))


def _rate(multiplier: Column, size: Column, most: float) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.least(F.lit(50.0), multiplier * size)))


def balanced_rates(sizes: DataFrame, targets: DataFrame, *, most: float) -> DataFrame:
    """Add ``multiplier`` to a table of ``source, source_size, n_docs,
    target``, such that the documents of ``sizes`` (``source, size``) give their
    source's target.

    Multipliers apply to sizes in units of the source's mean size.  Each Newton
    step is one sum over the distinct sizes of all sources; a step that leaves
    the range known to hold the solution halves that range instead.
    """
    counted = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-distinct-sizes")
    unit = F.col("source_size") / F.col("n_docs")
    state = targets.where("source_size > 0 and target > 0").withColumns({
        "unit": unit, "low": -50 * unit, "high": 50 * unit, "multiplier": F.lit(0.0), "off": F.lit(1.0)}).checkpoint()
    for _ in range(NEWTON_STEPS):
        at = state.select(F.col("source").alias("_source"), "multiplier", "unit")
        x = F.col("size") / F.col("unit")
        rate = _rate(F.col("multiplier"), x, most)
        given = F.col("n") * F.col("size") * rate
        sums = (counted.join(at, F.col("source").eqNullSafe(F.col("_source"))).groupBy("_source")
                .agg(F.sum(given).alias("given"), F.sum(F.when(rate < most, given * x).otherwise(0.0)).alias("slope")))
        step = state.join(sums, F.col("source").eqNullSafe(F.col("_source"))).withColumn("off", F.col("given") / F.col("target") - 1)
        step = step.withColumns({"low": F.when(F.col("off") <= 0, F.col("multiplier")).otherwise(F.col("low")),
                                 "high": F.when(F.col("off") >= 0, F.col("multiplier")).otherwise(F.col("high"))})
        newton = F.col("multiplier") - (F.col("given") - F.col("target")) / F.when(F.col("slope") > 0, F.col("slope"))
        halved = (F.col("low") + F.col("high")) / 2
        moved = F.when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise(halved)
        state = step.withColumn("multiplier", F.when(F.abs("off") < TOLERANCE, F.col("multiplier")).otherwise(moved)).drop("_source", "given", "slope").checkpoint()
        if not state.where((F.abs("off") >= TOLERANCE) & (F.col("high") - F.col("low") > 1e-9)).limit(1).count():
            break
    return state.drop("low", "high", "off")


def _round_group(docs: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each document: the part of the rates that is left over
    is carried from the largest document to the smallest."""
    docs = docs.sort_values(["size", "id", "dealt_by"], ascending=[False, True, True], kind="stable")
    carried, copies = 0.0, []
    for size, rate in zip(docs["size"].tolist(), docs["rate"].tolist()):
        whole = math.floor(rate + 1e-9)
        carried += max(0.0, rate - whole) * size
        more = size > 0 and rate - whole > 1e-9 and carried >= size / 2
        carried -= size * more
        copies.append(whole + more)
    return docs.assign(copies=copies)[["key", "id", "source", "size", "source_size", "target", "copies"]]


def balance_sources(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``id_col, source, size, source_size, target, copies`` of every document.

    Rows without a source form one of their own.  Sizes are in words.  The
    same rows get the same copies in every run; of repeated rows with one id
    some may get a copy more than others.  An empty text is taken once, unless
    its source has no words at all.
    """
    rows = docs.select(F.lit(0).cast("long").alias("key"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    return _balance(rows, weights, share, most).drop("key").withColumnRenamed("id", id_col)


def _balance(docs: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """The copies of ``key, id, source, text`` rows, with their keys."""
    # Rows without an id are told apart by their text.
    dealt_by = F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id"))
    rows = stored(docs.select("key", "id", "source", word_count(F.col("text")).alias("size"), dealt_by.alias("dealt_by")), "mix-sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = source_targets(sources, weights=weights, share=share, most=most).checkpoint()
    solved = balanced_rates(rows, targets, most=most).select(F.col("source").alias("_solved"), "multiplier", "unit")
    rates = targets.join(solved, F.col("source").eqNullSafe(F.col("_solved")), "left").drop("_solved")
    groups = F.ceil(F.col("n_docs") / ROUNDED_TOGETHER)
    # The source table is stored small rows; how large it gets is for Spark to see before it picks the join.
    joined = rows.join(stored(rates, "mix-rates").withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    rate = F.coalesce(_rate(F.col("multiplier"), F.col("size") / F.col("unit"), most), F.lit(0.0)).alias("rate")
    dealt = joined.select("key", "id", "source", "size", "source_size", "target", rate, "dealt_by", F.pmod("dealt_by", groups).alias("part"))
    kind = dict(rows.dtypes)
    schema = f"key long, id {kind['id']}, source {kind['source']}, size long, source_size long, target double, copies long"
    return dealt.groupBy("source", "part").applyInPandas(_round_group, schema)


def mix_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``docs`` with every row as often as the mix takes it.  Each row counts
    for itself, with an id of its own or not."""
    rows = with_keys(docs, "mix-rows")
    row = F.col("row")
    plain = rows.select("key", row[id_col].alias("id"), row[source_col].alias("source"), row[text_col].alias("text"))
    copies = _balance(plain, weights, share, most).select("key", "copies")
    return rows.join(copies, "key").select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")
