"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most ``max_distance`` bits are linked.  The
search follows the generalised pigeonhole principle: the 64 bits are split
into partitions, each with a threshold of its own, such that two linked
fingerprints must come within the threshold in at least one partition.
Correlated bits share a partition, and the thresholds are the cheapest that
dynamic programming finds for the collision counts of the data at hand.

No step lists the pairs of a group.  Probing only asks whether a fingerprint
has *any* partner within a partition's threshold; verification sends each
remaining fingerprint to the points halfway to its possible partners, where
at most a ball's worth of distinct fingerprints can meet.  Thousands of near
copies therefore cost no more than as many unrelated documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.storage import stored, with_keys

BITS = 64
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def simhash(text: str | None, words_per_shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text: majority vote of the XXH64 (seed 42)
    bits of its lower-cased word shingles, repeats included.  Shorter texts
    are one shingle; a text without words (or null) is 0."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64, len(words) - k + 1)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def simhash_column(text: Column, words_per_shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words_per_shingle) for t in texts], dtype="int64")

    return fingerprint(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _flips(bits: Sequence[int], most: int) -> list[int]:
    """Every mask that sets at most ``most`` of the given bits."""
    return [_signed(sum(1 << b for b in c)) for k in range(most + 1) for c in combinations(bits, k)]


def _bit_counts(prints: DataFrame) -> np.ndarray:
    """How often each two bits are set together, over all fingerprints; a
    bit's own count is on the diagonal."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            x = np.ascontiguousarray(batch.column(0).to_numpy().astype(">i8")).view(np.uint8)
            x = np.unpackbits(x).reshape(-1, BITS)[:, ::-1].astype(np.float32)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["cell", "n"])

    sums = prints.select("fp").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(BITS * BITS)
    for cell, n in sums.collect():  # always BITS * BITS cells
        out[cell] = n
    return out.reshape(BITS, BITS)


def group_bits(affinity: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal partitions so that correlated bits meet:
    each starts with the closest free bits and takes on the free bit that is
    closest to those it has."""
    free, groups = set(range(BITS)), []
    for part in range(parts):
        size = len(free) // (parts - part)
        order = sorted(free)
        sub = affinity[np.ix_(order, order)].copy()
        np.fill_diagonal(sub, -np.inf)
        group = [order[int(np.argmax(sub.max(axis=1)))]]
        while len(group) < size:
            rest = sorted(free - set(group))
            group.append(rest[int(np.argmax(affinity[np.ix_(rest, group)].sum(axis=1)))])
        groups.append(sorted(group))
        free -= set(group)
    return groups


def allocate_thresholds(costs: Sequence[Sequence[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds whose sum is ``total``; ``costs[i][t + 1]`` is
    what threshold ``t`` costs in partition ``i``, and -1 skips it."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, extra in enumerate(row, start=-1):
                if used + t not in step or cost + extra < step[used + t][0]:
                    step[used + t] = (cost + extra, [*chosen, t])
        best = step
    return best[total]


def plan_partitions(prints: DataFrame, n: int, max_distance: int, together: np.ndarray) -> list[tuple[list[int], int]]:
    """Partitions of the bits and their thresholds, for 2 to
    ``max_distance + 1`` partitions, whichever is cheapest.  Bits that were
    ``together`` before are kept apart where possible.

    Exact collisions are counted over all fingerprints; those within more
    bits are projected from how often two fingerprints agree in each bit.
    """
    counts = _bit_counts(prints)
    mean = np.diag(counts) / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    correlation = np.abs((counts / n - np.outer(mean, mean)) / np.outer(spread, spread))
    agree = np.maximum(mean ** 2 + (1 - mean) ** 2, 1e-9)
    layouts = {m: group_bits(correlation - together, m) for m in range(min(2, max_distance + 1), max_distance + 2)}
    keys = [(m, i, _signed(sum(1 << b for b in bits))) for m, groups in layouts.items() for i, bits in enumerate(groups)]
    shared = {(r["m"], r["i"]): (r["rows"] or 0, r["pairs"] or 0) for r in
              prints.select(F.explode(F.array(*[F.struct(F.lit(m).alias("m"), F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(k)).alias("value"))
                                                for m, i, k in keys])).alias("k"))
              .groupBy("k").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("k.m", "k.i").agg(F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("rows"),
                                         F.sum(F.col("n").cast("double") * (F.col("n") - 1)).alias("pairs")).collect()}
    ball = len(_flips(range(BITS), (max_distance + 1) // 2))

    def costs(m: int, i: int, bits: list[int]) -> list[float]:
        rows, pairs = shared[m, i]
        row = [0.0]
        odds = float(((1 - agree[bits]) / agree[bits]).sum())
        # Without collisions to project from, assume independent bits.
        pairs = max(pairs, n * n * float(np.prod(agree[bits])))
        for t in range(max_distance + 1):
            near = rows if t == 0 else min(n, rows + pairs * sum(odds ** k for k in range(1, t + 1)))
            row.append(n * len(_flips(bits, t)) + ball * near)
        return row

    plans = {m: allocate_thresholds([costs(m, i, bits) for i, bits in enumerate(groups)], max_distance - m + 1)
             for m, groups in layouts.items()}
    m = min(plans, key=lambda k: plans[k][0])
    return list(zip(layouts[m], plans[m][1]))


def _probe(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """The fingerprints that have another within the threshold of at least
    one partition."""
    found = []
    for bits, threshold in plan:
        if threshold < 0:
            continue
        value = F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        held = prints.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
        masks = F.array(*[F.lit(x) for x in _flips(bits, threshold)])
        probes = prints.select("fp", "rep", value.alias("own"), F.explode(masks).alias("mask"))
        probes = probes.select("fp", "rep", "own", F.col("own").bitwiseXOR(F.col("mask")).alias("value"))
        found.append(probes.join(held, "value").where((F.col("n") > 1) | (F.col("value") != F.col("own"))).select("fp", "rep"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.distinct()


def _sift(prints: DataFrame, max_distance: int) -> DataFrame:
    """The fingerprints left after probing with one layout of partitions
    after another, until less than half of them drop out.  True partners meet
    in every layout, chance collisions seldom in two."""
    together, left, n = np.zeros((BITS, BITS)), prints, prints.count()
    while n:
        plan = plan_partitions(left, n, max_distance, together)
        for bits, _ in plan:
            together[np.ix_(bits, bits)] += 1
        left = stored(_probe(left, plan), "simhash-probed")
        before, n = n, left.count()
        if 2 * n > before:
            break
    return left


def _links(prints: DataFrame, max_distance: int) -> DataFrame:
    """``rep, head`` links that join all fingerprints within the distance.

    Two fingerprints are within it exactly if some point is within half of it
    (rounded down) of one and half of it (rounded up) of the other.
    """
    near, far = max_distance // 2, (max_distance + 1) // 2
    masks = F.array(*[F.lit(x) for x in _flips(range(BITS), far)])
    points = prints.select("rep", "fp", F.explode(masks).alias("mask"))
    points = points.select("rep", F.col("fp").bitwiseXOR(F.col("mask")).alias("point"), (F.bit_count("mask") <= near).alias("near"))
    met = (points.groupBy("point").agg(F.collect_list("rep").alias("reps"), F.min(F.when(F.col("near"), F.col("rep"))).alias("head"))
           .where((F.size("reps") > 1) & F.col("head").isNotNull()))
    return met.select("head", F.explode("reps").alias("rep")).where(F.col("rep") != F.col("head")).distinct()


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest id reachable over links between
    fingerprints that differ in at most ``max_distance`` bits, the document's
    own id included.  Documents without words have fingerprint 0 and are
    linked like any other; repeated rows are returned as often as they occur;
    a row without an id joins a component but names none.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), simhash_column(F.col(text_col), words_per_shingle).alias("fp")), "simhash")
    # Fingerprints stand for themselves, so that rows without an id link others.
    prints = stored(rows.groupBy("fp").agg(F.min("id").alias("id")).withColumn("rep", F.col("fp")), "simhash-distinct")
    roots = connected_components(_links(_sift(prints.select("fp", "rep"), max_distance), max_distance), "rep", "head")
    placed = stored(prints.join(roots, prints["rep"] == roots["node"], "left").select("fp", "id", F.coalesce("root", "rep").alias("root")), "simhash-roots")
    heads = placed.join(placed.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("fp", "component_id")
    heads = stored(heads, "simhash-components")
    return rows.join(heads, "fp", "left").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                           words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each component: that with the smallest id.
    Rows without an id come last; of those that share one, any may stay."""
    rows = with_keys(docs, "simhash-rows")
    found = near_duplicates(rows.select("key", F.col("row")[text_col].alias("text")), id_col="key", words_per_shingle=words_per_shingle, max_distance=max_distance)
    placed = stored(found.join(rows.select("key", F.col("row")[id_col].alias("id")), "key").select("key", "id", "component_id"), "simhash-placed")
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "key"))["key"]
    kept = placed.groupBy("component_id").agg(first.alias("key")).select("key")
    return rows.join(kept, "key", "left_semi").select("row.*")
