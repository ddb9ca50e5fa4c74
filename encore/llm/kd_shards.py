"""Sharding by a k-d tree over document metadata.

The documents are split at the weighted median of the metadata dimension
along which they spread widest, and each half again, until a shard holds the
target number of bytes.  Documents that are alike in length, origin and
language thus lie together, in shards of equal size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.llm.storage import stored
from encore.operators.ordering import add_positions

#: Equal texts stay together up to this share of a shard; a larger group is
#: dealt out in pieces of that size.
WHOLE_GROUP_SHARE = 0.03
_DIMENSIONS = ("length", "origin", "language", "age")
_STEP_BITS = 12
_KEY_BITS = 60


@dataclass
class _Node:
    leaves: int
    first_leaf: int
    inside: Column = field(default_factory=lambda: F.lit(True))


def _as_number(text: Column) -> Column:
    """A number that orders texts by their first six bytes."""
    return F.coalesce(F.conv(F.rpad(F.hex(F.substring(text.cast("string").cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double"), F.lit(0.0))


def _points(docs: DataFrame, target: float) -> tuple[DataFrame, DataFrame]:
    """Documents with the number of their point, and the points: one for each
    distinct text, or several where equal texts fill much of a shard."""
    piece = max(1.0, target * WHOLE_GROUP_SHARE)
    # At most total / piece texts can be this heavy, so their table is bounded.
    heavy = docs.groupBy("text_key").agg(F.sum("size").alias("w")).where(F.col("w") > piece).select("text_key", F.ceil(F.col("w") / piece).alias("pieces"))
    docs = docs.join(F.broadcast(heavy), "text_key", "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("id", "size"), F.col("pieces")), F.lit(0)).cast("long")).drop("pieces")
    points = docs.groupBy("text_key", "piece").agg(
        F.sum("size").alias("weight"), F.log2(F.first("size")).alias("length"), _as_number(F.min("source")).alias("origin"),
        _as_number(F.min("lang")).alias("language"), F.coalesce(F.min("id").cast("double"), F.lit(0.0)).alias("age"))
    return docs, points


def _scaled(points: DataFrame) -> DataFrame:
    """Each dimension from 0 to 1, and as a whole number that also holds a
    hash, so that any two points can be told apart by any dimension."""
    ends = points.agg(*[f(d).alias(f"{n}_{d}") for d in _DIMENSIONS for n, f in (("lo", F.min), ("hi", F.max))]).first()
    tie = F.pmod(F.xxhash64("text_key", "piece"), F.lit(1 << 30))
    out = {}
    for d in _DIMENSIONS:
        lo, hi = ends[f"lo_{d}"] or 0.0, ends[f"hi_{d}"] or 0.0
        out[d] = (F.col(d) - lo) / (hi - lo) if hi > lo else F.lit(0.0)
    scaled = points.select("text_key", "piece", "weight", *[c.alias(d) for d, c in out.items()])
    keys = [(F.floor(F.col(d) * ((1 << 30) - 1)) * (1 << 30) + tie).cast("long").alias(f"key_{d}") for d in _DIMENSIONS]
    return scaled.select("*", *keys)


def _number_of(nodes: list[_Node]) -> Column:
    out = F.lit(None).cast("int")
    for k, node in enumerate(nodes):
        out = F.when(node.inside, k).otherwise(out)
    return out


def _medians(points: DataFrame, nodes: list[_Node], widest: list[str], totals: list[int]) -> list[int]:
    """For each node, the key below which the first half of its leaves lies.
    Weights are summed by the leading bits of the keys, then, within the
    range where the median falls, by the next bits, until that range weighs
    next to nothing."""
    keyed = points.withColumn("node", _number_of(nodes)).where("node is not null")
    keyed = keyed.select("node", "weight", F.element_at(F.array(*[F.col(f"key_{d}") for d in widest]), F.col("node") + 1).alias("key"))
    cuts = [0] * len(nodes)
    wanted = [totals[k] * (n.leaves // 2) / n.leaves for k, n in enumerate(nodes)]
    open_nodes = set(range(len(nodes)))
    for shift in range(_KEY_BITS - _STEP_BITS, -1, -_STEP_BITS):
        if not open_nodes:
            break
        inside = F.lit(False)
        for k in open_nodes:
            width = shift + _STEP_BITS
            inside = inside | ((F.col("node") == k) & (F.shiftright("key", width) == cuts[k] >> width))
        sums = keyed.where(inside).groupBy("node", F.shiftright("key", shift).alias("range")).agg(F.sum("weight").alias("weight"))
        # At most 2 ** _STEP_BITS ranges per node.
        upto = F.sum("weight").over(Window.partitionBy("node").orderBy("range"))
        goal = F.element_at(F.array(*[F.lit(float(w)) for w in wanted]), F.col("node") + 1)
        found = sums.withColumn("upto", upto).where(F.col("upto") >= goal).groupBy("node").agg(F.min(F.struct("range", "upto", "weight")).alias("r"))
        for row in found.collect():
            k, r = row["node"], row["r"]
            wanted[k] -= r["upto"] - r["weight"]
            cuts[k] = r["range"] << shift
            if shift == 0 or r["weight"] < totals[k] / nodes[k].leaves * 1e-4:
                cuts[k] += (wanted[k] > r["weight"] / 2) << shift
                open_nodes.discard(k)
    return cuts


def _leaves(points: DataFrame, n_shards: int) -> Column:
    """The shard of a point, as an expression on its dimensions."""
    nodes, done = [_Node(n_shards, 0)], []
    while True:
        done += [n for n in nodes if n.leaves == 1]
        nodes = [n for n in nodes if n.leaves > 1]
        if not nodes:
            break
        spread = [(F.max(d) - F.min(d)).alias(d) for d in _DIMENSIONS]
        rows = {r["node"]: r for r in points.withColumn("node", _number_of(nodes)).where("node is not null").groupBy("node").agg(F.sum("weight").alias("w"), *spread).collect()}
        widest = [max(_DIMENSIONS, key=lambda d: rows[k][d] if k in rows else 0) for k in range(len(nodes))]
        cuts = _medians(points, nodes, widest, [rows[k]["w"] if k in rows else 0 for k in range(len(nodes))])
        halves = []
        for node, d, cut in zip(nodes, widest, cuts):
            low, half = F.col(f"key_{d}") < cut, node.leaves // 2
            halves += [_Node(half, node.first_leaf, node.inside & low), _Node(node.leaves - half, node.first_leaf + half, node.inside & ~low)]
        nodes = halves
    out = F.lit(0)
    for node in done:
        out = F.when(node.inside, node.first_leaf).otherwise(out)
    return out


def shard_documents(docs: DataFrame, *, n_shards: int | None = None, target_bytes: int = 256 << 20) -> DataFrame:
    """Shard and place of every document: ``doc_id, size, text_crc32, shard,
    slot``.

    Takes ``n_shards``, or as many as leave ``target_bytes`` to each.  A size
    is the UTF-8 length plus 1; null texts count as empty.  Equal texts share
    a shard unless together they would fill much of it.  ``slot`` numbers a
    shard's documents from 0 by id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(F.col("doc_id").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.xxhash64(text).alias("text_key"), "source", "lang"), "kd-documents")
    total = rows.agg(F.sum("size")).first()[0] or 0
    n_shards = n_shards or max(1, math.ceil(total / target_bytes))
    placed, points = _points(rows, total / n_shards)
    points = stored(_scaled(stored(points, "kd-points")), "kd-keys")
    shards = stored(points.select("text_key", "piece", _leaves(points, n_shards).cast("int").alias("shard")), "kd-shards")
    placed = placed.join(shards, ["text_key", "piece"]).select("id", "size", "text_crc32", "shard")
    ordered = add_positions(placed, ["shard", "id"], "place")
    sizes = shards.select("shard").distinct().join(placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")), "shard")
    # One row per shard.
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("shard", before.alias("first"))
    return ordered.join(F.broadcast(starts), "shard").select(
        F.col("id").alias("doc_id"), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).cast("long").alias("slot"))
