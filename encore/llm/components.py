"""Connected components of a link table, without gathering a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_root


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
    return row["n"], row["h"] or 0


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, root`` for every node that has a link to another one, where
    ``root`` is the smallest node reachable from it.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to the smallest neighbour.  Both
    need only a minimum per node (combined before the shuffle) and a join, so
    a component never has to fit into one task, and chains shorten
    exponentially.  Null ends, self-links and repeated links are ignored.
    """
    checkpoint_root(links.sparkSession)
    u, v = F.col(left), F.col(right)
    edges = (links.where(u.isNotNull() & v.isNotNull() & (u != v))
             .select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct().checkpoint())
    state = _fingerprint(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct().checkpoint()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                                  F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.u", "e.v").where(F.col("u") != F.col("v")))
        edges = small.distinct().checkpoint()
        before, state = state, _fingerprint(edges)
        if before == state:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
