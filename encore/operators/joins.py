"""Equi-joins that stay balanced when one key carries a large share of rows.

A many-to-many join on a hot key puts every row of that key, and the whole
product it produces, into one task.  :func:`skew_safe_join` counts both sides
per key (with map-side combine), deals the left rows of every key whose
product passes ``rows_per_task`` into as many pieces as the product needs,
and copies the matching right rows once per piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_root

_PIECE = "_encore_piece"
_PIECES = "_encore_pieces"

#: Joined rows of one key that a single task may produce.
ROWS_PER_TASK = 5_000_000
#: Split keys that are few enough to send to every task.
BROADCAST_KEYS = 100_000
#: Bits (8 MB) that tell most rows without a key in a table from those with one.
KEY_BITS = 1 << 26


def keys_to_split(left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_task: int) -> DataFrame:
    """Keys whose joined rows are too many for one task, with the number of
    pieces to deal their left rows into."""
    a = left.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("_l"))
    b = right.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("_r"))
    pieces = F.least(F.col("_l"), F.ceil(F.col("_l") * F.col("_r") / rows_per_task)).cast("int")
    return a.join(b, list(keys)).select(*keys, pieces.alias(_PIECES)).where(F.col(_PIECES) > 1)


def skew_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left", *,
                   salt_by: Sequence[str], rows_per_task: int = ROWS_PER_TASK, split: DataFrame | None = None) -> DataFrame:
    """Join ``left`` to ``right`` on equal ``keys``, splitting hot keys.

    ``salt_by`` names left columns whose hash spreads a hot key's rows
    (a unique column such as a row id is best); the result is the same as a
    plain join.  ``how`` is ``inner`` or ``left``.  A caller that already has
    the checkpointed :func:`keys_to_split` of both sides passes it as ``split``.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports inner and left joins")
    checkpoint_root(left.sparkSession)
    if split is None:
        split = keys_to_split(left, right, keys, rows_per_task).checkpoint()
    n = split.count()
    if n == 0:
        return left.join(right, list(keys), how)
    if n <= BROADCAST_KEYS:
        split = F.broadcast(split)
    pieces = F.coalesce(_PIECES, F.lit(1))
    dealt = left.join(split, list(keys), "left").withColumn(_PIECE, F.pmod(F.xxhash64(*salt_by), pieces).cast("int")).drop(_PIECES)
    copied = right.join(split, list(keys), "left").withColumn(_PIECE, F.explode(F.sequence(F.lit(0), pieces - 1))).drop(_PIECES)
    return dealt.join(copied, [*keys, _PIECE], how).drop(_PIECE)


def _by_key_bits(df: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may be among ``keys``, and rows whose can't be.

    Each key sets one of ``KEY_BITS`` bits; these go to every task, so no row is
    shuffled to tell the two apart.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(KEY_BITS))
    bits = keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    marked = df.join(F.broadcast(bits), F.bitmap_bucket_number(bit) == F.col("_bucket"), "left")
    marked = marked.withColumn("_may_be", F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)))
    return marked.where("_may_be").select(*df.columns), marked.where("NOT _may_be").select(*df.columns)


def may_match(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """All rows of ``df`` whose ``column`` occurs in ``keys``, and few others;
    none is shuffled to find them."""
    return _by_key_bits(df, keys, column)[0]


def sparse_left_join(left: DataFrame, right: DataFrame, key: str, *, salt_by: Sequence[str], split: DataFrame) -> DataFrame:
    """:func:`skew_safe_join` for a ``left`` of which most rows have no match:
    these stay where they are."""
    matching, others = _by_key_bits(left, right, key)
    return skew_safe_join(matching, right, [key], "left", salt_by=salt_by, split=split).unionByName(others, allowMissingColumns=True)


def with_keys_in(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` occurs in ``keys``: a semi join that
    shuffles hardly more rows than it keeps."""
    return _by_key_bits(df, keys, column)[0].join(keys, column, "left_semi")


def without_keys_in(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` doesn't occur in ``keys``: an anti join
    that leaves nearly all rows where they are if the keys are few."""
    may_be, others = _by_key_bits(df, keys, column)
    return others.unionByName(may_be.join(keys, column, "left_anti"))


def lookup_key(
    facts: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
    id_col: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Resolve a natural key to a surrogate id with a left join; a miss gives
    a null id.  ``on`` pairs fact columns with dimension columns."""
    d = dim.select(id_col, *[F.col(dc).alias(f"_dim_{dc}") for _, dc in on])
    conds: list[Column] = []
    for fc, dc in on:
        left, right = facts[fc], d[f"_dim_{dc}"]
        conds.append(left.eqNullSafe(right) if null_safe else left == right)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return facts.join(d, cond, "left").drop(*[f"_dim_{dc}" for _, dc in on])
