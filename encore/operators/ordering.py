"""Global positions, dense surrogate keys and running totals without a
single-partition window.

``row_number()`` over a window with no ``PARTITION BY`` moves every row into
one task.  Instead the rows are range-partitioned on the sort key, sorted
within each partition, and materialised with a reliable checkpoint (range
bounds are sampled, so a recomputation could cut the data differently).
Each row then gets its position inside its partition, and a tiny table of
per-partition totals -- one row per partition, so its size is bounded by the
partition count -- supplies the offset of every partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.session import checkpoint_root, default_partitions

_PART = "_encore_part"
_LOCAL = "_encore_local"
_OFFSET = "_encore_offset"
_MID = "_encore_mid"
_LOW_BITS = (1 << 33) - 1


def _sort_expr(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def _local_running_total(weight_col: str, out_col: str):
    """Per-partition exclusive running total of an integer weight, carried
    across the Arrow batches of one partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = 0
        for batch in batches:
            weight = pc.fill_null(batch.column(weight_col).cast(pa.int64()), 0)
            before = pc.add(pc.subtract(pc.cumulative_sum(weight), weight), carry)
            carry += pc.sum(weight).as_py() or 0
            yield pa.RecordBatch.from_arrays([*batch.columns, before], names=[*batch.schema.names, out_col])

    return run


def add_positions(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    out_col: str,
    *,
    weight_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the number of rows (or the total of ``weight_col``)
    that come strictly before each row in the order given by ``order_cols``.

    Positions start at 0.  Ties in ``order_cols`` are broken arbitrarily, so
    pass a unique ordering when the result must be reproducible.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or default_partitions(spark)
    order = [_sort_expr(c) for c in order_cols]
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)

    if weight_col is None:
        # monotonically_increasing_id puts the partition index in the upper
        # bits and the row's position inside the partition in the lower 33.
        tagged = ranged.withColumn(_MID, F.monotonically_increasing_id())
        tagged = tagged.withColumns({
            _PART: F.shiftright(F.col(_MID), 33).cast(T.IntegerType()),
            _LOCAL: F.col(_MID).bitwiseAND(F.lit(_LOW_BITS)),
        }).drop(_MID)
        size = F.count(F.lit(1))
    else:
        with_part = ranged.withColumn(_PART, F.spark_partition_id())
        schema = T.StructType(with_part.schema.fields + [T.StructField(_LOCAL, T.LongType())])
        tagged = with_part.mapInArrow(_local_running_total(weight_col, _LOCAL), schema)
        size = F.sum(F.coalesce(F.col(weight_col).cast(T.LongType()), F.lit(0)))

    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy(_PART).agg(size.alias("_n"))
    # One row per partition: a bounded table, safe to order in one task and
    # to broadcast.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(out_col, (F.col(_LOCAL) + F.col(_OFFSET)).cast(T.LongType()))
        .drop(_PART, _LOCAL, _OFFSET)
    )


def with_surrogate_key(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    id_col: str,
    *,
    num_partitions: int | None = None,
) -> DataFrame:
    """Dense ids 1..n in the order of ``order_cols`` (which should be unique),
    placed as the first column."""
    numbered = add_positions(df, order_cols, id_col, num_partitions=num_partitions)
    numbered = numbered.withColumn(id_col, F.col(id_col) + F.lit(1))
    return numbered.select(id_col, *[c for c in df.columns if c != id_col])
