"""Dense, partition-independent row numbers for surrogate keys and positions.

A global ``row_number()`` would pull every row into one task.  Instead rows are
range-partitioned on the sort order and sorted within each range, then
checkpointed to the shared checkpoint folder: range bounds come from a sample,
so the ranged data must be fixed once before it is counted and numbered, and a
reliable checkpoint also survives the loss of an executor.  Each row then gets
``offset(range) + index within range``; the offsets come from a running sum
over the per-range counts, a table with one row per range, which is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(df: DataFrame, order: list[Column], key: str, *, start: int = 0,
                num_ranges: int | None = None) -> DataFrame:
    """Add ``key``: start, start+1, ... in ``order``, which must be unique per row."""
    spark = df.sparkSession
    if num_ranges is None:
        num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(num_ranges, *order).sortWithinPartitions(*order))
    tagged = ranged.withColumn("_row_id", F.monotonically_increasing_id())
    range_id = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    counts = tagged.groupBy(range_id.alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = tagged.join(F.broadcast(offsets), range_id == F.col("_range"), "inner")
    return numbered.withColumn(key, F.col("_offset") + local + F.lit(start)).drop("_row_id", "_range", "_offset")
