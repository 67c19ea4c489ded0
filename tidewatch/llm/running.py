"""Running totals over groups of any size: no task sorts more than a block of a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of a group that one task sorts, about.
BLOCK_ROWS = 50_000


def fraction(*columns: str | Column) -> Column:
    """A number from 0 up to 1 that follows from the columns' values alone, spread evenly."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def with_running(rows: DataFrame, group: str, block: Column, order: list[str], size: str,
                 before: str = "before", slot: str = "slot") -> DataFrame:
    """Add the sum of ``size`` and the number of rows before each row of its group.

    Rows are ordered by ``block``, a number, and inside a block by ``order``. Totals of blocks are
    added up first, so that only the rows of one block need to meet. Null groups are one group.
    """
    blocks = rows.withColumn("_block", block)
    totals = blocks.groupBy(group, "_block").agg(F.sum(size).alias("_size"),
                                                 F.count(F.lit(1)).alias("_rows"))
    earlier = (Window.partitionBy(group).orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        F.col(group).alias("_group"), F.col("_block").alias("_at"),
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_slot"))
    inside = Window.partitionBy(group, "_block").orderBy(*order)
    local = (blocks.withColumn("_number", F.row_number().over(inside))
             .withColumn("_sum", F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0))))
    return (local.join(offsets, F.col(group).eqNullSafe(F.col("_group"))
                       & (F.col("_block") == F.col("_at")))
            .withColumn(before, F.col("_before") + F.col("_sum") - F.col(size))
            .withColumn(slot, F.col("_slot") + F.col("_number") - 1)
            .drop("_block", "_number", "_sum", "_group", "_at", "_before", "_slot"))
