"""Order-dependent helpers that stay parallel when one device holds most of the rows.

A plain ``lag(...).over(partitionBy(device).orderBy(time))`` puts every row of a device into
one task. When one device holds a third of a huge table that task is the whole job. The
helpers here split each device's timeline into chunks (a day by default), work inside each
chunk in parallel, and repair the chunk borders from a small per-chunk summary (one row per
device and chunk), which is the only thing that crosses chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import stored


def running_flag_index(df: DataFrame, flag: Column | str, order: Sequence[str],
                       chunk: Column, out: str = "group_id") -> DataFrame:
    """Number rows into groups: a new group starts at each row whose ``flag`` is true.

    ``out`` is the count of flagged rows up to and including the row in ``order``, computed
    as a per-chunk running count plus the flagged rows of all earlier chunks, so no single
    task sees every row.
    """
    flag_col = F.col(flag) if isinstance(flag, str) else flag
    staged = df.withColumn("_chunk", chunk).withColumn("_flag", flag_col.cast("int"))
    inner = (Window.partitionBy("_chunk").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = staged.withColumn("_local", F.sum("_flag").over(inner))
    per_chunk = staged.groupBy("_chunk").agg(F.sum("_flag").alias("_n"))
    # One row per chunk: a running total over a table whose size is the number of chunks.
    before = (Window.orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_chunk.select("_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0))
                               .alias("_offset"))
    return (staged.join(offsets, "_chunk", "left")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_chunk", "_flag", "_local", "_offset"))


def ranked(df: DataFrame, partition: str, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Number the rows of each ``partition`` from 1 in ``order``, without one task seeing all of them.

    Rows are sorted into ranges and written; each range is numbered apart, after the rows of the partition
    in earlier ranges, which are counted first.
    """
    ranges = stored(df.repartitionByRange(partition, *order).withColumn("_range", F.spark_partition_id()), "ranked")
    earlier = Window.partitionBy(partition).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy(partition, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        partition, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(partition, "_range").orderBy(*order)
    return (ranges.withColumn("_number", F.row_number().over(inside)).join(before, [partition, "_range"])
            .withColumn(out, (F.col("_before") + F.col("_number")).cast("int"))
            .drop("_range", "_number", "_before"))
