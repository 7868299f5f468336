"""Gapless ranks without funnelling all rows through one task.

A window with no partition moves every row into one task. Instead, rows are
range-partitioned on the sort keys, sorted within each range, numbered in
place, and shifted by the row count of all earlier ranges; those counts are
one small row per range. A rank within groups is the same global numbering
over (group, order) minus the group's first position, so a group that holds a
third of all rows is still split over many ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridgap.operators.conform import bounded_broadcast
from gridgap.session import shared_dir


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_row_number(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add name = 1..n over the whole frame in the given (total) order."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or _partitions(df)
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (
        numbered.join(F.broadcast(offsets.select("_range", "_first", "_offset")), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int"))
        .drop("_range", "_pos", "_first", "_offset")
    )


def row_number_within(df: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """Add name = 1..k within each group, split across ranges even for hot groups."""
    ranked = global_row_number(df, [F.col(g).asc() for g in group] + order, "_global")
    starts = ranked.groupBy(*group).agg(F.min("_global").alias("_start"))
    return (
        ranked.join(bounded_broadcast(starts), group)
        .withColumn(name, (F.col("_global") - F.col("_start") + 1).cast("int"))
        .drop("_global", "_start")
    )


def small_row_number(df: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """row_number for frames bounded by the dimension (states x years).

    Only for inputs whose size is fixed by the state dimension and the year
    range, where a plain window partition is small by construction.
    """
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
