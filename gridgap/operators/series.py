"""Yearly series: year grids, gap filling, running totals, prior values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridgap.functions.numbers import growth_pct


def year_grid(keys: DataFrame, start_year: int, end_year: int, max_years: int, name: str = "vintage_year") -> DataFrame:
    """Every key row paired with each year from start_year to end_year.

    At most max_years years. The years are generated on each key row, so the
    grid needs neither a join nor a shuffle; an end before the start gives
    no rows.
    """
    last = min(end_year, start_year + max_years - 1)
    if last < start_year:
        return keys.withColumn(name, F.lit(None).cast("int")).limit(0)
    years = F.sequence(F.lit(start_year), F.lit(last))
    return keys.withColumn(name, F.explode(years)).withColumn(name, F.col(name).cast("int"))


def densify(grid: DataFrame, sparse: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Left-join sparse measures onto a dense grid and fill the gaps with 0."""
    joined = grid.join(sparse.select(*keys, *measures), keys, "left")
    return joined.select(
        *[c for c in grid.columns],
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures],
    )


def running_totals(df: DataFrame, partition: list[str], order: str, measures: dict[str, str]) -> DataFrame:
    """Add cumulative sums (name -> source column) along one ordered window.

    All sums share one window specification, so Spark plans a single sort and
    a single window operator for them.
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({name: F.sum(src).over(w).cast("bigint") for name, src in measures.items()})


def prior_value(value: str, partition: list[str], order: list[Column | str]) -> Column:
    """Previous row's value within the partition (not the previous calendar value)."""
    return F.lag(value).over(Window.partitionBy(*partition).orderBy(*order))


def with_growth(df: DataFrame, value: str, prior_name: str, growth_name: str, partition: list[str], order: list[Column | str]) -> DataFrame:
    """Previous row's value and the percentage growth over it."""
    return df.withColumn(prior_name, prior_value(value, partition, order)).withColumn(
        growth_name, growth_pct(F.col(value), F.col(prior_name))
    )


def latest_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Each key's whole first row by the given ordering (newest first).

    Spark limits each window partition to one row before and after the
    shuffle, so only one row per key and task is exchanged.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
