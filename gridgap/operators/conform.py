"""Conforming feeds to the state dimension.

The dimension holds one row per jurisdiction (states, a district, a
territory), so it is broadcast after its row count has been checked; every
conform is then a map-side hash join with no shuffle of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast without a second thought.
DIMENSION_MAX_ROWS = 10_000

STATE_KEYS = ("state_fips", "state_abbr", "state_name")


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the frame is proven to hold at most max_rows rows.

    The count stops after max_rows + 1 rows. A larger frame is left to the
    planner, which joins it with a shuffle instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def conform_by_abbr(df: DataFrame, dim: DataFrame, code_col: str = "state") -> DataFrame:
    """Inner join on upper(code) = state_abbr, without trimming.

    Unknown, padded and NULL codes are dropped; state keys come from the
    dimension and are added as state_fips, state_abbr, state_name.
    """
    d = dim.select(*[F.col(k).alias(f"_dim_{k}") for k in STATE_KEYS])
    joined = df.join(d, F.upper(df[code_col]) == d["_dim_state_abbr"], "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.col(f"_dim_{k}").alias(k) for k in STATE_KEYS],
    )


def conform_by_key(df: DataFrame, dim: DataFrame, key: str, attrs: tuple[str, ...] = STATE_KEYS) -> DataFrame:
    """Inner join on an exact key; the dimension's attributes replace the feed's."""
    keep = [c for c in df.columns if c == key or c not in attrs]
    return df.select(*keep).join(dim.select(key, *[a for a in attrs if a != key]), key, "inner")


def unmatched_by_abbr(df: DataFrame, dim: DataFrame, code_col: str = "state") -> DataFrame:
    """Rows whose upper(code) matches no state_abbr, NULL codes included."""
    d = dim.select(F.col("state_abbr").alias("_dim_state_abbr"))
    return df.join(d, F.upper(df[code_col]) == d["_dim_state_abbr"], "left_anti")


def enrich(fact: DataFrame, dim: DataFrame, key: str, attrs: tuple[str, ...]) -> DataFrame:
    """Inner join adding dimension attributes (such as census_region) to a fact."""
    return fact.join(dim.select(key, *attrs), key, "inner")
