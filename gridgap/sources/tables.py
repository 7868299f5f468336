"""Landed tables, one Parquet dataset per name below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATION_RECORDS = "station_records"
FEED_ENVELOPES = "feed_envelopes"
FEED_POLLS = "feed_polls"
POPULATION_PAYLOADS = "population_payloads"
EV_REGISTRATIONS = "ev_registrations"
STATE_DIM = "state_dim"
STATION_PAGES = "station_pages"
FEED_MANIFESTS = "feed_manifests"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landed table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def require_columns(df: DataFrame, names: list[str] | tuple[str, ...], what: str) -> None:
    """Fail fast when a required field is missing from a delivery."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required fields: {', '.join(missing)}")
