"""Conformed staging models: stations, population and registrations.

Each is a lazy view over the landed data: the feed is typed and joined to the
state dimension, and rows the dimension does not know are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap import params
from gridgap.operators.conform import conform_by_abbr, conform_by_key
from gridgap.plans import inputs
from gridgap.sources.population import newest_valid_payload, payload_rows
from gridgap.sources.stations import in_scope, newest_snapshot, typed_stations

STG_STATIONS_COLUMNS = (
    "station_id",
    "state_fips",
    "state_abbr",
    "state_name",
    "station_name",
    "street_address",
    "city",
    "zip",
    "latitude",
    "longitude",
    "ev_level1_evse_num",
    "ev_level2_evse_num",
    "ev_dc_fast_num",
    "ev_connector_types",
    "ev_network",
    "ev_pricing",
    "status_code",
    "access_code",
    "facility_type",
    "date_last_confirmed",
    "open_date",
    "updated_at",
)


def current_scoped_records(records: DataFrame) -> DataFrame:
    """Raw records of the newest snapshot that pass the scope rules."""
    return in_scope(newest_snapshot(records))


def conform_stations(typed: DataFrame, dim: DataFrame) -> DataFrame:
    """Typed station records joined to the dimension by upper(state)."""
    conformed = conform_by_abbr(typed, dim, "state")
    return conformed.withColumnRenamed("id", "station_id").select(*STG_STATIONS_COLUMNS)


def current_stations(records: DataFrame, dim: DataFrame) -> DataFrame:
    """In-scope stations of the newest snapshot that the dimension knows."""
    return conform_stations(typed_stations(current_scoped_records(records)), dim)


def stg_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed current stations, one row per in-scope record of the newest snapshot."""
    return current_stations(inputs.station_records(spark, base_dir), inputs.state_dim(spark, base_dir))


def population_rows(payloads: DataFrame, loaded_at: str) -> DataFrame:
    """Rows of the newest valid population response, stamped with vintage and load time."""
    rows = payload_rows(newest_valid_payload(payloads))
    return rows.select(
        "state_fips",
        "state_name",
        "population",
        F.col("vintage").cast("int").alias("acs_year"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
    )


def conform_population(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Population keyed by FIPS code; the name comes from the dimension."""
    return conform_by_key(rows, dim, "state_fips").select(
        "state_fips", "state_abbr", "state_name", "population", "acs_year", "loaded_at"
    )


def stg_population(spark: SparkSession, base_dir: str, loaded_at: str = params.POPULATION_LOADED_AT) -> DataFrame:
    """Conformed population from the newest valid response."""
    rows = population_rows(inputs.population_payloads(spark, base_dir), loaded_at)
    return conform_population(rows, inputs.state_dim(spark, base_dir))


def conform_registrations(regs: DataFrame, dim: DataFrame) -> DataFrame:
    """Registrations whose state name equals a dimension name exactly."""
    return conform_by_key(regs, dim, "state_name").select(
        "state_fips", "state_abbr", "state_name", "registration_year", "bev_count", "phev_count"
    )


def stg_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed vehicle registrations."""
    return conform_registrations(inputs.registrations(spark, base_dir), inputs.state_dim(spark, base_dir))
