"""Curated facts: current supply per state and city, the yearly station series
and vehicle adoption per state and year.

Every fact is one aggregate over the conformed stations. Spark runs each as a
partial aggregate before the shuffle, so a state holding a large share of all
stations costs one partial row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap import params
from gridgap.functions.cleaning import normalized_city
from gridgap.functions.numbers import coalesce_zero, guarded_ratio, port_total
from gridgap.operators.conform import STATE_KEYS
from gridgap.operators.series import densify, running_totals, with_growth, year_grid
from gridgap.plans import inputs
from gridgap.plans.staging import conform_registrations, current_stations

K = list(STATE_KEYS)


def _tier_sums(prefix: str = "total_", suffix: str = "_ports") -> list:
    return [
        F.sum(coalesce_zero("ev_level1_evse_num")).cast("bigint").alias(f"{prefix}level1{suffix}"),
        F.sum(coalesce_zero("ev_level2_evse_num")).cast("bigint").alias(f"{prefix}level2{suffix}"),
        F.sum(coalesce_zero("ev_dc_fast_num")).cast("bigint").alias(f"{prefix}dcfast{suffix}"),
        F.sum(port_total()).cast("bigint").alias(f"{prefix}total{suffix}" if prefix == "new_" else "total_ports"),
    ]


def state_supply(stations: DataFrame) -> DataFrame:
    """Current supply per state, all statuses."""
    return stations.groupBy(*K).agg(
        F.count(F.lit(1)).alias("total_stations"),
        F.count_if(F.col("status_code") == "E").alias("stations_open"),
        F.count_if(F.col("status_code") == "P").alias("stations_planned"),
        F.count_if(F.col("status_code") == "T").alias("stations_temporary"),
        F.count_if(F.col("ev_dc_fast_num") > 0).alias("stations_with_dcfast"),
        *_tier_sums(),
        F.count_distinct("ev_network").alias("distinct_networks"),
        F.min("open_date").alias("earliest_station_opened"),
        F.max("open_date").alias("latest_station_opened"),
    )


def with_city(stations: DataFrame) -> DataFrame:
    """Stations with a normalized city; NULL and blank cities are dropped."""
    return stations.withColumn("city", normalized_city("city")).where(F.col("city").isNotNull())


def city_supply(stations: DataFrame) -> DataFrame:
    """Current supply per state and normalized city."""
    return with_city(stations).groupBy(*K, "city").agg(
        F.count(F.lit(1)).alias("total_stations"),
        F.count_if(F.col("status_code") == "E").alias("stations_open"),
        F.count_if(F.col("ev_dc_fast_num") > 0).alias("stations_with_dcfast"),
        *_tier_sums(),
    )


def series_stations(stations: DataFrame) -> DataFrame:
    """Stations that enter the yearly series: dated and open or temporarily closed."""
    return stations.where(F.col("open_date").isNotNull() & F.col("status_code").isin("E", "T"))


NEW_MEASURES = ["new_stations", "new_level1_ports", "new_level2_ports", "new_dcfast_ports", "new_total_ports"]
CUMULATIVE = {m.replace("new_", "cumulative_"): m for m in NEW_MEASURES}


def state_year_series(stations: DataFrame, dim: DataFrame, as_of_year: int) -> DataFrame:
    """Dense series per dimension state and year from 1995 to as_of_year.

    Flows are aggregated first (one row per state and year), then placed on
    the state x year grid, gaps filled with 0, and turned into running totals.
    Stations opened before 1995 or after as_of_year count nowhere.
    """
    start = params.SERIES_START_YEAR
    flows = (
        series_stations(stations)
        .withColumn("vintage_year", F.year("open_date"))
        .where(F.col("vintage_year").between(start, as_of_year))
        .groupBy("state_fips", "vintage_year")
        .agg(F.count(F.lit(1)).alias("new_stations"), *_tier_sums("new_"))
    )
    grid = year_grid(dim.select(*K), start, as_of_year, params.SERIES_MAX_YEARS)
    dense = densify(grid, flows, ["state_fips", "vintage_year"], NEW_MEASURES)
    return running_totals(dense, ["state_fips"], "vintage_year", CUMULATIVE)


def adoption(registrations: DataFrame) -> DataFrame:
    """Vehicle totals, type shares and growth over the state's previous reported row."""
    base = registrations.withColumn("total_ev_count", (F.col("bev_count") + F.col("phev_count")).cast("bigint"))
    base = base.withColumns(
        {
            "bev_share": guarded_ratio("bev_count", "total_ev_count"),
            "phev_share": guarded_ratio("phev_count", "total_ev_count"),
        }
    )
    order = [F.col("registration_year"), F.col("bev_count"), F.col("phev_count")]
    return with_growth(base, "total_ev_count", "prior_year_total", "yoy_growth_pct", ["state_fips"], order)


def fct_stations_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current charging supply per state: counts by status, DC fast coverage, ports, networks, dates."""
    return state_supply(current_stations(inputs.station_records(spark, base_dir), inputs.state_dim(spark, base_dir)))


def fct_stations_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current charging supply per state and city, spellings merged by trim and title case."""
    return city_supply(current_stations(inputs.station_records(spark, base_dir), inputs.state_dim(spark, base_dir)))


def fct_stations_by_state_year(spark: SparkSession, base_dir: str, as_of_year: int = params.AS_OF_YEAR) -> DataFrame:
    """Dense yearly series per state of newly opened stations and ports, with running totals."""
    dim = inputs.state_dim(spark, base_dir)
    stations = current_stations(inputs.station_records(spark, base_dir), dim)
    return state_year_series(stations, dim, as_of_year)


def fct_ev_adoption_by_state_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered vehicles per state and year with totals, shares and growth."""
    regs = conform_registrations(inputs.registrations(spark, base_dir), inputs.state_dim(spark, base_dir))
    return adoption(regs)
