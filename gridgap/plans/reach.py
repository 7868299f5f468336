"""How far charging stations lie from fast charging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap.functions.cleaning import normalized_city
from gridgap.operators.conform import STATE_KEYS
from gridgap.operators.nearest import nearest_distance, valid_position
from gridgap.plans.staging import stg_stations


def distance_by_city(stations: DataFrame) -> DataFrame:
    """Least, mean and greatest distance of each city's stations to the nearest open DC fast station."""
    placed = stations.where(valid_position("latitude", "longitude"))
    fast = placed.where("status_code = 'E' AND ev_dc_fast_num > 0")
    # One row per place and city; repeated stations weigh by their number.
    cities = (
        placed.select(*STATE_KEYS, normalized_city("city").alias("city"), "latitude", "longitude")
        .where("city IS NOT NULL")
        .groupBy(*STATE_KEYS, "city", "latitude", "longitude")
        .agg(F.count("*").alias("n"))
    )
    measured = cities.join(nearest_distance(cities, fast), ["latitude", "longitude"], "left")
    return measured.groupBy(*STATE_KEYS, "city").agg(
        F.sum("n").alias("stations"),
        F.min("km").alias("nearest_km"),
        (F.sum(F.col("km") * F.col("n")) / F.sum("n")).alias("mean_km"),
        F.max("km").alias("farthest_km"),
    )


def fast_charging_distance_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each city's charging stations lie from the nearest open DC fast station."""
    return distance_by_city(stg_stations(spark, base_dir))
