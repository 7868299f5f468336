"""Approximate statistics for inputs too large for exact answers.

Distinct counts use HyperLogLog sketches (Spark's DataSketches aggregate)
and quantiles use Spark's percentile approximation; both are merged from per-task partial states, so a
state or network holding a third of all rows never gathers its values in one
task. Heavy-hitter cities come from the exact per-city aggregate, which is
itself a partial aggregate whose size is the number of cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap import params
from gridgap.functions.cleaning import blank_to_null
from gridgap.functions.numbers import port_total
from gridgap.operators.conform import STATE_KEYS
from gridgap.plans import inputs
from gridgap.plans.curated import city_supply
from gridgap.plans.staging import current_stations

K = list(STATE_KEYS)

# log2 of the sketch sizes. Relative standard error is about 1.04 / 2^(k/2):
# 1.6% at 12 for networks per state (allowed 5%), 0.4% at 16 for stations per
# network (allowed 2%). Small groups stay in the sketch's exact list modes.
NETWORK_LG_K = 12
STATION_LG_K = 16
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def _stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_stations(inputs.station_records(spark, base_dir), inputs.state_dim(spark, base_dir))


def approx_distinct_networks_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct charging networks per state."""
    sketch = F.hll_sketch_agg("ev_network", NETWORK_LG_K)
    return _stations(spark, base_dir).groupBy(*K).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("est_networks")
    )


def approx_ports_quantiles_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of ports per current station, per state."""
    q = F.percentile_approx(port_total(), [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _stations(spark, base_dir)
        .groupBy(*K)
        .agg(F.count(F.lit(1)).alias("stations"), q.alias("_q"))
        .select(
            *K,
            "stations",
            F.col("_q")[0].cast("bigint").alias("approx_median_ports"),
            F.col("_q")[1].cast("bigint").alias("approx_p90_ports"),
        )
    )


def approx_top_cities(spark: SparkSession, base_dir: str, k: int = params.TOP_K_HEAVY_HITTER_CITIES) -> DataFrame:
    """The k cities with the most current stations nationally, with their counts.

    The top k are taken with a distributed top-k (each task keeps its best k),
    never by sorting all cities in one task.
    """
    cities = city_supply(_stations(spark, base_dir))
    return (
        cities.orderBy(F.desc("total_stations"), F.asc("city"), F.asc("state_fips"))
        .limit(k)
        .select("state_fips", "city", F.col("total_stations").alias("est_stations"))
    )


def approx_distinct_stations_per_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct stations each network listed across all delivered snapshots."""
    records = inputs.station_records(spark, base_dir)
    electric = records.where((F.col("fuel_type") == "ELEC") & blank_to_null("ev_network").isNotNull())
    sketch = F.hll_sketch_agg("id", STATION_LG_K)
    return electric.groupBy("ev_network").agg(F.hll_sketch_estimate(sketch).cast("double").alias("est_stations"))
