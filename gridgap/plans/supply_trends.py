"""How charging supply changes: city supply by delivery, connectors by opening year, and energy prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridgap.functions.cleaning import normalized_city
from gridgap.functions.numbers import port_total
from gridgap.functions.time import as_date
from gridgap.operators.conform import STATE_KEYS, conform_by_abbr
from gridgap.plans import inputs
from gridgap.plans.staging import current_scoped_records, current_stations
from gridgap.sources.stations import scope_condition

K = list(STATE_KEYS)
# A dollar amount by the kilowatt-hour, such as "$0.35/kWh" or "$.35 per kWh".
ENERGY_PRICE = r"(?i)\$([0-9]+(?:\.[0-9]+)?|\.[0-9]+) *(?:/|per) *kwh"


def city_supply_by_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-scope stations and ports per city in every delivered snapshot, sound or not."""
    scoped = inputs.station_records(spark, base_dir).where(scope_condition())
    conformed = conform_by_abbr(
        scoped.select("feed_token", "state", normalized_city("city").alias("city"), port_total().alias("ports")).where("city IS NOT NULL"),
        inputs.state_dim(spark, base_dir),
        "state",
    )
    return conformed.groupBy("feed_token", *K, "city").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("ports").cast("bigint").alias("total_ports")
    )


def connector_mix_by_open_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each connector type among the stations opened per state and year.

    A station counts once for each type it offers, and once under no type for
    the year's total, so one aggregation gives both.
    """
    opened = current_scoped_records(inputs.station_records(spark, base_dir)).where(F.col("status_code").isin("E", "T"))
    named = F.array_distinct(F.filter("ev_connector_types", lambda kind: kind.isNotNull() & (kind != "")))
    no_type = F.array(F.lit(None).cast("string"))
    by_type = opened.select(
        "state", F.year(as_date("open_date")).alias("open_year"), F.concat(no_type, F.coalesce(named, F.array().cast("array<string>"))).alias("kinds")
    ).where("open_year IS NOT NULL")
    counts = (
        conform_by_abbr(by_type, inputs.state_dim(spark, base_dir), "state")
        .select(*K, "open_year", F.explode("kinds").alias("connector_type"))
        .groupBy(*K, "open_year", "connector_type")
        .agg(F.count(F.lit(1)).alias("stations"))
    )
    year_total = F.max(F.when(F.col("connector_type").isNull(), F.col("stations"))).over(Window.partitionBy("state_fips", "open_year"))
    return (
        counts.withColumn("opened_stations", year_total)
        .where("connector_type IS NOT NULL")
        .withColumn("share", F.col("stations") / F.col("opened_stations"))
    )


def energy_price_by_state_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median of the lowest and of the highest price a kilowatt-hour that stations name, per state and network.

    The median is a price that some station names: the smallest that at least
    half of the priced stations don't exceed.
    """
    stations = current_stations(inputs.station_records(spark, base_dir), inputs.state_dim(spark, base_dir))
    prices = F.regexp_extract_all("ev_pricing", F.lit(ENERGY_PRICE), F.lit(1)).cast("array<double>")
    return (
        stations.select(*K, "ev_network", prices.alias("prices"))
        .select(*K, "ev_network", F.array_min("prices").alias("low"), F.array_max("prices").alias("high"))
        .groupBy(*K, "ev_network")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.count("low").alias("priced_stations"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY low)").alias("median_low"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY high)").alias("median_high"),
        )
        .where("priced_stations > 0")
    )
