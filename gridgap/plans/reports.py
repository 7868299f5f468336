"""Reports over the conformed data: coverage gaps, supply mixes, distributions,
rankings and national and regional roll-ups.

All per-state reports aggregate the current stations once; hot states and
cities are absorbed by Spark's partial aggregation before any shuffle. Shares
of a state's total are computed on the aggregated rows, which number at most
one per state and sub-key.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridgap import params
from gridgap.functions.cleaning import normalized_city, pricing_class, zip5
from gridgap.functions.numbers import coalesce_zero, growth_pct, guarded_ratio, port_total
from gridgap.operators.conform import STATE_KEYS, conform_by_abbr, unmatched_by_abbr
from gridgap.operators.ranking import small_row_number
from gridgap.plans import inputs
from gridgap.plans.analytics import mart_ev_growth_trends, mart_state_ev_overview, national_order, state_order
from gridgap.plans.curated import (
    adoption,
    city_supply,
    fct_stations_by_state_year,
    series_stations,
)
from gridgap.plans.staging import conform_registrations, current_scoped_records, current_stations
from gridgap.sources.population import newest_valid_payload, payload_rows

K = list(STATE_KEYS)


def _stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_stations(inputs.station_records(spark, base_dir), inputs.state_dim(spark, base_dir))


def _share_of_state(df: DataFrame, count_col: str, name: str = "share") -> DataFrame:
    """count / the state's total over the aggregated rows (one per state and sub-key)."""
    total = F.sum(count_col).over(Window.partitionBy("state_fips"))
    return df.withColumn(name, F.col(count_col).cast("double") / total)


# ---------------------------------------------------------------- coverage gaps


def unlisted_state_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """State codes of current in-scope stations that the dimension join drops, with station counts."""
    scoped = current_scoped_records(inputs.station_records(spark, base_dir))
    dropped = unmatched_by_abbr(scoped, inputs.state_dim(spark, base_dir), "state")
    return dropped.groupBy("state").agg(F.count(F.lit(1)).alias("stations"))


def registration_unmatched_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registration names that match no dimension name exactly, so their vehicles are dropped."""
    regs = inputs.registrations(spark, base_dir)
    dim = inputs.state_dim(spark, base_dir).select("state_name")
    return (
        regs.join(dim, "state_name", "left_anti")
        .groupBy("state_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("registration_year").alias("first_year"),
            F.max("registration_year").alias("last_year"),
            F.sum(F.col("bev_count") + F.col("phev_count")).cast("bigint").alias("total_vehicles"),
        )
    )


def population_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jurisdictions missing from the loaded population response, and codes the dimension lacks."""
    rows = payload_rows(newest_valid_payload(inputs.population_payloads(spark, base_dir))).select("state_fips")
    dim = inputs.state_dim(spark, base_dir).select("state_fips")
    missing = dim.join(rows, "state_fips", "left_anti").withColumn("issue", F.lit("missing"))
    unknown = rows.join(dim, "state_fips", "left_anti").distinct().withColumn("issue", F.lit("unknown"))
    return missing.unionByName(unknown)


# ---------------------------------------------------------------- supply mixes


def network_share_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations per state and network, the network's share of the state and its rank there."""
    counts = _stations(spark, base_dir).groupBy(*K, "ev_network").agg(F.count(F.lit(1)).alias("stations"))
    shared = _share_of_state(counts, "stations").where(F.col("ev_network").isNotNull())
    ranked = small_row_number(shared, ["state_fips"], [F.desc("stations"), F.asc("ev_network")], "network_rank")
    return ranked.select(*K, "ev_network", "stations", "share", "network_rank")


def connector_type_counts_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state and connector type: stations offering it and their DC fast ports."""
    scoped = current_scoped_records(inputs.station_records(spark, base_dir)).select(
        "state", "ev_connector_types", "ev_dc_fast_num"
    )
    conformed = conform_by_abbr(scoped, inputs.state_dim(spark, base_dir), "state")
    kinds = F.array_distinct(F.filter("ev_connector_types", lambda x: x.isNotNull() & (x != "")))
    exploded = conformed.select(*K, "ev_dc_fast_num", F.explode(kinds).alias("connector_type"))
    return exploded.groupBy(*K, "connector_type").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum(coalesce_zero("ev_dc_fast_num")).cast("bigint").alias("dcfast_ports"),
    )


def facility_type_mix_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state and host facility type: stations, ports and share of the state's stations."""
    counts = _stations(spark, base_dir).groupBy(*K, "facility_type").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum(port_total()).cast("bigint").alias("total_ports"),
    )
    return _share_of_state(counts, "stations")


def stations_by_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current supply per state and five-digit postal code."""
    return (
        _stations(spark, base_dir)
        .withColumn("zip5", zip5("zip"))
        .groupBy(*K, "zip5")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.count_if(F.col("ev_dc_fast_num") > 0).alias("stations_with_dcfast"),
            F.sum(port_total()).cast("bigint").alias("total_ports"),
        )
    )


def pricing_free_share_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: stations that are free, post a price or state none, read from free-text pricing."""
    counts = (
        _stations(spark, base_dir)
        .withColumn("pricing_class", pricing_class("ev_pricing"))
        .groupBy(*K, "pricing_class")
        .agg(F.count(F.lit(1)).alias("stations"))
    )
    return _share_of_state(counts, "stations")


def city_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized cities that arrive under several raw spellings, with those spellings.

    Spellings are counted per (state, city, spelling) first, so only distinct
    spellings are gathered per city, however many stations a city has.
    """
    stations = _stations(spark, base_dir).withColumn("normalized", normalized_city("city"))
    spellings = (
        stations.where(F.col("normalized").isNotNull())
        .groupBy(*K, "normalized", "city")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        spellings.groupBy(*K, "normalized")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_list("city")).alias("raw_values"),
            F.sum("n").cast("bigint").alias("stations"),
        )
        .where(F.col("variants") > 1)
        .select(*K, F.col("normalized").alias("city"), "variants", "raw_values", "stations")
    )


# ---------------------------------------------------------------- dates and status


def undated_stations_by_state(spark: SparkSession, base_dir: str, as_of_year: int = params.AS_OF_YEAR) -> DataFrame:
    """Per state: current stations that fall outside the yearly series, by reason."""
    year = F.year("open_date")
    start = params.SERIES_START_YEAR
    return (
        _stations(spark, base_dir)
        .groupBy(*K)
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.count_if(F.col("open_date").isNull()).alias("undated"),
            F.count_if(year < start).alias("before_1995"),
            F.count_if(year > as_of_year).alias("after_as_of"),
            F.count_if(F.col("status_code") == "P").alias("planned"),
            F.count_if(
                F.col("open_date").isNotNull() & F.col("status_code").isin("E", "T") & year.between(start, as_of_year)
            ).alias("in_series"),
        )
        .withColumn("undated_share", F.col("undated").cast("double") / F.col("stations"))
    )


def planned_supply_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: planned stations and ports not yet open and their announced opening dates."""
    return (
        _stations(spark, base_dir)
        .where(F.col("status_code") == "P")
        .groupBy(*K)
        .agg(
            F.count(F.lit(1)).alias("planned_stations"),
            F.sum(port_total()).cast("bigint").alias("planned_ports"),
            F.sum(coalesce_zero("ev_dc_fast_num")).cast("bigint").alias("planned_dcfast_ports"),
            F.count("open_date").alias("with_open_date"),
            F.min("open_date").alias("earliest_open"),
            F.max("open_date").alias("latest_open"),
        )
    )


def stale_confirmations_by_state(
    spark: SparkSession, base_dir: str, as_of_date: str = params.CONFIRMATION_AS_OF
) -> DataFrame:
    """Per state: stations never confirmed or not confirmed within a year of the as-of date."""
    age_days = F.datediff(F.lit(as_of_date).cast("date"), F.col("date_last_confirmed"))
    return (
        _stations(spark, base_dir)
        .groupBy(*K)
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.count_if(F.col("date_last_confirmed").isNull()).alias("never_confirmed"),
            F.count_if(age_days > 365).alias("stale"),
        )
        .withColumn("stale_share", (F.col("never_confirmed") + F.col("stale")).cast("double") / F.col("stations"))
    )


def monthly_openings_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state and calendar month: open or temporarily closed stations that opened, and their ports."""
    return (
        series_stations(_stations(spark, base_dir))
        .withColumn("month", F.trunc("open_date", "month"))
        .groupBy(*K, "month")
        .agg(F.count(F.lit(1)).alias("stations"), F.sum(port_total()).cast("bigint").alias("ports"))
    )


# ---------------------------------------------------------------- distributions


def _quantile(dist: DataFrame, q: float, name: str) -> DataFrame:
    """Smallest value v whose cumulative count reaches q of the group (exact, integer test)."""
    frac = Fraction(q).limit_denominator(1_000_000)
    reached = F.col("_cum") * frac.denominator >= F.col("_n") * frac.numerator
    return dist.where(reached).groupBy("state_fips").agg(F.min("ports").alias(name))


def ports_per_station_quantiles_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: exact minimum, median, 90th percentile, maximum and mean ports per station.

    Stations are first counted per (state, ports value); the quantiles are then
    read off that distribution, whose size is the number of distinct port
    counts, not the number of stations.
    """
    dist = (
        _stations(spark, base_dir)
        .withColumn("ports", port_total())
        .groupBy(*K, "ports")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    w = Window.partitionBy("state_fips").orderBy("ports").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = dist.withColumns({"_cum": F.sum("_k").over(w), "_n": F.sum("_k").over(Window.partitionBy("state_fips"))})
    summary = dist.groupBy(*K).agg(
        F.sum("_k").cast("bigint").alias("stations"),
        F.min("ports").cast("bigint").alias("min_ports"),
        F.max("ports").cast("bigint").alias("max_ports"),
        (F.sum(F.col("ports") * F.col("_k")).cast("double") / F.sum("_k")).alias("mean_ports"),
    )
    return (
        summary.join(_quantile(cum, 0.5, "median_ports"), "state_fips")
        .join(_quantile(cum, 0.9, "p90_ports"), "state_fips")
        .select(
            *K,
            "stations",
            "min_ports",
            F.col("median_ports").cast("bigint"),
            F.col("p90_ports").cast("bigint"),
            "max_ports",
            "mean_ports",
        )
    )


# ---------------------------------------------------------------- rankings


def state_supply_gap_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """States ranked by electric vehicles per open charging station, largest gap first."""
    overview = mart_state_ev_overview(spark, base_dir).where(F.col("evs_per_open_station").isNotNull())
    ranked = small_row_number(overview, [], [F.desc("evs_per_open_station"), F.asc("state_fips")], "gap_rank")
    return ranked.select(
        *K, "census_region", "total_ev_count", "stations_open", "evs_per_open_station", "gap_rank"
    )


def top_n_cities(spark: SparkSession, base_dir: str, n: int = params.TOP_N_CITIES) -> DataFrame:
    """The n cities with the most stations nationally, with both ranks.

    Whatever city is ahead within its state is also ahead nationally, so ranks
    over the first n rows equal those over all cities.
    """
    first = city_supply(_stations(spark, base_dir)).drop("total_level1_ports").orderBy(*national_order()).limit(n)
    ranked = small_row_number(first, [], national_order(), "national_rank")
    return small_row_number(ranked, ["state_fips"], state_order(), "state_rank")


def dcfast_gap_cities(spark: SparkSession, base_dir: str, min_stations: int = params.DCFAST_GAP_MIN_STATIONS) -> DataFrame:
    """Cities with at least min_stations stations and no DC fast charging at all."""
    cities = city_supply(_stations(spark, base_dir))
    return cities.where((F.col("stations_with_dcfast") == 0) & (F.col("total_stations") >= min_stations)).select(
        *K, "city", "total_stations", "total_ports"
    )


def state_year_gap_rank(spark: SparkSession, base_dir: str, as_of_year: int = params.AS_OF_YEAR) -> DataFrame:
    """For each year, states ranked by registered vehicles per cumulative station."""
    trends = mart_ev_growth_trends(spark, base_dir, as_of_year).where(F.col("evs_per_station").isNotNull())
    ranked = small_row_number(trends, ["year"], [F.desc("evs_per_station"), F.asc("state_fips")], "year_rank")
    return ranked.select(
        "state_fips", "state_abbr", "year", "total_ev_count", "cumulative_stations", "evs_per_station", "year_rank"
    )


def new_ports_top_states_by_year(
    spark: SparkSession, base_dir: str, as_of_year: int = params.AS_OF_YEAR, k: int = params.TOP_K_STATES_PER_YEAR
) -> DataFrame:
    """Per year, the k states that added the most charging ports."""
    series = fct_stations_by_state_year(spark, base_dir, as_of_year).where(F.col("new_total_ports") > 0)
    ranked = small_row_number(series, ["vintage_year"], [F.desc("new_total_ports"), F.asc("state_fips")], "year_rank")
    return ranked.where(F.col("year_rank") <= k).select(
        "vintage_year", "year_rank", "state_fips", "state_abbr", "new_total_ports", "new_dcfast_ports", "new_stations"
    )


# ---------------------------------------------------------------- roll-ups


def region_year_trends(
    spark: SparkSession,
    base_dir: str,
    as_of_year: int = params.AS_OF_YEAR,
    loaded_at: str = params.POPULATION_LOADED_AT,
) -> DataFrame:
    """Per census region and year: station series, vehicles, population and vehicles per station."""
    trends = mart_ev_growth_trends(spark, base_dir, as_of_year, loaded_at)
    regions = inputs.state_dim(spark, base_dir).select("state_fips", "census_region")
    sums = (
        trends.join(regions, "state_fips")
        .groupBy("census_region", "year")
        .agg(
            F.count(F.lit(1)).alias("states"),
            F.sum("new_stations").cast("bigint").alias("new_stations"),
            F.sum("cumulative_stations").cast("bigint").alias("cumulative_stations"),
            F.sum("cumulative_total_ports").cast("bigint").alias("cumulative_total_ports"),
            F.sum("total_ev_count").cast("bigint").alias("total_ev_count"),
            F.sum("population_latest").cast("bigint").alias("population"),
        )
    )
    return sums.withColumns(
        {
            "evs_per_station": guarded_ratio("total_ev_count", "cumulative_stations"),
            "cumulative_stations_per_100k_pop": guarded_ratio("cumulative_stations", "population", 100_000),
        }
    )


def national_ev_adoption_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """National registered vehicles per year, battery share and growth over the previous reported year."""
    adopt = adoption(conform_registrations(inputs.registrations(spark, base_dir), inputs.state_dim(spark, base_dir)))
    yearly = adopt.groupBy("registration_year").agg(
        F.count(F.lit(1)).alias("states"),
        F.sum("bev_count").cast("bigint").alias("bev_count"),
        F.sum("phev_count").cast("bigint").alias("phev_count"),
        F.sum("total_ev_count").cast("bigint").alias("total_ev_count"),
    )
    prior = F.lag("total_ev_count").over(Window.orderBy("registration_year"))
    return yearly.withColumns(
        {
            "bev_share": guarded_ratio("bev_count", "total_ev_count"),
            "yoy_growth_pct": growth_pct(F.col("total_ev_count"), prior),
        }
    )


def dcfast_port_share_by_state_year(spark: SparkSession, base_dir: str, as_of_year: int = params.AS_OF_YEAR) -> DataFrame:
    """Per state and year: DC fast share of the ports opened that year and of all ports opened so far.

    Shows whether new supply follows fast-charging demand; shares are NULL in
    years (or up to years) without any new ports.
    """
    series = fct_stations_by_state_year(spark, base_dir, as_of_year)
    return series.select(
        *K,
        "vintage_year",
        "new_total_ports",
        "new_dcfast_ports",
        guarded_ratio("new_dcfast_ports", "new_total_ports").alias("new_dcfast_share"),
        "cumulative_total_ports",
        "cumulative_dcfast_ports",
        guarded_ratio("cumulative_dcfast_ports", "cumulative_total_ports").alias("cumulative_dcfast_share"),
    )
