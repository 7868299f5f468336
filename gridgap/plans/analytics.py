"""Analytics marts: supply against demand per state, per state and year, per
region, and ranked cities.

Inputs are already aggregated (at most one row per state, state-year or
city), so the joins here are between small frames; the dimension side is a
checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap import params
from gridgap.functions.numbers import guarded_ratio
from gridgap.operators.conform import STATE_KEYS, enrich
from gridgap.operators.ranking import global_row_number, row_number_within
from gridgap.operators.series import latest_per_key, prior_value
from gridgap.functions.numbers import growth_pct
from gridgap.plans import inputs
from gridgap.plans.curated import adoption, city_supply, state_supply, state_year_series
from gridgap.plans.staging import conform_population, conform_registrations, current_stations, population_rows

K = list(STATE_KEYS)

OVERVIEW_SUPPLY = [
    "total_stations",
    "stations_open",
    "stations_planned",
    "stations_with_dcfast",
    "total_level1_ports",
    "total_level2_ports",
    "total_dcfast_ports",
    "total_ports",
    "distinct_networks",
    "earliest_station_opened",
    "latest_station_opened",
]


def latest_adoption(adopt: DataFrame) -> DataFrame:
    """Each state's adoption row with the greatest registration year."""
    return latest_per_key(
        adopt, ["state_fips"], [F.desc_nulls_last("registration_year"), F.desc("total_ev_count")]
    )


def latest_population(population: DataFrame) -> DataFrame:
    """Each state's population row with the greatest vintage."""
    return latest_per_key(population, ["state_fips"], [F.desc_nulls_last("acs_year"), F.desc("population")])


def state_overview(supply: DataFrame, dim: DataFrame, adopt: DataFrame, population: DataFrame) -> DataFrame:
    """Supply per state with stations, beside its latest demand and population."""
    base = enrich(supply, dim, "state_fips", ("census_region",))
    demand = latest_adoption(adopt).select(
        "state_fips",
        F.col("registration_year").alias("ev_data_year"),
        "bev_count",
        "phev_count",
        "total_ev_count",
        "bev_share",
        "phev_share",
        F.col("yoy_growth_pct").alias("ev_yoy_growth_pct"),
    )
    pop = latest_population(population).select(
        "state_fips", F.col("acs_year").alias("population_year"), "population"
    )
    joined = base.join(demand, "state_fips", "left").join(pop, "state_fips", "left")
    return joined.select(
        *K,
        "census_region",
        *OVERVIEW_SUPPLY,
        "ev_data_year",
        "bev_count",
        "phev_count",
        "total_ev_count",
        "bev_share",
        "phev_share",
        "ev_yoy_growth_pct",
        "population_year",
        "population",
        guarded_ratio("total_stations", "population", 100_000).alias("stations_per_100k_pop"),
        guarded_ratio("total_dcfast_ports", "population", 100_000).alias("dcfast_ports_per_100k_pop"),
        guarded_ratio("total_ports", "population", 100_000).alias("total_ports_per_100k_pop"),
        guarded_ratio("total_ev_count", "population", 1_000).alias("evs_per_1k_pop"),
        guarded_ratio("total_ev_count", "stations_open").alias("evs_per_open_station"),
        guarded_ratio("total_ports", "total_ev_count").alias("ports_per_ev"),
        guarded_ratio("stations_with_dcfast", "total_stations", 100).alias("dcfast_penetration_pct"),
        guarded_ratio("total_level2_ports", "stations_open").alias("avg_l2_per_open_station"),
    )


SERIES_MEASURES = [
    "new_stations",
    "new_level1_ports",
    "new_level2_ports",
    "new_dcfast_ports",
    "new_total_ports",
    "cumulative_stations",
    "cumulative_level1_ports",
    "cumulative_level2_ports",
    "cumulative_dcfast_ports",
    "cumulative_total_ports",
]


def growth_trends(series: DataFrame, adopt: DataFrame, population: DataFrame) -> DataFrame:
    """Station series per state and year beside same-year vehicles and latest population."""
    base = series.withColumnRenamed("vintage_year", "year").withColumn(
        "prior_year_cumulative_stations", prior_value("cumulative_stations", ["state_fips"], [F.col("year")])
    )
    # A state and year may be registered twice; the row with most vehicles counts, so the key stays unique.
    # Of exact repeats only the first is compared with an earlier year; the others show no growth.
    most = [F.desc("bev_count"), F.desc("phev_count"), F.desc_nulls_last("yoy_growth_pct")]
    once = latest_per_key(adopt, ["state_fips", "registration_year"], most)
    demand = once.select(
        "state_fips",
        F.col("registration_year").alias("year"),
        "bev_count",
        "phev_count",
        "total_ev_count",
        F.col("yoy_growth_pct").alias("ev_yoy_growth_pct"),
    )
    pop = latest_population(population).select(
        "state_fips", F.col("population").alias("population_latest"), F.col("acs_year").alias("population_year")
    )
    joined = base.join(demand, ["state_fips", "year"], "left").join(pop, "state_fips", "left")
    return joined.select(
        *K,
        "year",
        *SERIES_MEASURES,
        "bev_count",
        "phev_count",
        "total_ev_count",
        "ev_yoy_growth_pct",
        "population_latest",
        "population_year",
        guarded_ratio("cumulative_stations", "population_latest", 100_000).alias("cumulative_stations_per_100k_pop"),
        guarded_ratio("total_ev_count", "cumulative_stations").alias("evs_per_station"),
        "prior_year_cumulative_stations",
        growth_pct("cumulative_stations", "prior_year_cumulative_stations").alias("stations_yoy_growth_pct"),
    )


REGION_SUMS = [
    "total_stations",
    "stations_open",
    "stations_with_dcfast",
    "total_level1_ports",
    "total_level2_ports",
    "total_dcfast_ports",
    "total_ports",
    "total_ev_count",
    "bev_count",
    "phev_count",
    "population",
]


def region_rollup(overview: DataFrame) -> DataFrame:
    """Sums per census region with ratios recomputed from the sums.

    A sum over only NULLs stays NULL, so a region without vehicle data keeps
    NULL vehicles rather than 0.
    """
    sums = overview.groupBy("census_region").agg(
        F.count(F.lit(1)).alias("state_count"),
        *[F.sum(c).cast("bigint").alias(c) for c in REGION_SUMS],
    )
    return sums.withColumns(
        {
            "stations_per_100k_pop": guarded_ratio("total_stations", "population", 100_000),
            "evs_per_1k_pop": guarded_ratio("total_ev_count", "population", 1_000),
            "evs_per_open_station": guarded_ratio("total_ev_count", "stations_open"),
            "dcfast_penetration_pct": guarded_ratio("stations_with_dcfast", "total_stations", 100),
        }
    )


def national_order() -> list:
    return [F.desc("total_stations"), F.asc("city"), F.asc("state_fips")]


def state_order() -> list:
    return [F.desc("total_stations"), F.asc("city")]


def ranked_cities(cities: DataFrame) -> DataFrame:
    """Every city with its national and within-state rank, untruncated.

    Both ranks are gapless and unique; ties on count are broken by city, and
    nationally also by state code.
    """
    base = cities.drop("total_level1_ports")
    national = global_row_number(base, national_order(), "national_rank")
    ranked = row_number_within(national, ["state_fips"], state_order(), "state_rank")
    return ranked.select(*base.columns, "national_rank", "state_rank")


def _overview_inputs(spark: SparkSession, base_dir: str, loaded_at: str):
    dim = inputs.state_dim(spark, base_dir)
    stations = current_stations(inputs.station_records(spark, base_dir), dim)
    adopt = adoption(conform_registrations(inputs.registrations(spark, base_dir), dim))
    population = conform_population(population_rows(inputs.population_payloads(spark, base_dir), loaded_at), dim)
    return dim, stations, adopt, population


def mart_state_ev_overview(spark: SparkSession, base_dir: str, loaded_at: str = params.POPULATION_LOADED_AT) -> DataFrame:
    """Per state with stations: current supply against latest demand and population, with eight gap ratios."""
    dim, stations, adopt, population = _overview_inputs(spark, base_dir, loaded_at)
    return state_overview(state_supply(stations), dim, adopt, population)


def mart_ev_growth_trends(
    spark: SparkSession,
    base_dir: str,
    as_of_year: int = params.AS_OF_YEAR,
    loaded_at: str = params.POPULATION_LOADED_AT,
) -> DataFrame:
    """Per state and year: station series beside vehicles and population, with per-capita and growth ratios."""
    dim, stations, adopt, population = _overview_inputs(spark, base_dir, loaded_at)
    return growth_trends(state_year_series(stations, dim, as_of_year), adopt, population)


def mart_stations_by_region(spark: SparkSession, base_dir: str, loaded_at: str = params.POPULATION_LOADED_AT) -> DataFrame:
    """Regional roll-up of the state overview with ratios recomputed from sums."""
    return region_rollup(mart_state_ev_overview(spark, base_dir, loaded_at))


def mart_top_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """All cities ranked by station count, nationally and within their state."""
    dim = inputs.state_dim(spark, base_dir)
    return ranked_cities(city_supply(current_stations(inputs.station_records(spark, base_dir), dim)))
