"""Warehouse refresh, the check queries and the daily station run.

The refresh builds the eleven models in dependency order. Staging models are
published as views (they store nothing); curated and analytics tables are
written to a new folder of their layer and read back, so every later model
and check reads the stored table instead of recomputing its lineage, and a
failed build leaves the previously published versions readable.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gridgap import params
from gridgap.plans import inputs
from gridgap.plans.analytics import growth_trends, ranked_cities, region_rollup, state_overview
from gridgap.plans.curated import adoption, city_supply, state_supply, state_year_series
from gridgap.plans.feed import RAW_STATIONS, change_gate, publish_snapshot
from gridgap.plans.staging import (
    conform_population,
    conform_registrations,
    conform_stations,
    current_scoped_records,
    population_rows,
)
from gridgap.quality.checks import ChecksFailed, check_models, failed_checks
from gridgap.quality.declarations import (
    all_checks,
    analytics_checks,
    curated_checks,
    staging_checks,
)
from gridgap.session import new_work_dir
from gridgap.sinks.publish import (
    Published,
    drop_superseded,
    latest_entry,
    publish,
    publish_view,
    read_current,
    record_versions,
    write_version,
)
from gridgap.sources.polls import parse_polls
from gridgap.sources.stations import accepted_tokens, snapshot_status, typed_stations

CHECK_RESULTS = "audit.check_results"


@dataclass
class WarehouseInputs:
    stations: DataFrame  # typed, in-scope station records of one snapshot
    payloads: DataFrame | None  # population responses as delivered
    registrations: DataFrame
    dim: DataFrame
    population: DataFrame | None = None  # the loaded population table, read instead of the responses when given


def current_inputs(spark: SparkSession, base_dir: str) -> WarehouseInputs:
    """Inputs as landed: the newest snapshot's in-scope records, typed."""
    records = inputs.station_records(spark, base_dir)
    return WarehouseInputs(
        stations=typed_stations(current_scoped_records(records)),
        payloads=inputs.population_payloads(spark, base_dir),
        registrations=inputs.registrations(spark, base_dir),
        dim=inputs.state_dim(spark, base_dir),
    )


def staging_models(src: WarehouseInputs, loaded_at: str) -> dict[str, DataFrame]:
    population = population_rows(src.payloads, loaded_at) if src.population is None else src.population
    return {
        "stg_stations": conform_stations(src.stations, src.dim),
        "stg_population": conform_population(population, src.dim),
        "stg_registrations": conform_registrations(src.registrations, src.dim),
    }


def curated_models(stg: dict[str, DataFrame], dim: DataFrame, as_of_year: int) -> dict[str, DataFrame]:
    return {
        "fct_stations_by_state": state_supply(stg["stg_stations"]),
        "fct_stations_by_city": city_supply(stg["stg_stations"]),
        "fct_stations_by_state_year": state_year_series(stg["stg_stations"], dim, as_of_year),
        "fct_ev_adoption_by_state_year": adoption(stg["stg_registrations"]),
    }


def analytics_models(stg: dict[str, DataFrame], facts: dict[str, DataFrame], dim: DataFrame) -> dict[str, DataFrame]:
    """The four marts; ranking the cities runs jobs of its own."""
    adopt = facts["fct_ev_adoption_by_state_year"]
    overview = state_overview(facts["fct_stations_by_state"], dim, adopt, stg["stg_population"])
    return {
        "mart_state_ev_overview": overview,
        "mart_ev_growth_trends": growth_trends(facts["fct_stations_by_state_year"], adopt, stg["stg_population"]),
        "mart_stations_by_region": region_rollup(overview),
        "mart_top_cities": ranked_cities(facts["fct_stations_by_city"]),
    }


def lazy_models(src: WarehouseInputs, as_of_year: int, loaded_at: str) -> dict[str, DataFrame]:
    """All eleven models without storing any."""
    stg = staging_models(src, loaded_at)
    facts = curated_models(stg, src.dim, as_of_year)
    return {**stg, **facts, **analytics_models(stg, facts, src.dim)}


def build_warehouse(
    src: WarehouseInputs, root: str, as_of_year: int, loaded_at: str, sizes: dict[str, int] | None = None
) -> dict[str, DataFrame]:
    """Build and publish every model; returns each model as it can now be read.

    sizes, when given, receives the row count of every stored table as
    recorded at publication.
    """
    spark = src.dim.sparkSession
    built = staging_models(src, loaded_at)
    sizes = sizes if sizes is not None else {}
    written: list[Published] = []

    def store(layer: str, name: str, df: DataFrame) -> DataFrame:
        version = write_version(df, root, f"{layer}.{name}")
        written.append(version)
        built[name] = spark.read.parquet(version.path)
        sizes[name] = version.rows
        return built[name]

    stations = built["stg_stations"]
    state = store("curated", "fct_stations_by_state", state_supply(stations))
    city = store("curated", "fct_stations_by_city", city_supply(stations))
    series = store("curated", "fct_stations_by_state_year", state_year_series(stations, src.dim, as_of_year))
    adopt = store("curated", "fct_ev_adoption_by_state_year", adoption(built["stg_registrations"]))
    overview = store("analytics", "mart_state_ev_overview", state_overview(state, src.dim, adopt, built["stg_population"]))
    store("analytics", "mart_ev_growth_trends", growth_trends(series, adopt, built["stg_population"]))
    store("analytics", "mart_stations_by_region", region_rollup(overview))
    store("analytics", "mart_top_cities", ranked_cities(city))
    # Every table of the build becomes current at once; a build that stops before leaves tables and views as they were.
    record_versions(spark, root, written)
    return {name: publish_view(df, name) for name, df in built.items()}


ROW_COUNT_SCHEMA = StructType([StructField("model", StringType()), StructField("row_count", LongType())])


def refresh_warehouse(
    src: WarehouseInputs,
    root: str,
    as_of_year: int = params.AS_OF_YEAR,
    loaded_at: str = params.POPULATION_LOADED_AT,
    fail_on_check_failure: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Rebuild every table, run all declared checks, and return (row counts, check report).

    Check results are published with the tables. With fail_on_check_failure
    the run then raises ChecksFailed; the tables stay published either way,
    since the checks judge what was built.
    """
    spark = src.dim.sparkSession
    sizes: dict[str, int] = {}
    # Three facts and the checks read the conformed stations; keep them for
    # the duration of the build (spilling to disk, recomputed if lost).
    src = replace(src, stations=src.stations.persist(StorageLevel.MEMORY_AND_DISK))
    try:
        built = build_warehouse(src, root, as_of_year, loaded_at, sizes)
        report = check_models(built, all_checks(), {"state_dim": src.dim})
        report = spark.read.parquet(publish(report, root, CHECK_RESULTS).path)
        rows = [(name, sizes[name] if name in sizes else df.count()) for name, df in built.items()]
    finally:
        src.stations.unpersist()
    counts = spark.createDataFrame(rows, ROW_COUNT_SCHEMA)
    if fail_on_check_failure:
        failed = failed_checks(report)
        if failed:
            raise ChecksFailed(failed)
    return counts, report


def warehouse_refresh(
    spark: SparkSession,
    base_dir: str,
    as_of_year: int = params.AS_OF_YEAR,
    loaded_at: str = params.POPULATION_LOADED_AT,
    warehouse_dir: str | None = None,
    fail_on_check_failure: bool = False,
) -> DataFrame:
    """Rebuild the conformed, curated and analytics tables, check them, and report row counts.

    Failing checks are published in the check results table; pass
    fail_on_check_failure=True to stop the run on them.
    """
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    counts, _ = refresh_warehouse(current_inputs(spark, base_dir), root, as_of_year, loaded_at, fail_on_check_failure)
    return counts


def staging_checks_report(spark: SparkSession, base_dir: str, loaded_at: str = params.POPULATION_LOADED_AT) -> DataFrame:
    """The 21 declared checks of the staging views: failures and pass or fail per check."""
    src = current_inputs(spark, base_dir)
    report = check_models(staging_models(src, loaded_at), staging_checks(), {"state_dim": src.dim})
    return report.select("model", "check_name", "column_name", "failures", "status")


def curated_checks_report(spark: SparkSession, base_dir: str, as_of_year: int = params.AS_OF_YEAR) -> DataFrame:
    """The 74 declared checks of the curated facts."""
    src = current_inputs(spark, base_dir)
    facts = curated_models(staging_models(src, params.POPULATION_LOADED_AT), src.dim, as_of_year)
    return check_models(facts, curated_checks(), {"state_dim": src.dim})


def analytics_checks_report(
    spark: SparkSession, base_dir: str, as_of_year: int = params.AS_OF_YEAR, loaded_at: str = params.POPULATION_LOADED_AT
) -> DataFrame:
    """The 50 declared checks of the analytics marts."""
    src = current_inputs(spark, base_dir)
    stg = staging_models(src, loaded_at)
    marts = analytics_models(stg, curated_models(stg, src.dim, as_of_year), src.dim)
    return check_models(marts, analytics_checks(), {"state_dim": src.dim})


def check_suite(
    spark: SparkSession,
    base_dir: str,
    as_of_year: int = params.AS_OF_YEAR,
    loaded_at: str = params.POPULATION_LOADED_AT,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """All 145 declared checks over the eleven built tables, one row per check.

    The tables are built and stored once, and the checks read the stored
    tables. The report is returned rather than raised so that every failing
    check is visible; refresh_warehouse raises on failures.
    """
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    _, report = refresh_warehouse(current_inputs(spark, base_dir), root, as_of_year, loaded_at, False)
    return report


RUN_SCHEMA = StructType(
    [StructField("poll_id", LongType()), StructField("token", StringType()), StructField("action", StringType())]
)


def run_daily(
    spark: SparkSession,
    base_dir: str,
    poll_id: int | None = None,
    warehouse_dir: str | None = None,
    as_of_year: int | None = None,
    loaded_at: str | None = None,
) -> DataFrame:
    """One daily run: gate on the change token, load stations, rebuild and check.

    The yearly series ends with the current year and rows are stamped with the
    current time (UTC) unless other values are given.

    The gate is decided from the poll log before any delivery is read. The
    stored token is what the gate left after all earlier polls. Only a usable
    poll with a new token whose snapshot passes its count check loads; the
    warehouse is then rebuilt from the published station table and checked.
    """
    now = dt.datetime.now(dt.timezone.utc)
    as_of_year = as_of_year or now.year
    loaded_at = loaded_at or f"{now:%Y-%m-%d %H:%M:%S}"
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    polls = parse_polls(inputs.feed_polls(spark, base_dir))
    if poll_id is None:
        poll_id = polls.agg(F.max("poll_id")).collect()[0][0]
    target = polls.where(F.col("poll_id") == poll_id).collect()[0]
    earlier = inputs.feed_polls(spark, base_dir).where(
        (F.col("polled_at") < F.lit(target["polled_at"]))
        | ((F.col("polled_at") == F.lit(target["polled_at"])) & (F.col("poll_id") < poll_id))
    )
    last = change_gate(earlier).orderBy(F.desc("load_seq")).limit(1).collect()
    stored = last[0]["token"] if last else None
    token = target["token"]
    if token is None:
        action = "failed"
    elif token == stored:
        action = "skipped"
    else:
        records = inputs.station_records(spark, base_dir)
        envelopes = inputs.feed_envelopes(spark, base_dir)
        pages = envelopes.where(F.col("feed_token") == token)
        status = snapshot_status(records.where(F.col("feed_token") == token), pages).collect()
        if status and status[0]["accepted"]:
            action = "loaded"
            # The feed may go back to an older token; the gate's choice is published all the same.
            publish_snapshot(records, root, token)
            src = current_inputs(spark, base_dir)
            src.stations = read_current(spark, root, RAW_STATIONS)
            refresh_warehouse(src, root, as_of_year, loaded_at, fail_on_check_failure=False)
        else:
            action = "failed"
    return spark.createDataFrame([(int(poll_id), token, action)], RUN_SCHEMA)


def daily_station_run(
    spark: SparkSession, base_dir: str, poll_id: int | None = None, warehouse_dir: str | None = None
) -> DataFrame:
    """Daily entry point for one poll, the newest by default: what the run did (loaded, skipped or failed)."""
    return run_daily(spark, base_dir, poll_id, warehouse_dir)


def replay_polls(
    spark: SparkSession,
    base_dir: str,
    root: str,
    as_of_year: int = params.AS_OF_YEAR,
    loaded_at: str = params.POPULATION_LOADED_AT,
) -> list[tuple]:
    """Run the daily job for every poll in turn on one warehouse: (poll_id, token, action, published token, its rows).

    Each run starts from the table and token that the run before left. A load
    publishes its snapshot, also an older one, rebuilds and checks the warehouse
    and then removes the versions it replaced; other runs write no table. A
    failed load stores no token, so the next poll tries again. Polls and
    deliveries are few, one or two a day.
    """
    records, envelopes = inputs.station_records(spark, base_dir), inputs.feed_envelopes(spark, base_dir)
    loadable = {row["feed_token"] for row in accepted_tokens(records, envelopes).collect()}
    polls = parse_polls(inputs.feed_polls(spark, base_dir)).orderBy("polled_at", "poll_id").collect()
    published = latest_entry(spark, root, RAW_STATIONS)
    report = []
    for poll in polls:
        token, stored = poll["token"], published["token"] if published else None
        action = "failed"
        if token is not None and token == stored:
            action = "skipped"
        elif token in loadable:
            action = "loaded"
            publish_snapshot(records, root, token)
            source = replace(current_inputs(spark, base_dir), stations=read_current(spark, root, RAW_STATIONS))
            refresh_warehouse(source, root, as_of_year, loaded_at, fail_on_check_failure=False)
            drop_superseded(spark, root)
            published = latest_entry(spark, root, RAW_STATIONS)
        report.append((poll["poll_id"], token, action, *((published["token"], published["row_count"]) if published else (None, 0))))
    return report


def daily_run_history(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """What the daily job did at every poll, and which snapshot then stood published."""
    report = replay_polls(spark, base_dir, warehouse_dir or new_work_dir(spark, "warehouse"))
    return spark.createDataFrame(report, "poll_id long, token string, action string, published_token string, published_rows long")
