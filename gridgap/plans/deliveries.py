"""Loads from delivered text: station pages, their faults, and the overview rebuilt from what was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap import params
from gridgap.plans import inputs
from gridgap.plans.feed import RAW_STATIONS
from gridgap.plans.population import RAW_POPULATION, population_ingest
from gridgap.plans.refresh import WarehouseInputs, refresh_warehouse
from gridgap.session import new_work_dir
from gridgap.sinks.publish import publish, read_current, record_rejection, stored_token
from gridgap.sources.page_text import delivery_status, page_faults, page_records
from gridgap.sources.population import payload_faults
from gridgap.sources.stations import in_scope, typed_stations


def load_page_deliveries(pages: DataFrame, manifests: DataFrame, root: str, table: str = RAW_STATIONS) -> str | None:
    """Publish the newest accepted delivery as the raw station table; returns the token then published.

    Every page of each delivery after the stored token is validated before
    anything is written. Rejected deliveries are logged and change nothing. A
    repeated load finds nothing new and leaves the table alone.
    """
    spark = pages.sparkSession
    last = stored_token(spark, root, table)
    pending = pages if last is None else pages.where(F.col("feed_token") > last)
    status = delivery_status(pending, manifests).orderBy("feed_token").collect()  # a row per daily delivery
    for row in status:
        if not row["accepted"]:
            record_rejection(spark, root, table, row["feed_token"])
    accepted = [row["feed_token"] for row in status if row["accepted"]]
    if not accepted:
        return last
    records = page_records(pages.where(F.col("feed_token") == accepted[-1]))
    publish(typed_stations(in_scope(records)), root, table, accepted[-1])
    return accepted[-1]


def station_page_load(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Typed in-scope stations of the newest accepted delivery of page texts; no rows when none is accepted."""
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    pages = inputs.station_pages(spark, base_dir)
    if load_page_deliveries(pages, inputs.feed_manifests(spark, base_dir), root) is None:
        return typed_stations(page_records(pages.limit(0)))
    return read_current(spark, root, RAW_STATIONS)


def delivery_fault_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fault in the delivered station pages and population responses, with its place.

    A document has rows here exactly when it would reject its load.
    """
    stations = page_faults(inputs.station_pages(spark, base_dir)).select(
        F.lit("stations").alias("source"), F.col("page_id").alias("document_id"), "position", "field", "fault"
    )
    population = payload_faults(inputs.population_payloads(spark, base_dir)).select(
        F.lit("population").alias("source"), F.col("payload_id").alias("document_id"), "position", "field", "fault"
    )
    return stations.unionByName(population)


def state_overview_from_deliveries(
    spark: SparkSession,
    base_dir: str,
    warehouse_dir: str | None = None,
    as_of_year: int = params.AS_OF_YEAR,
    loaded_at: str = params.POPULATION_LOADED_AT,
) -> DataFrame:
    """Load the delivered texts, rebuild the warehouse from the loaded tables, and return its state overview.

    The rebuild reads the published raw tables, never the deliveries. All
    declared checks run after it; their results are published beside the tables.
    """
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    stations = station_page_load(spark, base_dir, root)
    population_ingest(spark, base_dir, root, loaded_at)
    source = WarehouseInputs(
        stations=stations,
        payloads=None,
        population=read_current(spark, root, RAW_POPULATION),
        registrations=inputs.registrations(spark, base_dir),
        dim=inputs.state_dim(spark, base_dir),
    )
    refresh_warehouse(source, root, as_of_year, fail_on_check_failure=False)
    return read_current(spark, root, "analytics.mart_state_ev_overview")
