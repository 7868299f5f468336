"""Station feed loading: snapshot validation, the change gate, publication of
the raw station table and the scope and freshness reports around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridgap import params
from gridgap.functions.time import iso_instant
from gridgap.plans import inputs
from gridgap.session import new_work_dir
from gridgap.sinks.ledger import count_new_pages
from gridgap.sinks.publish import publish, read_current, record_rejection, stored_token
from gridgap.sources.polls import parse_polls
from gridgap.sources.population import newest_valid_payload
from gridgap.sources.stations import (
    SCOPE_RULES,
    first_failed_rule,
    in_scope,
    newest_snapshot,
    snapshot_status,
    status_of_pages,
    typed_stations,
)

RAW_STATIONS = "raw_stations"


def feed_snapshot_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered snapshot: declared against received records and whether it can be loaded."""
    return snapshot_status(inputs.station_records(spark, base_dir), inputs.feed_envelopes(spark, base_dir))


class SnapshotRejected(Exception):
    """A snapshot failed its envelope count check and was not loaded."""


def load_station_snapshots(records: DataFrame, envelopes: DataFrame, root: str, table: str = RAW_STATIONS) -> str | None:
    """Load every snapshot newer than the stored token, in token order.

    Pages that no earlier load has counted are counted in one pass and noted in
    the page ledger, against which all pending snapshots are checked. Rejected
    snapshots are logged and change nothing. Of the accepted ones only the
    greatest is written, since each later load replaces the earlier ones in
    full. Returns the token now published.
    """
    spark = records.sparkSession
    last = stored_token(spark, root, table)
    status = status_of_pages(count_new_pages(records, envelopes, root))
    if last is not None:
        status = status.where(F.col("feed_token") > last)
    pending = status.select("feed_token", "accepted").orderBy("feed_token").collect()
    accepted = [row["feed_token"] for row in pending if row["accepted"]]
    for row in pending:
        if not row["accepted"]:
            record_rejection(spark, root, table, row["feed_token"])
    if not accepted:
        return last
    publish_snapshot(records, root, accepted[-1], table)
    return accepted[-1]


def publish_snapshot(records: DataFrame, root: str, token: str, table: str = RAW_STATIONS) -> None:
    """Replace the raw station table with one snapshot, whether it is newer or older than the published one."""
    snapshot = in_scope(records.where(F.col("feed_token") == token))
    publish(typed_stations(snapshot), root, table, token)


def station_feed_ingest(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Validate delivered snapshots, publish the newest accepted one as the raw station table."""
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    records = inputs.station_records(spark, base_dir)
    if load_station_snapshots(records, inputs.feed_envelopes(spark, base_dir), root) is None:
        # Nothing was ever accepted: the raw table exists but holds no rows.
        return typed_stations(records).limit(0)
    return read_current(spark, root, RAW_STATIONS)


def scope_filter_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many records of the newest snapshot each scope rule removes, and how many are kept."""
    newest = newest_snapshot(inputs.station_records(spark, base_dir)).select(first_failed_rule().alias("reason"))
    reasons = [column for column, _ in SCOPE_RULES] + ["kept"]
    counts = newest.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    return counts.unpivot([], reasons, "reason", "rows")


def source_freshness(spark: SparkSession, base_dir: str, as_of: str = params.FRESHNESS_AS_OF) -> DataFrame:
    """Age of the newest station record and of the loaded population response, graded."""
    stations = newest_snapshot(inputs.station_records(spark, base_dir)).agg(
        F.max(iso_instant("updated_at")).alias("newest")
    ).select(F.lit("stations").alias("source"), "newest", F.lit(2).alias("_warn"), F.lit(7).alias("_error"))
    population = newest_valid_payload(inputs.population_payloads(spark, base_dir)).select(
        F.lit("population").alias("source"),
        F.col("fetched_at").alias("newest"),
        F.lit(400).alias("_warn"),
        F.lit(730).alias("_error"),
    )
    age_us = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("newest")
    day_us = 86_400 * 1_000_000
    return (
        stations.unionByName(population)
        .withColumn("age_seconds", F.floor(age_us / 1_000_000).cast("bigint"))
        .withColumn(
            "status",
            F.when(age_us > F.col("_error") * day_us, "error").when(age_us > F.col("_warn") * day_us, "warn").otherwise("pass"),
        )
        .select("source", "newest", "age_seconds", "status")
    )


def change_gate(polls: DataFrame) -> DataFrame:
    """Polls that trigger a load: a usable token that differs from the stored one.

    Every load is taken to succeed, so the stored token before a poll is the
    token of the previous usable poll; the first usable poll always triggers.
    The poll log holds one row per scheduled poll, so its ordering windows
    are small by construction.
    """
    usable = parse_polls(polls).where("usable")
    order = Window.orderBy("polled_at", "poll_id")
    gated = usable.withColumn("_stored", F.lag("token").over(order)).where(
        F.col("_stored").isNull() | (F.col("token") != F.col("_stored"))
    )
    return gated.withColumn("load_seq", F.row_number().over(order)).select("poll_id", "polled_at", "token", "load_seq")


def feed_change_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which polls trigger a station load because the change token differs from the stored one."""
    return change_gate(inputs.feed_polls(spark, base_dir))
