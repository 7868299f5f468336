"""Station records through time: every version with the span of deliveries that held it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap.plans import inputs
from gridgap.session import new_work_dir
from gridgap.sinks.publish import latest_entry, publish, read_current
from gridgap.sources.stations import STATION_FIELDS, accepted_tokens, in_scope, typed_stations

STATION_HISTORY = "station_history"
FIELDS = list(STATION_FIELDS)


def merge_snapshot(history: DataFrame | None, snapshot: DataFrame, token: str) -> DataFrame:
    """The history after one more snapshot.

    Open rows that the snapshot holds stay open, the others end at its token,
    and records without an open row begin there. Repeated records count once and
    NULL equals NULL: both sides meet in one grouping on all fields, so no record
    is paired with another.
    """
    arriving = snapshot.select(*FIELDS).distinct().withColumn("valid_from", F.lit(None).cast("string"))
    if history is None:
        return arriving.withColumns({"valid_from": F.lit(token), "valid_to": F.lit(None).cast("string")})
    open_rows = history.where("valid_to IS NULL").select(*FIELDS, "valid_from")
    merged = (
        open_rows.withColumn("held", F.lit(False))
        .unionByName(arriving.withColumn("held", F.lit(True)))
        .groupBy(*FIELDS)
        .agg(F.max("valid_from").alias("begun"), F.max("held").alias("held"))
        .select(*FIELDS, F.coalesce("begun", F.lit(token)).alias("valid_from"), F.when(~F.col("held"), F.lit(token)).alias("valid_to"))
    )
    return history.where("valid_to IS NOT NULL").unionByName(merged)


def update_history(records: DataFrame, envelopes: DataFrame, root: str) -> str | None:
    """Merge every accepted snapshot after the last merged one, in order; returns the last token merged.

    Rejected snapshots change nothing, nor does a repeated run. Each merge is
    published as a whole, so a stopped run goes on where it ended.
    """
    spark = records.sparkSession
    entry = latest_entry(spark, root, STATION_HISTORY)
    last = entry["token"] if entry else None
    tokens = sorted(row["feed_token"] for row in accepted_tokens(records, envelopes).collect())  # one per delivery
    for token in tokens:
        if last is None or token > last:
            history = read_current(spark, root, STATION_HISTORY) if last else None
            snapshot = typed_stations(in_scope(records.where(F.col("feed_token") == token)))
            publish(merge_snapshot(history, snapshot, token), root, STATION_HISTORY, token)
            last = token
    return last


def as_of(history: DataFrame, token: str) -> DataFrame:
    """The distinct records of the snapshot that stood published at a token."""
    current = (F.col("valid_from") <= token) & (F.col("valid_to").isNull() | (F.col("valid_to") > token))
    return history.where(current).select(*FIELDS)


def station_history(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every version of every station record with the span of accepted snapshots that held it."""
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    records = inputs.station_records(spark, base_dir)
    if update_history(records, inputs.feed_envelopes(spark, base_dir), root) is None:
        return merge_snapshot(None, typed_stations(records.limit(0)), "")
    return read_current(spark, root, STATION_HISTORY)
