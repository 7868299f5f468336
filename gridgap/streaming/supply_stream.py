"""Streaming count of in-scope stations and ports per snapshot and state.

Pages are aggregated as they arrive with a stateful streaming aggregation
keyed by (snapshot, state); the state lives in the query's checkpoint, so a
restart neither loses nor double counts pages, and a late page simply adds to
its own snapshot's row. The dimension is a stream-static broadcast join. The
complete result (snapshots x states, a small table) is republished after each
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridgap.functions.numbers import port_total
from gridgap.operators.conform import conform_by_abbr
from gridgap.sinks.publish import publish, read_current
from gridgap.sources.stations import in_scope, raw_record_schema
from gridgap.streaming.feed_stream import BYTES_PER_TRIGGER, shared_listing

SUPPLY = "stream_state_supply"


def supply_by_snapshot(records: DataFrame, dim: DataFrame) -> DataFrame:
    """In-scope conformed stations and ports per snapshot and state (batch or stream)."""
    scoped = in_scope(records).select("feed_token", "state", "ev_level1_evse_num", "ev_level2_evse_num", "ev_dc_fast_num")
    conformed = conform_by_abbr(scoped, dim, "state")
    return conformed.groupBy("feed_token", "state_fips", "state_abbr").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum(port_total()).cast("bigint").alias("total_ports"),
    )


def start_supply_stream(
    spark: SparkSession,
    records_dir: str,
    dim: DataFrame,
    root: str,
    available_now: bool = True,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> StreamingQuery:
    records = (
        spark.readStream.schema(raw_record_schema()).option("maxBytesPerTrigger", bytes_per_trigger).parquet(records_dir)
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish(batch, root, SUPPLY, str(batch_id))

    writer = (
        supply_by_snapshot(records, dim)
        .writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoints/supply")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_supply_stream(
    spark: SparkSession, records_dir: str, dim: DataFrame, root: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Process everything landed so far, stop, and return the current result."""
    with shared_listing(spark):
        query = start_supply_stream(spark, records_dir, dim, root, True, bytes_per_trigger)
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_current(spark, root, SUPPLY).select("feed_token", "state_fips", "state_abbr", "stations", "total_ports")
