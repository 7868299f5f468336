"""Streaming station load and delivery monitor.

Record pages and envelope manifests land as files in two folders. One
streaming query reads both, in arrival order, and for every micro-batch:

1. stages the batch's in-scope typed records (partitioned by snapshot), the
   per-envelope record counts and the envelope rows, each under a folder
   named by the batch id, so a batch replayed after a restart overwrites its
   own output instead of adding to it;
2. re-evaluates every snapshot from the staged counts (one small row per
   envelope) and publishes the greatest snapshot that is whole: as many
   envelopes as its manifests announce, all with their declared totals.
   Without manifests a snapshot counts as whole when the envelopes known so
   far are, and is published again as it grows. Publication is a load-log row naming the snapshot and
   the last batch it includes; the staged batches are immutable, so nothing
   is copied and readers never see a half-staged batch.

The arrival monitor is computed on read from the staged envelope rows and
counts, which hold one small row per page.

Progress is kept in the query's checkpoint, so a restart neither skips nor
repeats pages. A late page of an older snapshot only adds to that snapshot's
staging and never replaces a newer accepted snapshot.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from gridgap.sinks.publish import latest_entry, publish_staged, read_current
from gridgap.sources.stations import envelope_schema, in_scope, raw_record_schema, typed_stations

RAW_STATIONS = "raw_stations"
COUNT_SCHEMA = "envelope_id bigint, records bigint, batch bigint"
# Volume of pages (files) taken per micro-batch from each landing folder, oldest first. A batch costs about the same
# however few pages it holds, so a fixed number of pages would let a large backlog take ever more batches.
BYTES_PER_TRIGGER = 256 << 20
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Let streams run inside list their landing folders with a few tasks.

    A source lists everything landed several times per run. Spark would start a
    task for each folder, so with a folder per page the listings would soon take
    longer than the load.
    """
    before = spark.conf.get(LISTING_TASKS_CONF, None)
    spark.conf.set(LISTING_TASKS_CONF, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(LISTING_TASKS_CONF)
        else:
            spark.conf.set(LISTING_TASKS_CONF, before)


def _staged(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def read_feed_stream(
    spark: SparkSession, records_dir: str, envelopes_dir: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Record pages and envelope rows as one stream of tagged rows, oldest files first."""
    records = (
        spark.readStream.schema(raw_record_schema())
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(records_dir)
        .select(F.lit("record").alias("kind"), F.struct("*").alias("record"))
    )
    envelopes = (
        spark.readStream.schema(envelope_schema())
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(envelopes_dir)
        .select(F.lit("envelope").alias("kind"), F.struct("*").alias("envelope"))
    )
    return records.unionByName(envelopes, allowMissingColumns=True)


def snapshot_readiness(envelopes: DataFrame, counts: DataFrame, manifests: DataFrame | None = None) -> DataFrame:
    """Per snapshot: envelopes whose received count differs from the declared total, and whether it can be published.

    With manifests, a snapshot also needs as many envelopes as they announce for it.
    """
    received = counts.groupBy("envelope_id").agg(F.sum("records").alias("received"))
    status = (
        envelopes.join(received, "envelope_id", "left")
        .withColumn("received", F.coalesce("received", F.lit(0)))
        .groupBy("feed_token")
        .agg(F.count("*").alias("envelopes"), F.count_if(F.col("total_results") != F.col("received")).alias("bad_envelopes"))
        .withColumn("accepted", F.col("bad_envelopes") == 0)
    )
    if manifests is None:
        return status
    announced = manifests.groupBy("feed_token").agg(F.sum("page_count").alias("announced"))
    whole = F.coalesce(F.col("envelopes") == F.col("announced"), F.lit(False))
    return status.join(announced, "feed_token", "left").withColumn("accepted", F.col("accepted") & whole).drop("announced")


def arrival_monitor(envelopes: DataFrame, counts: DataFrame | None) -> DataFrame:
    """Per snapshot: declared against received records, arrival span and late pages.

    A page is late when it arrived after the first page of any newer snapshot.
    The suffix minimum runs over one row per snapshot.
    """
    per_env = envelopes.dropDuplicates(["envelope_id"])
    if counts is not None:
        received = counts.groupBy("envelope_id").agg(F.sum("records").alias("received"))
        per_env = per_env.join(received, "envelope_id", "left")
    else:
        per_env = per_env.withColumn("received", F.lit(None).cast("bigint"))
    tokens = per_env.groupBy("feed_token").agg(F.min("received_at").alias("_first"))
    newer = Window.orderBy(F.desc("feed_token")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = tokens.withColumn("_newer_first", F.min("_first").over(newer)).select("feed_token", "_newer_first")
    return (
        per_env.join(tokens, "feed_token")
        .groupBy("feed_token")
        .agg(
            F.count(F.lit(1)).alias("envelopes"),
            F.sum("total_results").cast("bigint").alias("declared_records"),
            F.coalesce(F.sum("received"), F.lit(0)).cast("bigint").alias("received_records"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.count_if(F.col("received_at") > F.col("_newer_first")).alias("late_envelopes"),
        )
    )


class FeedStream:
    """Stages delivered pages, publishes whole accepted snapshots and monitors arrivals."""

    def __init__(self, spark: SparkSession, root: str, manifests: DataFrame | None = None):
        self.spark = spark
        self.manifests = manifests  # (feed_token, page_count), known before the pages arrive
        self.root = root.rstrip("/")

    @property
    def staged_records(self) -> str:
        return f"{self.root}/stream/records"

    @property
    def staged_counts(self) -> str:
        return f"{self.root}/stream/counts"

    @property
    def staged_envelopes(self) -> str:
        return f"{self.root}/stream/envelopes"

    def staged_record_schema(self):
        """Typed station fields plus the partition columns, typed explicitly.

        Tokens are ISO instants; without a declared type partition discovery
        would turn them into timestamps.
        """
        typed = typed_stations(self.spark.createDataFrame([], raw_record_schema())).schema
        return typed.add("batch", LongType()).add("feed_token", StringType())

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            records = batch.where(F.col("kind") == "record").select("record.*")
            envelopes = batch.where(F.col("kind") == "envelope").select("envelope.*")
            if not records.isEmpty():
                counts = records.groupBy("envelope_id").agg(F.count(F.lit(1)).alias("records"))
                counts.write.mode("overwrite").parquet(f"{self.staged_counts}/batch={batch_id}")
                staged = typed_stations(in_scope(records), keep=("feed_token",))
                staged.write.mode("overwrite").partitionBy("feed_token").parquet(f"{self.staged_records}/batch={batch_id}")
            if not envelopes.isEmpty():
                envelopes.write.mode("overwrite").parquet(f"{self.staged_envelopes}/batch={batch_id}")
        finally:
            batch.unpersist()
        self.publish_ready(batch_id)

    def publish_ready(self, batch_id: int) -> None:
        """Publish the greatest accepted snapshot if it differs from or outgrew the published one."""
        envelopes = _staged(self.spark, self.staged_envelopes, envelope_schema())
        counts = _staged(self.spark, self.staged_counts, COUNT_SCHEMA)
        if envelopes is None or counts is None:
            return
        ready = snapshot_readiness(envelopes.dropDuplicates(["envelope_id"]), counts, self.manifests)
        best = ready.where("accepted").agg(F.max("feed_token")).collect()[0][0]
        if best is None:
            return
        rows = _staged(self.spark, self.staged_records, self.staged_record_schema())
        if rows is None:
            return
        size = rows.where((F.col("feed_token") == best) & (F.col("batch") <= batch_id)).count()
        last = latest_entry(self.spark, self.root, RAW_STATIONS)
        if last is not None and last["token"] == best and last["row_count"] == size:
            return
        if last is not None and self.manifests is not None and last["token"] > best:
            return
        publish_staged(self.spark, self.root, RAW_STATIONS, self.staged_records, best, batch_id, size)

    def start(
        self,
        records_dir: str,
        envelopes_dir: str,
        checkpoint: str,
        available_now: bool = True,
        bytes_per_trigger: int = BYTES_PER_TRIGGER,
    ) -> StreamingQuery:
        writer = read_feed_stream(self.spark, records_dir, envelopes_dir, bytes_per_trigger).writeStream.foreachBatch(
            self.process_batch
        ).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def published_stations(self) -> DataFrame:
        """The published raw station table (empty when no snapshot was accepted yet)."""
        if latest_entry(self.spark, self.root, RAW_STATIONS) is None:
            return typed_stations(self.spark.createDataFrame([], raw_record_schema()))
        return read_current(self.spark, self.root, RAW_STATIONS)

    def monitor(self) -> DataFrame:
        """Per snapshot: declared against received records, arrival span and late pages."""
        envelopes = _staged(self.spark, self.staged_envelopes, envelope_schema())
        if envelopes is None:
            return arrival_monitor(self.spark.createDataFrame([], envelope_schema()), None)
        return arrival_monitor(envelopes, _staged(self.spark, self.staged_counts, COUNT_SCHEMA))


def run_feed_stream(
    spark: SparkSession,
    records_dir: str,
    envelopes_dir: str,
    root: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
    manifests: DataFrame | None = None,
) -> FeedStream:
    """Process everything landed so far and stop; rerunning resumes from the checkpoint."""
    stream = FeedStream(spark, root, manifests)
    with shared_listing(spark):
        query = stream.start(records_dir, envelopes_dir, f"{root}/_checkpoints/feed", True, bytes_per_trigger)
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream
