"""Snapshot history: repeated keys, change capture between consecutive
snapshots, status transitions, a merged station master and network growth.

Snapshots are numbered by token order on a small token table. Consecutive
snapshots are compared row-set against row-set with equi-joins on (id, row),
so no id's rows are ever paired with each other and a heavily repeated id
collapses in the distinct step before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap.functions.cleaning import blank_to_null
from gridgap.functions.numbers import port_total
from gridgap.functions.time import as_date, iso_instant
from gridgap.operators.conform import bounded_broadcast
from gridgap.operators.ranking import small_row_number
from gridgap.plans import inputs
from gridgap.session import new_work_dir
from gridgap.sinks.publish import latest_entry, publish, read_current
from gridgap.sources.stations import accepted_tokens, scope_condition
from gridgap.plans.staging import stg_stations

# Snapshots are few (one per delivery); their numbering is broadcast after a check.
MAX_SNAPSHOTS = 100_000


def snapshot_sequence(tokens: DataFrame) -> DataFrame:
    """feed_token -> seq (1 = oldest) for a frame of tokens."""
    distinct = tokens.select("feed_token").distinct()
    return bounded_broadcast(small_row_number(distinct, [], [F.asc("feed_token")], "seq"), MAX_SNAPSHOTS)


def station_snapshot_key_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station ids delivered more than once within one snapshot, and how many distinct rows they carry.

    Only the rows of repeated keys are compared in full, and identical repeats
    of a hot id collapse before the shuffle.
    """
    records = inputs.station_records(spark, base_dir)
    keys = records.groupBy("feed_token", "id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    whole_row = F.struct(*[F.col(c) for c in records.columns]).alias("_row")
    distinct = (
        records.join(keys, ["feed_token", "id"], "left_semi")
        .select("feed_token", "id", whole_row)
        .distinct()
        .groupBy("feed_token", "id")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    return keys.join(distinct, ["feed_token", "id"]).select("feed_token", "id", "rows", "distinct_rows")


def station_id_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed current station ids that occur more than once."""
    return (
        stg_stations(spark, base_dir)
        .where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def network_history_by_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot and network: in-scope stations, distinct ids and ports listed."""
    records = inputs.station_records(spark, base_dir)
    scoped = records.where(scope_condition() & blank_to_null("ev_network").isNotNull())
    return scoped.groupBy("feed_token", "ev_network").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sum(port_total()).cast("bigint").alias("total_ports"),
    )


def _versions(records: DataFrame, seq: DataFrame) -> DataFrame:
    """Distinct (seq, id, row) where row is a digest of every field but the envelope and token."""
    fields = [c for c in records.columns if c not in ("envelope_id", "feed_token")]
    content = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    rows = records.select("feed_token", "id", F.sha2(content, 256).alias("row")).distinct()
    return rows.join(seq, "feed_token").drop("feed_token")


def snapshot_changes(records: DataFrame) -> DataFrame:
    """Per later snapshot and id: 'added', 'removed' or 'changed' against the previous snapshot."""
    seq = snapshot_sequence(records)
    versions = _versions(records, seq)
    sizes = versions.groupBy("seq", "id").agg(F.count(F.lit(1)).alias("n_now"))
    before = sizes.select((F.col("seq") + 1).alias("seq"), "id", F.col("n_now").alias("n_before"))
    shifted = versions.select((F.col("seq") + 1).alias("seq"), "id", "row")
    common = versions.join(shifted, ["seq", "id", "row"]).groupBy("seq", "id").agg(F.count(F.lit(1)).alias("n_common"))
    last = seq.agg(F.max("seq")).scalar()
    both = (
        sizes.join(before, ["seq", "id"], "full_outer")
        .where((F.col("seq") > 1) & (F.col("seq") <= last))
        .join(common, ["seq", "id"], "left")
    )
    change = (
        F.when(F.col("n_before").isNull(), "added")
        .when(F.col("n_now").isNull(), "removed")
        .when(
            (F.coalesce(F.col("n_common"), F.lit(0)) != F.col("n_now")) | (F.coalesce(F.col("n_common"), F.lit(0)) != F.col("n_before")),
            "changed",
        )
    )
    tokens = seq.select("seq", "feed_token")
    previous = seq.select((F.col("seq") + 1).alias("seq"), F.col("feed_token").alias("previous_token"))
    return (
        both.withColumn("change_type", change)
        .where(F.col("change_type").isNotNull())
        .join(tokens, "seq")
        .join(previous, "seq")
        .select("feed_token", "previous_token", "id", "change_type")
    )


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations added, removed or changed between consecutive feed snapshots."""
    return snapshot_changes(inputs.station_records(spark, base_dir))


def status_changes(records: DataFrame) -> DataFrame:
    """Counts of ids whose single status differs between consecutive snapshots."""
    seq = snapshot_sequence(records)
    status = blank_to_null("status_code")
    per_id = (
        records.select("feed_token", "id", status.alias("status"))
        .join(seq, "feed_token")
        .groupBy("seq", "id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("status").isNull()).alias("_nulls"),
            F.min("status").alias("_lo"),
            F.max("status").alias("_hi"),
        )
        .where((F.col("_nulls") == F.col("_n")) | ((F.col("_nulls") == 0) & (F.col("_lo") == F.col("_hi"))))
        .select("seq", "id", F.col("_lo").alias("status"))
    )
    before = per_id.select((F.col("seq") + 1).alias("seq"), "id", F.col("status").alias("from_status"))
    moved = per_id.withColumnRenamed("status", "to_status").join(before, ["seq", "id"]).where(
        ~F.col("from_status").eqNullSafe(F.col("to_status"))
    )
    return (
        moved.join(seq, "seq")
        .groupBy("feed_token", "from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("stations"))
    )


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations whose status changed between consecutive snapshots, such as planned becoming open."""
    return status_changes(inputs.station_records(spark, base_dir))


MASTER = "station_master"


def _sightings(records: DataFrame) -> DataFrame:
    """Every delivered row with an id as a station version first and last seen in its snapshot."""
    return records.where("id IS NOT NULL").select(
        "id",
        F.col("feed_token").alias("first_seen_token"),
        F.col("feed_token").alias("last_seen_token"),
        blank_to_null("status_code").alias("status_code"),
        as_date("open_date").alias("open_date"),
        iso_instant("updated_at").alias("updated_at"),
    )


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """One row per id: first and last sighting, and the newest row of the last snapshot that lists it."""
    newest = F.max(F.struct("last_seen_token", "updated_at", "status_code", "open_date"))
    merged = sightings.groupBy("id").agg(F.min("first_seen_token").alias("first_seen_token"), newest.alias("v"))
    return merged.select("id", "first_seen_token", "v.last_seen_token", "v.status_code", "v.open_date", "v.updated_at")


def build_station_master(records: DataFrame, envelopes: DataFrame, root: str) -> DataFrame:
    """Merge every accepted snapshot into the warehouse's station master.

    The published master takes part like one more delivery, so first sightings
    survive when older snapshots are no longer delivered, and merging a
    snapshot again changes nothing. Rejected snapshots are never merged.
    """
    spark = records.sparkSession
    tokens = [r["feed_token"] for r in accepted_tokens(records, envelopes).collect()]
    sightings = _sightings(records.where(F.col("feed_token").isin(tokens)))
    published = latest_entry(spark, root, MASTER)
    if published is not None:
        sightings = sightings.unionByName(read_current(spark, root, MASTER))
        tokens.append(published["token"])
    if tokens:
        publish(merge_sightings(sightings), root, MASTER, max(tokens))
        master = read_current(spark, root, MASTER)
    else:
        master = merge_sightings(sightings)
    return master.withColumn("is_current", F.col("last_seen_token") == F.lit(max(tokens, default=None))).select(
        "id", "first_seen_token", "last_seen_token", "is_current", "status_code", "open_date", "updated_at"
    )


def station_latest_version(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Station master merged from accepted snapshots: newest version, first and last sighting, still listed."""
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    return build_station_master(inputs.station_records(spark, base_dir), inputs.feed_envelopes(spark, base_dir), root)


def network_churn(records: DataFrame) -> DataFrame:
    """Per later snapshot and network: station ids gained and lost against the previous snapshot.

    Distinct (snapshot, network, id) listings are compared with the previous
    snapshot's by an equi-join on (network, id), so a large network is spread
    by id across tasks and no ids are paired with each other.
    """
    seq = snapshot_sequence(records)
    listed = (
        records.where(scope_condition() & blank_to_null("ev_network").isNotNull())
        .select("feed_token", "ev_network", "id")
        .join(seq, "feed_token")
        .select("seq", "ev_network", "id")
        .distinct()
    )
    shifted = listed.select((F.col("seq") + 1).alias("seq"), "ev_network", "id", F.lit(True).alias("_before"))
    last = seq.agg(F.max("seq")).scalar()
    both = (
        listed.withColumn("_now", F.lit(True))
        .join(shifted, ["seq", "ev_network", "id"], "full_outer")
        .where((F.col("seq") > 1) & (F.col("seq") <= last))
    )
    counts = both.groupBy("seq", "ev_network").agg(
        F.count_if(F.col("_now") & F.col("_before").isNull()).alias("gained"),
        F.count_if(F.col("_before") & F.col("_now").isNull()).alias("lost"),
        F.count_if(F.col("_now").isNotNull()).alias("stations_now"),
    )
    previous = seq.select((F.col("seq") + 1).alias("seq"), F.col("feed_token").alias("previous_token"))
    return (
        counts.join(seq, "seq")
        .join(previous, "seq")
        .select("feed_token", "previous_token", "ev_network", "stations_now", "gained", "lost")
    )


def network_churn_by_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-scope stations each network gains and loses between consecutive snapshots."""
    return network_churn(inputs.station_records(spark, base_dir))
