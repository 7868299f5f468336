"""Daily loads of the station feed that count each delivered page once.

A load counts the pages that arrived since the one before, tells which
snapshots are complete, and replaces the station table when a newer complete
snapshot, or another one, is now the one to publish.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap.plans import inputs
from gridgap.plans.feed import RAW_STATIONS, publish_snapshot
from gridgap.session import new_work_dir
from gridgap.sinks.ledger import count_new_pages, counted_pages
from gridgap.sinks.publish import stored_token


def snapshot_standing(page_counts: DataFrame, manifests: DataFrame, *by: str) -> DataFrame:
    """Per snapshot (and `by`): whether it is `whole`, and `accepted` because it is whole without a bad page.

    `page_counts` holds rows with `pages` and `bad_pages` of a feed_token. A
    snapshot is whole when its pages number what its manifests announce; one
    without manifests never is.
    """
    announced = manifests.groupBy("feed_token").agg(F.sum("page_count").alias("announced"))
    return (
        page_counts.groupBy(*by, "feed_token")
        .agg(F.sum("pages").alias("pages"), F.sum("bad_pages").alias("bad_pages"))
        .join(announced, "feed_token", "left")
        .withColumn("whole", F.coalesce(F.col("pages") == F.col("announced"), F.lit(False)))
        .withColumn("accepted", F.col("whole") & (F.col("bad_pages") == 0))
    )


def pages_by_day(ledger: DataFrame) -> DataFrame:
    """Pages, records and bad pages of each snapshot by the UTC date on which they arrived."""
    return ledger.groupBy("feed_token", F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("received").alias("records"),
        F.count_if(F.col("total_results") != F.col("received")).alias("bad_pages"),
    )


def load_arrivals(records: DataFrame, envelopes: DataFrame, manifests: DataFrame, root: str) -> str | None:
    """One load: count new pages, publish the greatest accepted snapshot if it isn't published yet, and return its token.

    While no snapshot is accepted, the station table stays as it is. Running the
    load again on the same pages changes nothing.
    """
    ledger = count_new_pages(records, envelopes, root)
    accepted = snapshot_standing(pages_by_day(ledger), manifests).where("accepted")
    token = accepted.agg(F.max("feed_token")).collect()[0][0]
    if token is not None and token != stored_token(records.sparkSession, root, RAW_STATIONS):
        publish_snapshot(records, root, token)
    return token


def load_report(ledger: DataFrame, manifests: DataFrame) -> DataFrame:
    """What each day's load found: its new pages, incomplete snapshots and the snapshot then published.

    Pages are first summed by snapshot and day; only those few sums are set against the later days.
    """
    by_day = pages_by_day(ledger)
    arrived = by_day.groupBy(F.col("received_date").alias("load_date")).agg(
        F.sum("pages").alias("new_pages"), F.sum("records").alias("new_records"), F.sum("bad_pages").alias("bad_pages")
    )
    seen = arrived.select("load_date").join(by_day, F.col("received_date") <= F.col("load_date"))
    standing = (
        snapshot_standing(seen, manifests, "load_date")
        .groupBy("load_date")
        .agg(
            F.count_if(~F.col("whole")).alias("waiting_snapshots"),
            F.max(F.when(F.col("accepted"), F.col("feed_token"))).alias("published_token"),
        )
    )
    return arrived.join(standing, "load_date")


def daily_load_ledger(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Replay the landed pages day by day as they arrived, on one warehouse, and report every load."""
    root = warehouse_dir or new_work_dir(spark, "warehouse")
    records, manifests = inputs.station_records(spark, base_dir), inputs.feed_manifests(spark, base_dir)
    envelopes = inputs.feed_envelopes(spark, base_dir)
    days = envelopes.select(F.to_date("received_at").alias("day")).distinct().orderBy("day").collect()
    for row in days:
        arrived = envelopes.where(F.col("received_at") < F.lit(row["day"] + dt.timedelta(days=1)))
        load_arrivals(records, arrived, manifests, root)
    return load_report(counted_pages(spark, root), manifests)
