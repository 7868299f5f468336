"""A lasting ledger of delivered pages.

The first load that sees a page counts its records and notes the count; later
loads read the note. A page's records land together and never change. Each load adds one part, named in the load log once
it is complete, so a load that fails midway leaves nothing half counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap.sinks.publish import PUBLISHED, load_log, publish

PAGE_LEDGER = "page_ledger"
LEDGER_DDL = "envelope_id long, feed_token string, received_at timestamp, total_results long, received long"


def _parts(spark: SparkSession, root: str) -> list[str]:
    """Folders of the ledger, one for each load that found new pages."""
    log = load_log(spark, root).where(F.col("table_name").startswith(f"{PAGE_LEDGER}.") & (F.col("status") == PUBLISHED))
    return [row["path"] for row in log.select("path").collect()]


def _read(spark: SparkSession, parts: list[str]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], LEDGER_DDL)
    notes = spark.read.schema(LEDGER_DDL).parquet(*parts)
    # A page whose records landed after its first count has two notes; the first says 0.
    return notes.groupBy("envelope_id", "feed_token", "received_at", "total_results").agg(F.max("received").alias("received"))


def counted_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page counted so far, with its declared (`total_results`) and `received` records."""
    return _read(spark, _parts(spark, root))


def count_new_pages(records: DataFrame, envelopes: DataFrame, root: str) -> DataFrame:
    """Count the records of the pages that the ledger lacks, and return the ledger with them.

    Only records within those pages' range of ids are read; without such pages
    none are. A page that declares records of which none had landed is looked
    for again, and noted again only once they are there.
    """
    spark = records.sparkSession
    parts = _parts(spark, root)
    ledger = _read(spark, parts)
    pages = envelopes.select("envelope_id", "feed_token", "received_at", "total_results")
    wanted = pages.join(ledger.where("received > 0 OR total_results = 0"), "envelope_id", "left_anti")
    first, last = wanted.agg(F.min("envelope_id"), F.max("envelope_id")).collect()[0]
    if first is None:
        return ledger
    carried = (
        records.where(F.col("envelope_id").between(first, last))
        .join(wanted, "envelope_id", "left_semi")
        .groupBy("envelope_id")
        .agg(F.count(F.lit(1)).alias("received"))
    )
    counted = wanted.join(carried, "envelope_id", "left").withColumn("received", F.coalesce("received", F.lit(0)))
    news = counted.join(ledger, ["envelope_id", "received"], "left_anti").select(*ledger.columns).persist()
    try:
        if not news.isEmpty():
            # A name for each part: all of them stay current.
            parts.append(publish(news, root, f"{PAGE_LEDGER}.{len(parts)}").path)
    finally:
        news.unpersist()
    return _read(spark, parts)
