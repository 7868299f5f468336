"""The streaming load between batches; the pages are made up."""

from pyspark.sql import functions as F

from gridgap.sources.stations import envelope_schema, raw_record_schema
from gridgap.streaming.feed_stream import FeedStream


def delivered(spark, *pages):
    """A batch of pages given as (envelope, token, station ids)."""
    scope = {"fuel_type": "ELEC", "country": "US", "access_code": "public", "status_code": "E"}
    records = [{"envelope_id": e, "feed_token": t, "id": i} | scope for e, t, ids in pages for i in ids]
    envelopes = [{"envelope_id": e, "feed_token": t, "total_results": len(ids)} for e, t, ids in pages]
    rows = spark.createDataFrame(records, raw_record_schema()).select(F.lit("record").alias("kind"), F.struct("*").alias("record"))
    heads = spark.createDataFrame(envelopes, envelope_schema()).select(F.lit("envelope").alias("kind"), F.struct("*").alias("envelope"))
    return rows.unionByName(heads, allowMissingColumns=True)


def test_a_half_delivered_snapshot_never_appears(spark, tmp_path):
    manifests = spark.createDataFrame([("1", 1), ("1", 1), ("2", 2), ("0", 1)], "feed_token string, page_count long")
    stream = FeedStream(spark, str(tmp_path), manifests)

    def after(batch_id, *pages):
        stream.process_batch(delivered(spark, *pages), batch_id)
        return sorted(r["id"] for r in stream.published_stations().collect())

    assert after(0, (10, "1", [1, 2])) == []
    assert after(1, (11, "1", [3])) == [1, 2, 3]
    assert after(2, (20, "2", [4]), (30, "3", [9])) == [1, 2, 3]  # half of one, and one without a manifest
    assert after(2, (20, "2", [4]), (30, "3", [9])) == [1, 2, 3]  # the same batch again
    assert after(3, (21, "2", [5, 5])) == [4, 5, 5]
    assert after(4, (5, "0", [7])) == [4, 5, 5]  # late page of an older snapshot
