"""A backlog of many small pages; the pages are made up."""

import os

import pytest

from gridgap.sources.stations import envelope_schema, raw_record_schema
from gridgap.streaming.feed_stream import LISTING_TASKS_CONF, FeedStream, run_feed_stream
from gridgap.streaming.supply_stream import run_supply_stream

PAGES = 20


@pytest.fixture
def backlog(spark, tmp_path):
    scope = {"fuel_type": "ELEC", "country": "US", "access_code": "public", "status_code": "E", "state": "OH"}
    records = [{"envelope_id": e, "feed_token": "1", "id": e} | scope for e in range(PAGES)]
    envelopes = [{"envelope_id": e, "feed_token": "1", "total_results": 1} for e in range(PAGES)]
    for rows, schema, name in ((records, raw_record_schema(), "records"), (envelopes, envelope_schema(), "envelopes")):
        spark.createDataFrame(rows, schema).repartitionByRange(PAGES, "envelope_id").write.parquet(f"{tmp_path}/{name}")
    return str(tmp_path)


def batches(root: str, stream: str) -> int:
    return sum(name.isdigit() for name in os.listdir(f"{root}/_checkpoints/{stream}/commits"))


def test_small_pages_are_loaded_together(spark, backlog):
    stream = run_feed_stream(spark, f"{backlog}/records", f"{backlog}/envelopes", f"{backlog}/feed")
    assert sorted(r["id"] for r in stream.published_stations().collect()) == list(range(PAGES))
    assert batches(f"{backlog}/feed", "feed") == 1


def test_small_pages_are_counted_together(spark, backlog):
    dim = spark.createDataFrame([("39", "OH", "Ohio", "Midwest")], "state_fips string, state_abbr string, state_name string, census_region string")
    rows = run_supply_stream(spark, f"{backlog}/records", dim, f"{backlog}/supply").collect()
    assert [(r["state_abbr"], r["stations"]) for r in rows] == [("OH", PAGES)]
    assert batches(f"{backlog}/supply", "supply") == 1


def test_many_page_folders_are_listed_together(spark, tmp_path, monkeypatch):
    folders = 60
    record = {"feed_token": "1", "fuel_type": "ELEC", "country": "US", "access_code": "public", "status_code": "E"}
    for name, schema, row in (("records", raw_record_schema(), record), ("envelopes", envelope_schema(), {"feed_token": "1", "total_results": 1})):
        rows = spark.createDataFrame([row | {"envelope_id": e} for e in range(folders)], schema)
        rows.repartition(4, "envelope_id").write.partitionBy("envelope_id").parquet(f"{tmp_path}/{name}")
    before, process, listing = spark.conf.get(LISTING_TASKS_CONF, None), FeedStream.process_batch, set()

    def watched(self, batch, batch_id):
        listing.add(int(batch.sparkSession.conf.get(LISTING_TASKS_CONF)))  # of the stream's own session
        process(self, batch, batch_id)

    monkeypatch.setattr(FeedStream, "process_batch", watched)
    stream = run_feed_stream(spark, f"{tmp_path}/records", f"{tmp_path}/envelopes", f"{tmp_path}/feed")
    assert stream.published_stations().count() == folders
    assert spark.conf.get(LISTING_TASKS_CONF, None) == before
    assert listing == {spark.sparkContext.defaultParallelism}
