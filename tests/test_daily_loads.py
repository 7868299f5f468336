"""Daily loads with a lasting page ledger; the pages in the small tests are made up."""

import datetime as dt

import pytest

from gridgap.plans import daily_loads
from gridgap.plans.feed import RAW_STATIONS
from gridgap.plans.reference_sql import reference_sql
from gridgap.sinks.ledger import counted_pages
from gridgap.sinks.publish import load_log, read_current, stored_token
from gridgap.sources.stations import envelope_schema, raw_record_schema
from tests.duck_compare import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(daily_loads.daily_load_ledger(spark, base), reference_sql("daily_load_ledger"), base)


def test_a_second_replay_changes_nothing(spark, sf0001, tmp_path):
    first = daily_loads.daily_load_ledger(spark, sf0001, str(tmp_path)).collect()
    entries = load_log(spark, str(tmp_path)).count()
    assert sorted(daily_loads.daily_load_ledger(spark, sf0001, str(tmp_path)).collect()) == sorted(first)
    assert load_log(spark, str(tmp_path)).count() == entries
    assert stored_token(spark, str(tmp_path), RAW_STATIONS) == max(first)["published_token"]


def landed(spark, *pages):
    """Records and envelopes of pages given as (envelope, token, declared records, station ids)."""
    scope = {"fuel_type": "ELEC", "country": "US", "access_code": "public", "status_code": "E"}
    records = [{"envelope_id": e, "feed_token": t, "id": i} | scope for e, t, _, ids in pages for i in ids]
    heads = [{"envelope_id": e, "feed_token": t, "total_results": n, "received_at": dt.datetime(2026, 1, 1)} for e, t, n, _ in pages]
    return spark.createDataFrame(records, raw_record_schema()), spark.createDataFrame(heads, envelope_schema())


def test_each_page_is_counted_once_and_only_whole_snapshots_are_published(spark, tmp_path):
    root = str(tmp_path)
    manifests = spark.createDataFrame([("0", 1), ("1", 1), ("1", 1), ("2", 1)], "feed_token string, page_count long")

    def load(*pages):
        return daily_loads.load_arrivals(*landed(spark, *pages), manifests, root)

    half, rest = (10, "1", 2, [1, 1]), (11, "1", 0, [])
    assert load(half) is None
    assert load(half, rest) == "1"
    # The second snapshot lacks a record, the third has no manifest, and the oldest comes late.
    assert load(half, rest, (20, "2", 2, [5]), (30, "3", 1, [6]), (5, "0", 1, [7])) == "1"
    assert [r["id"] for r in read_current(spark, root, RAW_STATIONS).collect()] == [1, 1]
    # Pages counted before are not counted again, even if their records are gone from the landing folder.
    assert load((10, "1", 2, []), (40, "4", 1, [8])) == "1"
    counts = {r["envelope_id"]: r["received"] for r in counted_pages(spark, root).collect()}
    assert counts == {10: 2, 11: 0, 20: 1, 30: 1, 5: 1, 40: 1}


def test_records_that_land_after_their_page_is_announced_are_counted_then(spark, tmp_path):
    manifests = spark.createDataFrame([("1", 2)], "feed_token string, page_count long")
    there, later = (10, "1", 1, [1]), (11, "1", 1, [2])
    for pages, token in [((there, (11, "1", 1, [])), None), ((there, (11, "1", 1, [])), None), ((there, later), "1")]:
        assert daily_loads.load_arrivals(*landed(spark, *pages), manifests, str(tmp_path)) == token
    assert load_log(spark, str(tmp_path)).where("table_name LIKE 'page_ledger.%'").count() == 2
