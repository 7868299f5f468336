"""Loads from page texts; the pages and responses written here are made up, many of them damaged on purpose."""

import datetime as dt
import json

import pytest

from gridgap.plans import deliveries
from gridgap.plans.feed import RAW_STATIONS
from gridgap.plans.reference_sql import reference_sql
from gridgap.sinks.publish import read_current
from gridgap.sources.page_text import delivery_status, page_faults
from gridgap.sources.population import payload_faults, validate_payloads
from gridgap.sources.stations import STATION_FIELDS
from tests.duck_compare import assert_same

PAGES = "page_id long, feed_token string, body string"


def record(**changes) -> dict:
    made = dict.fromkeys(STATION_FIELDS) | {"id": 1, "latitude": 40, "longitude": -80.5, "ev_connector_types": ["A", "B"]}
    made |= {"state": "CA", "status_code": "E", "access_code": "public", "fuel_type": "ELEC", "country": "US"}
    made |= {"updated_at": "2026-05-01T01:00:00-05:00", "open_date": "2020-02-29", "city": ""}
    return made | changes


def page(*records: dict, total=None, **more) -> str:
    return json.dumps({"total_results": len(records) if total is None else total, "fuel_stations": list(records), **more})


def without(field: str) -> dict:
    made = record()
    del made[field]
    return made


BAD_PAGES = {
    page(record()) + " {}": (None, None, "unreadable"),
    page(record())[:-5]: (None, None, "unreadable"),
    "": (None, None, "unreadable"),
    "[]": (None, None, "unreadable"),
    page(record(), total="1"): (None, None, "unreadable"),
    json.dumps({"total_results": 1, "fuel_stations": [5]}): (None, None, "unreadable"),
    page(record(), total=2): (None, None, "count"),
    page(record(), without("zip")): (2, "zip", "missing"),
    page(record(zip=94105)): (1, "zip", "bad_value"),
    page(record(id="1")): (1, "id", "bad_value"),
    page(record(ev_dc_fast_num=2.0)): (1, "ev_dc_fast_num", "bad_value"),
    page(record(id=2**63)): (1, "id", "bad_value"),
    page(record(latitude="40")): (1, "latitude", "bad_value"),
    page(record(open_date="2021-02-29")): (1, "open_date", "bad_value"),
    page(record(open_date="2021-2-1")): (1, "open_date", "bad_value"),
    page(record(updated_at="2026-05-01T01:00:00")): (1, "updated_at", "bad_value"),
    page(record(ev_connector_types="A")): (1, "ev_connector_types", "bad_value"),
    page(record(ev_connector_types=["A", None])): (1, "ev_connector_types", "bad_value"),
}
GOOD_PAGES = [page(), page(record(), without("ev_connector_types"), note={"a": [1]}), "\n " + page(record(ev_connector_types=[], open_date=""))]


def test_each_fault_is_found_where_it_is(spark):
    bodies = [*BAD_PAGES, *GOOD_PAGES]
    pages = spark.createDataFrame([(i, "t", body) for i, body in enumerate(bodies)], PAGES)
    got = {r["page_id"]: (r["position"], r["field"], r["fault"]) for r in page_faults(pages).collect()}
    assert got == dict(enumerate(BAD_PAGES.values()))


def test_one_fault_rejects_a_delivery_and_leaves_the_table(spark, tmp_path):
    root = str(tmp_path)
    manifests = spark.createDataFrame([("1", 1), ("1", 1), ("2", 2), ("3", 2)], "feed_token string, page_count long")
    first = [(1, "1", page(record(id=7), record(id=7), record(id=8, country="CA"))), (2, "1", page(record(id=9, ev_connector_types=None)))]
    later = [(3, "2", page(record(id=1))), (4, "2", page(record(id="x"))), (5, "3", page(record())), (6, "4", page(record()))]
    assert deliveries.load_page_deliveries(spark.createDataFrame(first, PAGES), manifests, root) == "1"
    pages = spark.createDataFrame(first + later, PAGES)
    assert {r["feed_token"]: r["accepted"] for r in delivery_status(pages, manifests).collect()} == {"1": True, "2": False, "3": False, "4": False}
    assert deliveries.load_page_deliveries(pages, manifests, root) == "1"
    rows = read_current(spark, root, RAW_STATIONS).orderBy("id").collect()
    assert [(r["id"], r["ev_connector_types"], r["city"]) for r in rows] == [(7, "A,B", None), (7, "A,B", None), (9, None, None)]
    assert rows[0]["open_date"] == dt.date(2020, 2, 29)
    pages = spark.createDataFrame(first + later + [(7, "3", page(record(id=5)))], PAGES)
    assert deliveries.load_page_deliveries(pages, manifests, root) == "3"
    assert {r["id"] for r in read_current(spark, root, RAW_STATIONS).collect()} == {1, 5}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_page_load_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(deliveries.station_page_load(spark, base), reference_sql("station_page_load"), base)


def test_population_faults_and_validity_agree(spark):
    header = ["NAME", "POP", "state"]
    bodies = {
        json.dumps([header, ["Ohio", "5", "39"]]): None,
        json.dumps([header, ["Ohio", 5, "39"]]): (None, None, "unreadable"),
        json.dumps([header, ["Ohio", None, "39"]]): (None, None, "unreadable"),
        json.dumps([header, ["Ohio", "5", "39"], ["Iowa", "N/A", "19"]]): (2, "population", "bad_value"),
        json.dumps([header, ["Ohio", "9" * 30, "39"]]): (1, "population", "bad_value"),
        json.dumps([header, ["Ohio", "5"]]): (1, None, "entries"),
        "{}": (None, None, "unreadable"),
    }
    payloads = spark.createDataFrame(
        [(i, 2020, dt.datetime(2021, 1, 1), b) for i, b in enumerate(bodies)], "payload_id long, vintage int, fetched_at timestamp, body string"
    )
    got = {r["payload_id"]: (r["position"], r["field"], r["fault"]) for r in payload_faults(payloads).collect()}
    assert got == {i: fault for i, fault in enumerate(bodies.values()) if fault}
    valid = {r["payload_id"] for r in validate_payloads(payloads).where("valid").collect()}
    assert valid == {i for i, fault in enumerate(bodies.values()) if not fault}


def test_overview_comes_from_the_loaded_tables(spark, sf0001, tmp_path):
    overview = deliveries.state_overview_from_deliveries(spark, sf0001, str(tmp_path / "a"))
    loaded = read_current(spark, str(tmp_path / "a"), RAW_STATIONS)
    dim = spark.read.parquet(f"{sf0001}/state_dim.parquet")
    counted = loaded.selectExpr("upper(state) AS state_abbr").join(dim, "state_abbr").groupBy("state_abbr").count()
    assert dict(counted.collect()) == {r["state_abbr"]: r["total_stations"] for r in overview.collect()}
    again = deliveries.state_overview_from_deliveries(spark, sf0001, str(tmp_path / "a"))
    assert sorted(map(str, again.collect())) == sorted(map(str, overview.collect()))
