"""Station history and repeated daily runs on lasting warehouses; the records below are made up."""

import json
from pathlib import Path

import pytest

from gridgap.plans import refresh, versions
from gridgap.plans.feed import RAW_STATIONS
from gridgap.plans.reference_sql import reference_sql
from gridgap.sinks.publish import load_log, read_current
from gridgap.sources.stations import accepted_tokens, in_scope, raw_record_schema, typed_stations
from tests.duck_compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_history_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(versions.station_history(spark, base), reference_sql("station_history"), base)


def test_reading_as_of_a_token_gives_its_snapshot_and_a_second_run_changes_nothing(spark, sf0001, tmp_path):
    root = str(tmp_path)
    history = versions.station_history(spark, sf0001, root)
    entries = load_log(spark, root).count()
    records = spark.read.parquet(f"{sf0001}/station_records.parquet")
    envelopes = spark.read.parquet(f"{sf0001}/feed_envelopes.parquet")
    for token in [r["feed_token"] for r in accepted_tokens(records, envelopes).collect()]:
        snapshot = typed_stations(in_scope(records.where(records.feed_token == token))).distinct()
        found = versions.as_of(history, token)
        assert found.count() == snapshot.count() and found.exceptAll(snapshot).isEmpty()
    versions.station_history(spark, sf0001, root)
    assert load_log(spark, root).count() == entries


def test_a_record_that_returns_starts_a_new_span(spark):
    def snapshot(*ids):
        rows = [{"id": i, "status_code": "E", "open_date": ""} for i in ids]
        return typed_stations(spark.createDataFrame(rows, raw_record_schema()))

    history = None
    for token, ids in {"1": (1, 1, 2), "2": (2,), "3": (1, 2, 3)}.items():
        history = versions.merge_snapshot(history, snapshot(*ids), token)
    spans = sorted((r["id"], r["valid_from"], r["valid_to"] or "") for r in history.collect())
    assert spans == [(1, "1", "2"), (1, "3", ""), (2, "1", ""), (3, "3", "")]


def expected_runs(base: str) -> list[tuple]:
    """Each poll's outcome, replayed one by one."""
    con = duck(base)
    good = "fuel_type = 'ELEC' AND country = 'US' AND access_code = 'public' AND status_code IN ('E', 'P', 'T')"
    sizes = dict(con.execute(f"SELECT feed_token, count(*) FILTER (WHERE {good}) FROM station_records GROUP BY 1").fetchall())
    carried = dict(con.execute("SELECT envelope_id, count(*) FROM station_records GROUP BY 1").fetchall())
    pages = con.execute("SELECT feed_token, envelope_id, total_results FROM feed_envelopes").fetchall()
    bad = {token for token, envelope, total in pages if carried.get(envelope, 0) != total}
    loadable, stored, runs = {token for token, _, _ in pages} - bad, None, []
    for poll_id, status, body in con.execute("SELECT poll_id, http_status, body FROM feed_polls ORDER BY polled_at, poll_id").fetchall():
        try:
            token = json.loads(body)["last_updated"] if status == 200 else None
        except (ValueError, KeyError, TypeError):
            token = None
        token = token if isinstance(token, str) else None
        action = "failed" if token is None else "skipped" if token == stored else "loaded" if token in loadable else "failed"
        stored = token if action == "loaded" else stored
        runs.append((poll_id, token, action, stored, sizes.get(stored, 0)))
    return runs


def test_daily_runs_follow_each_other_on_one_warehouse(spark, sf0001, tmp_path):
    root = str(tmp_path)
    got = [tuple(r) for r in refresh.daily_run_history(spark, sf0001, root).collect()]
    assert got == expected_runs(sf0001)
    assert {"loaded", "skipped", "failed"} == {r[2] for r in got}
    # Only the current version of each table is left, and it can be read.
    assert len(list(Path(root, RAW_STATIONS).glob("v-*"))) == 1
    assert len(list(Path(root, "analytics.mart_top_cities").glob("v-*"))) == 1
    assert read_current(spark, root, RAW_STATIONS).count() == got[-1][4]
