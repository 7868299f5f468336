"""Load semantics of publication and the change gate, invariants, and plan shape."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridgap.plans import analytics, curated, feed, history, inputs, refresh, reports
from gridgap.plans.feed import RAW_STATIONS, change_gate, load_station_snapshots
from gridgap.session import new_work_dir
from gridgap.sinks.publish import load_log, publish, publish_staged, read_current, stored_token


def test_failed_write_keeps_previous_version(spark):
    root = new_work_dir(spark, "wh")
    publish(spark.createDataFrame([(1,)], "x int"), root, "t", "A")
    broken = spark.createDataFrame([("not a number",)], "s string").select(F.col("s").cast("int").alias("x"))
    with pytest.raises(Exception):
        publish(broken, root, "t", "B")
    assert [r.x for r in read_current(spark, root, "t").collect()] == [1]
    assert stored_token(spark, root, "t") == "A"


def test_rejected_snapshot_changes_nothing(spark, sf001):
    records = inputs.station_records(spark, sf001)
    envelopes = inputs.feed_envelopes(spark, sf001)
    status = feed.feed_snapshot_status(spark, sf001).collect()
    rejected = sorted(r.feed_token for r in status if not r.accepted)
    accepted = sorted(r.feed_token for r in status if r.accepted)
    assert rejected, "the tables hold a truncated delivery"
    root = new_work_dir(spark, "wh")
    older = [t for t in accepted if t < rejected[0]]
    first = records.where(F.col("feed_token").isin(*older, rejected[0]))
    assert load_station_snapshots(first, envelopes, root) == older[-1]
    before = read_current(spark, root, RAW_STATIONS).count()
    # Unchanged input: nothing new is written.
    log_rows = load_log(spark, root).count()
    assert load_station_snapshots(first, envelopes, root) == older[-1]
    assert load_log(spark, root).count() == log_rows
    assert read_current(spark, root, RAW_STATIONS).count() == before
    # A later accepted snapshot replaces it in full.
    assert load_station_snapshots(records, envelopes, root) == accepted[-1]
    assert stored_token(spark, root, RAW_STATIONS) == accepted[-1]


def test_one_reader_serves_streamed_and_loaded_versions(spark):
    # Made-up staged batches of two snapshots; the last batch arrived after publication.
    root = new_work_dir(spark, "wh")
    older, newer = "2026-01-14T00:00:00Z", "2026-04-22T00:00:00Z"
    staged = [(1, older, 0), (2, newer, 0), (3, newer, 1), (4, newer, 2)]
    spark.createDataFrame(staged, "x int, feed_token string, batch long").write.partitionBy("batch", "feed_token").parquet(f"{root}/staged")
    publish_staged(spark, root, "t", f"{root}/staged", newer, 1, 2)
    assert sorted(map(tuple, read_current(spark, root, "t").collect())) == [(2,), (3,)]
    publish(spark.createDataFrame([(9,)], "x int"), root, "t", older)
    assert [tuple(r) for r in read_current(spark, root, "t").collect()] == [(9,)]


def test_station_master_keeps_first_sightings_from_earlier_runs(spark, sf0001):
    records, envelopes = inputs.station_records(spark, sf0001), inputs.feed_envelopes(spark, sf0001)
    root = new_work_dir(spark, "wh")
    first = sorted(map(tuple, history.build_station_master(records, envelopes, root).collect()))
    newest = stored_token(spark, root, history.MASTER)
    latest = F.col("feed_token") == newest
    again = history.build_station_master(records.where(latest), envelopes.where(latest), root)
    assert sorted(map(tuple, again.collect())) == first
    assert len({row[1] for row in first}) > 1, "stations were first seen in several snapshots"


def test_stopped_build_leaves_views_as_they_were(spark, sf0001, monkeypatch):
    spark.createDataFrame([(7,)], "x int").createOrReplaceTempView("fct_stations_by_state")

    def stop(_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh, "region_rollup", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.warehouse_refresh(spark, sf0001)
    assert [r.x for r in spark.table("fct_stations_by_state").collect()] == [7]


def test_gate_triggers_on_every_change_even_back_to_an_older_token(spark):
    # Made-up poll log: tokens A, A, failure, B, B, then A again.
    t0 = dt.datetime(2026, 1, 1)
    polls = spark.createDataFrame(
        [
            (1, t0, 200, '{"last_updated": "A"}'),
            (2, t0 + dt.timedelta(days=1), 200, '{"last_updated": "A"}'),
            (3, t0 + dt.timedelta(days=2), 503, "upstream timeout"),
            (4, t0 + dt.timedelta(days=3), 200, '{"last_updated": "B", "extra": 1}'),
            (5, t0 + dt.timedelta(days=4), 200, '{"last_updated": 7}'),
            (6, t0 + dt.timedelta(days=5), 200, '{"last_updated": "B"}'),
            (7, t0 + dt.timedelta(days=6), 200, '{"last_updated": "A"}'),
        ],
        "poll_id bigint, polled_at timestamp, http_status int, body string",
    )
    got = [(r.poll_id, r.token, r.load_seq) for r in change_gate(polls).orderBy("load_seq").collect()]
    assert got == [(1, "A", 1), (4, "B", 2), (7, "A", 3)]


def test_regions_sum_to_states(spark, sf001):
    overview = analytics.mart_state_ev_overview(spark, sf001)
    regions = analytics.mart_stations_by_region(spark, sf001)
    a = overview.agg(F.sum("total_stations"), F.count(F.lit(1))).first()
    b = regions.agg(F.sum("total_stations"), F.sum("state_count")).first()
    assert tuple(a) == tuple(b)


def test_last_stock_equals_sum_of_flows(spark, sf001):
    series = curated.fct_stations_by_state_year(spark, sf001)
    per_state = series.groupBy("state_fips").agg(
        F.sum("new_total_ports").alias("flows"), F.max("cumulative_total_ports").alias("stock")
    )
    assert per_state.where(F.col("flows") != F.col("stock")).count() == 0


def test_repartitioning_changes_nothing(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = sorted(map(tuple, analytics.mart_top_cities(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = sorted(map(tuple, analytics.mart_top_cities(spark, sf001).collect()))
    assert few == many


PLANNED = [
    curated.fct_stations_by_state,
    curated.fct_stations_by_city,
    analytics.mart_state_ev_overview,
    analytics.mart_ev_growth_trends,
    reports.connector_type_counts_by_state,
    reports.ports_per_station_quantiles_by_state,
]


@pytest.mark.parametrize("query", PLANNED, ids=lambda f: f.__name__)
def test_plans_stay_in_the_jvm_and_broadcast_the_dimension(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_newest_snapshot_and_scope_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = curated.fct_stations_by_state(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "EqualTo(feed_token" in line]
    assert pushed, plan
    assert "EqualTo(feed_token,ScalarSubquery" in pushed[0]
    assert "EqualTo(fuel_type,ELEC)" in pushed[0] and "In(status_code" in pushed[0]
