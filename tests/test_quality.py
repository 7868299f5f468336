"""Checks, the warehouse refresh and the daily run."""

import pytest
from pyspark.sql import functions as F

from gridgap.plans import refresh
from gridgap.plans.reference_sql import reference_sql
from gridgap.quality.checks import ChecksFailed, Check, check_models
from gridgap.quality.declarations import all_checks, analytics_checks, curated_checks, staging_checks
from tests.duck_compare import assert_same


def test_declared_check_counts():
    assert (len(staging_checks()), len(curated_checks()), len(analytics_checks())) == (21, 74, 50)
    assert len(all_checks()) == 145


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_staging_checks_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(refresh.staging_checks_report(spark, base), reference_sql("staging_checks"), base)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_run_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(refresh.daily_station_run(spark, base), reference_sql("daily_station_run"), base)


def test_planted_faults_are_found(spark):
    # Made-up rows: one of each fault kind, plus rows that must pass.
    df = spark.createDataFrame(
        [
            ("01", 5, 3, "E", 1),
            ("01", 5, 9, "X", 1),
            (None, 0, 0, None, 2),
            ("99", 2, 1, "P", 3),
        ],
        "state_fips string, total int, dc int, status string, rank int",
    )
    dim = spark.createDataFrame([("01",)], "state_fips string")
    checks = [
        Check("t", "not_null", "state_fips"),
        Check("t", "unique", "state_fips"),
        Check("t", "unique", "rank"),
        Check("t", "accepted_values", "status", ("E", "P", "T")),
        Check("t", "expression", "total", "> 0"),
        Check("t", "expression", "dc", "<= total"),
        Check("t", "expression", "dc", "<= 1", "status = 'P'"),
        Check("t", "unique_combination", "state_fips,status"),
        Check("t", "relationships", "state_fips", "state_dim.state_fips"),
    ]
    report = check_models({"t": df}, checks, {"state_dim": dim})
    got = {(r["check_name"], r["column_name"], r["argument"]): r["failures"] for r in report.collect()}
    assert got == {
        ("not_null", "state_fips", None): 1,
        ("unique", "state_fips", None): 1,
        ("unique", "rank", None): 1,
        ("accepted_values", "status", "E,P,T"): 1,
        ("expression", "total", "> 0"): 1,
        ("expression", "dc", "<= total"): 1,
        ("expression", "dc", "<= 1 where status = 'P'"): 0,
        ("unique_combination", "state_fips,status", None): 0,
        ("relationships", "state_fips", "state_dim.state_fips"): 1,
    }


def test_refresh_counts_match_models_and_checks_fail_loudly(spark, sf0001, tmp_path):
    root = str(tmp_path / "wh")
    src = refresh.current_inputs(spark, sf0001)
    with pytest.raises(ChecksFailed):
        refresh.refresh_warehouse(src, root)
    counts, report = refresh.refresh_warehouse(src, str(tmp_path / "wh2"), fail_on_check_failure=False)
    counts = dict(counts.collect())
    lazy = refresh.lazy_models(src, 2026, "2026-05-01 00:00:00")
    assert counts == {name: df.count() for name, df in lazy.items()}
    assert report.count() == 145
    assert report.where(F.col("status") == "fail").count() >= 1


def test_daily_run_loads_and_rebuilds_on_a_new_accepted_token(spark, sf001):
    from gridgap.plans import feed, inputs
    from gridgap.session import new_work_dir
    from gridgap.sinks.publish import read_current, stored_token

    accepted = {r.feed_token for r in feed.feed_snapshot_status(spark, sf001).collect() if r.accepted}
    gate = feed.feed_change_gate(spark, sf001).collect()
    loading = [r for r in gate if r.token in accepted]
    assert loading, "some poll announces a delivered snapshot"
    poll = loading[0]
    root = new_work_dir(spark, "wh")
    row = refresh.run_daily(spark, sf001, poll_id=poll.poll_id, warehouse_dir=root).collect()[0]
    assert (row.poll_id, row.token, row.action) == (poll.poll_id, poll.token, "loaded")
    assert stored_token(spark, root, feed.RAW_STATIONS) == poll.token
    loaded = read_current(spark, root, feed.RAW_STATIONS)
    scoped = inputs.station_records(spark, sf001).where(
        (F.col("feed_token") == poll.token)
        & (F.col("fuel_type") == "ELEC") & (F.col("country") == "US") & (F.col("access_code") == "public")
        & F.col("status_code").isin("E", "P", "T")
    )
    assert loaded.count() == scoped.count()
    assert read_current(spark, root, "analytics.mart_state_ev_overview").count() > 0
    assert read_current(spark, root, "audit.check_results").count() == 145
