"""A small hand-built input with results worked out by hand.

All names and numbers are made up for the test. The series ends in 2022.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridgap.plans import analytics, blocks, curated, staging
from gridgap.sources.stations import RAW_RECORD_DDL

TOKEN = "2022-12-01T00:00:00Z"

# id, state, city, status, L1, L2, DC, network, open_date
STATIONS = [
    (1, "CA", "San Jose", "E", None, 4, None, "A", "2020-03-01"),
    (2, "ca", " san jose ", "E", 1, None, 2, "B", "2022-07-15"),
    (3, "CA", "Springfield", "P", None, 6, 0, "A", "2022-01-01"),
    (4, "CA", "  ", "T", None, 2, None, None, "2020-12-31"),
    (5, "CA", None, "E", None, None, None, "A", ""),
    (6, "AL", "SPRINGFIELD", "E", None, 2, 1, "A", "1994-06-01"),
    (7, "PR", "San Juan", "T", None, 1, None, None, "2023-01-01"),
    (8, "GU", "Hagatna", "E", None, 2, None, "A", "2021-01-01"),
]

DIM = [
    ("01", "Alabama", "AL", "South"),
    ("06", "California", "CA", "West"),
    ("56", "Wyoming", "WY", "West"),
    ("72", "Puerto Rico", "PR", "Territory"),
]

REGISTRATIONS = [
    ("Alabama", 2021, 0, 0),
    ("Alabama", 2022, 30, 10),
    ("California", 2020, 300, 100),
    ("California", 2022, 600, 200),
    ("Wyoming", 2022, 5, 5),
]

POPULATION = [["NAME", "POP", "STATE"], ["Alabama", "200000", "01"], ["California", "1000000", "06"],
              ["Wyoming", "50000", "56"], ["Puerto Rico", "100000", "72"]]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("golden"))
    rows = []
    for sid, state, city, status, l1, l2, dc, network, opened in STATIONS:
        rows.append(
            (1, TOKEN, sid, f"Station {sid}", "2022-11-30T10:00:00Z", "2022-11-01", 10.0, 20.0, "1 Main St", city,
             state, "12345", l1, l2, dc, ["J1772"], status, "public", network, "", "PARKING_LOT", opened, "ELEC", "US",
             "", "", "", "")
        )
    spark.createDataFrame(rows, RAW_RECORD_DDL).write.parquet(f"{base}/station_records.parquet")
    spark.createDataFrame(DIM, "state_fips string, state_name string, state_abbr string, census_region string").write.parquet(
        f"{base}/state_dim.parquet"
    )
    spark.createDataFrame(
        REGISTRATIONS, "state_name string, registration_year int, bev_count bigint, phev_count bigint"
    ).write.parquet(f"{base}/ev_registrations.parquet")
    spark.createDataFrame(
        [(1, 2024, dt.datetime(2025, 3, 1), json.dumps(POPULATION))],
        "payload_id bigint, vintage int, fetched_at timestamp, body string",
    ).write.parquet(f"{base}/population_payloads.parquet")
    return base


def _by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_conformed_counts(spark, golden):
    stations = _by(staging.stg_stations(spark, golden), "station_id")
    assert sorted(stations) == [1, 2, 3, 4, 5, 6, 7]
    assert stations[2]["state_abbr"] == "CA"
    assert staging.stg_population(spark, golden).count() == 4
    assert staging.stg_registrations(spark, golden).count() == 5


def test_state_supply(spark, golden):
    st = _by(curated.fct_stations_by_state(spark, golden), "state_abbr")
    assert sorted(st) == ["AL", "CA", "PR"]
    ca = st["CA"]
    assert (ca.total_stations, ca.stations_open, ca.stations_planned, ca.stations_temporary) == (5, 3, 1, 1)
    assert ca.stations_with_dcfast == 1
    assert (ca.total_level1_ports, ca.total_level2_ports, ca.total_dcfast_ports, ca.total_ports) == (1, 12, 2, 15)
    assert ca.distinct_networks == 2
    assert (str(ca.earliest_station_opened), str(ca.latest_station_opened)) == ("2020-03-01", "2022-07-15")
    assert (st["AL"].total_stations, st["AL"].total_ports) == (1, 3)
    assert (st["PR"].total_stations, st["PR"].stations_open, st["PR"].distinct_networks) == (1, 0, 0)


def test_city_supply_and_ranks(spark, golden):
    cities = _by(curated.fct_stations_by_city(spark, golden), "state_abbr", "city")
    assert {k: (v.total_stations, v.total_ports) for k, v in cities.items()} == {
        ("CA", "San Jose"): (2, 7),
        ("CA", "Springfield"): (1, 6),
        ("AL", "Springfield"): (1, 3),
        ("PR", "San Juan"): (1, 1),
    }
    ranked = sorted(analytics.mart_top_cities(spark, golden).collect(), key=lambda r: r.national_rank)
    assert [(r.state_abbr, r.city, r.national_rank, r.state_rank) for r in ranked] == [
        ("CA", "San Jose", 1, 1),
        ("PR", "San Juan", 2, 1),
        ("AL", "Springfield", 3, 1),
        ("CA", "Springfield", 4, 2),
    ]


def test_yearly_series(spark, golden):
    series = curated.fct_stations_by_state_year(spark, golden, as_of_year=2022)
    assert series.count() == 4 * 28
    rows = _by(series, "state_abbr", "vintage_year")
    ca = [rows[("CA", y)] for y in (2020, 2021, 2022)]
    assert [r.new_stations for r in ca] == [2, 0, 1]
    assert [r.cumulative_stations for r in ca] == [2, 2, 3]
    assert [r.cumulative_total_ports for r in ca] == [6, 6, 9]
    others = [r for k, r in rows.items() if not (k[0] == "CA" and k[1] >= 2020)]
    assert all(r.new_stations == 0 and r.cumulative_stations == 0 for r in others)


def test_adoption(spark, golden):
    ad = _by(curated.fct_ev_adoption_by_state_year(spark, golden), "state_abbr", "registration_year")
    ca = ad[("CA", 2022)]
    assert (ca.total_ev_count, ca.bev_share, ca.prior_year_total, ca.yoy_growth_pct) == (800, 0.75, 400, 100.0)
    assert ad[("AL", 2021)].bev_share is None and ad[("AL", 2021)].phev_share is None
    assert ad[("AL", 2022)].prior_year_total == 0 and ad[("AL", 2022)].yoy_growth_pct is None


RATIOS = [
    "stations_per_100k_pop",
    "dcfast_ports_per_100k_pop",
    "total_ports_per_100k_pop",
    "evs_per_1k_pop",
    "evs_per_open_station",
    "ports_per_ev",
    "dcfast_penetration_pct",
    "avg_l2_per_open_station",
]


def test_overview_and_regions(spark, golden):
    ov = _by(analytics.mart_state_ev_overview(spark, golden), "state_abbr")
    assert sorted(ov) == ["AL", "CA", "PR"]
    assert [ov["CA"][c] for c in RATIOS] == pytest.approx([0.5, 0.2, 1.5, 0.8, 800 / 3, 0.01875, 20, 4])
    assert [ov["PR"][c] for c in RATIOS] == [1, 0, 1, None, None, None, 0, None]
    regions = _by(analytics.mart_stations_by_region(spark, golden), "census_region")
    assert (regions["West"].state_count, regions["West"].population, regions["West"].total_ev_count) == (1, 1_000_000, 800)
    assert regions["South"].total_ev_count == 40
    assert regions["Territory"].total_ev_count is None


def test_growth_trends(spark, golden):
    tr = _by(analytics.mart_ev_growth_trends(spark, golden, as_of_year=2022), "state_abbr", "year")
    ca = [tr[("CA", y)] for y in (2020, 2021, 2022)]
    assert ca[0].evs_per_station == 200
    assert ca[1].evs_per_station is None
    assert ca[2].evs_per_station == pytest.approx(800 / 3)
    assert ca[0].stations_yoy_growth_pct is None
    assert ca[1].stations_yoy_growth_pct == 0
    assert ca[2].stations_yoy_growth_pct == pytest.approx(50)


def test_all_declared_checks_pass_on_clean_input(spark, golden, tmp_path):
    from gridgap.plans import refresh

    counts, report = refresh.refresh_warehouse(
        refresh.current_inputs(spark, golden), str(tmp_path / "wh"), as_of_year=2022, fail_on_check_failure=True
    )
    assert report.count() == 145
    assert report.where("status <> 'pass'").count() == 0
    assert dict(counts.collect())["fct_stations_by_state_year"] == 4 * 28


# What each building block returns for some of its columns, worked out from the rows above.
BLOCK_ROWS = {
    "project_rename": (
        "station_id state city",
        [(1, "CA", "San Jose"), (2, "ca", " san jose "), (3, "CA", "Springfield"), (4, "CA", "  "), (5, "CA", None),
         (6, "AL", "SPRINGFIELD"), (7, "PR", "San Juan"), (8, "GU", "Hagatna")],
    ),
    "normalize_station_records": (
        "id updated_at latitude ev_connector_types ev_pricing open_date",
        [(i, "2022-11-30 10:00:00", 10.0, "J1772", None, opened or None) for i, *_, opened in STATIONS],
    ),
    "derive_columns": (
        "state_name registration_year total_ev_count bev_share",
        [("Alabama", 2021, 0, None), ("Alabama", 2022, 40, 0.75), ("California", 2020, 400, 0.75),
         ("California", 2022, 800, 0.75), ("Wyoming", 2022, 10, 0.5)],
    ),
    "case_when": (
        "state_name registration_year bev_share",
        [("Alabama", 2021, None), ("Alabama", 2022, 0.75), ("California", 2020, 0.75), ("California", 2022, 0.75), ("Wyoming", 2022, 0.5)],
    ),
    "filter_dated_operational": ("station_id", [(1,), (2,), (4,), (6,), (7,)]),
    "filter_non_blank": ("station_id", [(1,), (2,), (3,), (6,), (7,)]),
    "sink_view": (
        "station_id state_fips state_name status_code",
        [(1, "06", "California", "E"), (2, "06", "California", "E"), (3, "06", "California", "P"), (4, "06", "California", "T"),
         (5, "06", "California", "E"), (6, "01", "Alabama", "E"), (7, "72", "Puerto Rico", "T")],
    ),
    "sink_table": ("state_abbr total_stations total_ports", [("CA", 5, 15), ("AL", 1, 3), ("PR", 1, 1)]),
    "scan_json_matrix": (
        "payload_id vintage state_name population_text state_fips",
        [(1, 2024, name, people, code) for name, people, code in POPULATION[1:]],
    ),
    "stamp_load_metadata": (
        "state_fips population acs_year loaded_at",
        [(code, int(people), 2024, "2026-05-01 00:00:00") for _, people, code in POPULATION[1:]],
    ),
    "join_dimension_attribute": ("state_abbr total_stations census_region", [("CA", 5, "West"), ("AL", 1, "South"), ("PR", 1, "Territory")]),
    "left_join_latest": (
        "state_abbr registration_year total_ev_count prior_year_total yoy_growth_pct",
        [("AL", 2022, 40, 0, None), ("CA", 2022, 800, 400, 100.0), ("WY", 2022, 10, None, None), ("PR", None, None, None, None)],
    ),
    "group_count": (
        "state_abbr status_code stations",
        [("CA", "E", 3), ("CA", "P", 1), ("CA", "T", 1), ("AL", "E", 1), ("PR", "T", 1)],
    ),
    "count_by_status": ("state_abbr status_e status_p status_t", [("CA", 3, 1, 1), ("AL", 1, 0, 0), ("PR", 0, 0, 1)]),
    "count_with_capability": ("state_abbr stations_with_dcfast", [("CA", 1), ("AL", 1), ("PR", 0)]),
    "sum_null_as_zero": (
        "state_abbr ev_level1_evse_num ev_level2_evse_num ev_dc_fast_num",
        [("CA", 1, 12, 2), ("AL", 0, 2, 1), ("PR", 0, 1, 0)],
    ),
    "sum_across_columns": ("state_abbr total_ports", [("CA", 15), ("AL", 3), ("PR", 1)]),
    "count_distinct": ("state_abbr distinct_networks", [("CA", 2), ("AL", 1), ("PR", 0)]),
    "min_max_date": (
        "state_abbr earliest latest",
        [("CA", "2020-03-01", "2022-07-15"), ("AL", "1994-06-01", "1994-06-01"), ("PR", "2023-01-01", "2023-01-01")],
    ),
    "group_by_year": (
        "state_fips open_year stations ports",
        [("06", 2020, 2, 6), ("06", 2022, 1, 3), ("01", 1994, 1, 3), ("72", 2023, 1, 1)],
    ),
    "latest_per_key_rows": (
        "state_abbr registration_year bev_count phev_count",
        [("AL", 2022, 30, 10), ("CA", 2022, 600, 200), ("WY", 2022, 5, 5)],
    ),
    "lag_prior_value": (
        "state_abbr registration_year total_ev_count prior_total",
        [("AL", 2021, 0, None), ("AL", 2022, 40, 0), ("CA", 2020, 400, None), ("CA", 2022, 800, 400), ("WY", 2022, 10, None)],
    ),
    "period_growth_pct": (
        "state_abbr registration_year prior_year_total yoy_growth_pct",
        [("AL", 2021, None, None), ("AL", 2022, 0, None), ("CA", 2020, None, None), ("CA", 2022, 400, 100.0), ("WY", 2022, None, None)],
    ),
    "rank_global": (
        "state_abbr city national_rank",
        [("CA", "San Jose", 1), ("PR", "San Juan", 2), ("AL", "Springfield", 3), ("CA", "Springfield", 4)],
    ),
    "rank_within_group": (
        "state_abbr city state_rank",
        [("CA", "San Jose", 1), ("CA", "Springfield", 2), ("AL", "Springfield", 1), ("PR", "San Juan", 1)],
    ),
    "blank_to_null_fields": (
        "id city ev_network open_date",
        [(i, city, network, opened or None) for i, _, city, _, _, _, _, network, opened in STATIONS],
    ),
    "upper_key": ("state upper_state records", [("CA", "CA", 4), ("ca", "CA", 1), ("AL", "AL", 1), ("PR", "PR", 1), ("GU", "GU", 1)]),
    "normalize_label": (
        "city label",
        [("San Jose", "San Jose"), (" san jose ", "San Jose"), ("Springfield", "Springfield"), ("SPRINGFIELD", "Springfield"),
         ("  ", None), (None, None), ("San Juan", "San Juan"), ("Hagatna", "Hagatna")],
    ),
    "coalesce_zero_ports": (
        "id ev_level1_evse_num ev_level2_evse_num ev_dc_fast_num",
        [(1, 0, 4, 0), (2, 1, 0, 2), (3, 0, 6, 0), (4, 0, 2, 0), (5, 0, 0, 0), (6, 0, 2, 1), (7, 0, 1, 0), (8, 0, 2, 0)],
    ),
    "extract_year": ("station_id open_year", [(1, 2020), (2, 2022), (3, 2022), (4, 2020), (5, None), (6, 1994), (7, 2023)]),
    "guarded_ratio_values": ("state_abbr open_per_dcfast_station", [("CA", 3.0), ("AL", 1.0), ("PR", None)]),
    "share_of_total": (
        "state_abbr registration_year bev_share phev_share",
        [("AL", 2021, None, None), ("AL", 2022, 0.75, 0.25), ("CA", 2020, 0.75, 0.25), ("CA", 2022, 0.75, 0.25), ("WY", 2022, 0.5, 0.5)],
    ),
}


def _values(df, columns):
    """Chosen columns as sorted rows, dates and times as text."""
    rows = [tuple(str(v) if isinstance(v, dt.date) else v for v in row) for row in df.select(*columns.split()).collect()]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("name", BLOCK_ROWS)
def test_block_values(spark, golden, name):
    columns, expected = BLOCK_ROWS[name]
    assert _values(getattr(blocks, name)(spark, golden), columns) == sorted(expected, key=repr)


def test_series_aligned_with_registrations(spark, golden):
    rows = blocks.left_join_composite(spark, golden).where("new_stations > 0 OR total_ev_count IS NOT NULL")
    assert _values(rows, "state_abbr vintage_year new_stations total_ev_count") == [
        ("AL", 2021, 0, 0), ("AL", 2022, 0, 40), ("CA", 2020, 2, 400), ("CA", 2022, 1, 800), ("PR", 2023, 1, None), ("WY", 2022, 0, 10),
    ]


def test_scope_and_connector_lists(spark, golden, tmp_path):
    # Made-up changes to the delivered records: each of the first five breaks one rule of the scope.
    records = spark.read.parquet(f"{golden}/station_records.parquet")
    changes = {"fuel_type": (1, "CNG"), "country": (2, "CA"), "access_code": (3, "private"), "status_code": (4, "X"),
               "feed_token": (5, "2022-11-01T00:00:00Z")}
    for column, (station, value) in changes.items():
        records = records.withColumn(column, F.when(F.col("id") == station, value).otherwise(F.col(column)))
    lists = F.expr("CASE id WHEN 6 THEN array('J1772', 'CHADEMO') WHEN 7 THEN array() WHEN 8 THEN NULL ELSE ev_connector_types END")
    records.withColumn("ev_connector_types", lists).write.parquet(f"{tmp_path}/station_records.parquet")
    assert _values(blocks.feed_scope_filter(spark, str(tmp_path)), "id") == [(6,), (7,), (8,)]
    assert _values(blocks.array_to_delimited(spark, str(tmp_path)), "id connectors") == [
        (1, "J1772"), (2, "J1772"), (3, "J1772"), (4, "J1772"), (6, "J1772,CHADEMO"), (7, None), (8, None),
    ]
    assert blocks.scan_table(spark, str(tmp_path)).count() == 8
