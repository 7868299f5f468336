"""Approximate statistics within their error bounds, and the forecast against a brute-force fit."""

import numpy as np
import pytest

from gridgap.plans import approx, curated, forecast
from gridgap.plans.reference_sql import reference_sql
from tests.duck_compare import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_networks_within_5pct(spark, request, which):
    base = request.getfixturevalue(which)
    est = approx.approx_distinct_networks_by_state(spark, base).toPandas().set_index("state_fips")
    exact = curated.fct_stations_by_state(spark, base).toPandas().set_index("state_fips")["distinct_networks"]
    assert set(est.index) == set(exact.index)
    exact = exact.reindex(est.index)
    assert ((est["est_networks"] - exact).abs() <= 0.05 * exact).all()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_stations_per_network_within_2pct(spark, request, which):
    base = request.getfixturevalue(which)
    exact = duck(base).execute(
        "SELECT ev_network, count(DISTINCT id) AS n FROM station_records "
        "WHERE fuel_type = 'ELEC' AND ev_network IS NOT NULL AND ev_network <> '' GROUP BY 1"
    ).df().set_index("ev_network")["n"]
    est = approx.approx_distinct_stations_per_network(spark, base).toPandas().set_index("ev_network")["est_stations"]
    assert set(est.index) == set(exact.index)
    exact = exact.reindex(est.index)
    assert ((est - exact).abs() <= 0.02 * exact).all()


def test_top_cities_are_the_heaviest(spark, sf001):
    top = approx.approx_top_cities(spark, sf001, k=50).toPandas()
    cities = curated.fct_stations_by_city(spark, sf001).toPandas()
    exact = cities.set_index(["state_fips", "city"])["total_stations"]
    n_total = exact.sum()
    c_k = exact.sort_values(ascending=False).iloc[49]
    assert len(top) == 50
    for _, row in top.iterrows():
        assert abs(row.est_stations - exact[(row.state_fips, row.city)]) <= 0.001 * n_total
        assert exact[(row.state_fips, row.city)] >= c_k - 0.002 * n_total
    listed = set(zip(top.state_fips, top.city))
    assert all(key in listed for key, v in exact.items() if v > c_k + 0.002 * n_total)


def test_forecast_matches_least_squares(spark, sf001):
    series = curated.fct_stations_by_state_year(spark, sf001, 2026).toPandas()
    got = forecast.station_growth_forecast(spark, sf001, 2026, 5).toPandas().set_index("state_fips")
    assert len(got) == series.state_fips.nunique()
    for fips, g in series.groupby("state_fips"):
        w = g[(g.vintage_year >= 2021) & (g.vintage_year <= 2025)]  # 2026 is still under way
        y = w.new_stations.to_numpy(dtype=float)
        x = w.vintage_year.to_numpy(dtype=float)
        slope, intercept = np.polyfit(x, y, 1) if np.ptp(y) > 0 else (0.0, y.mean())
        expected_new = max(intercept + slope * 2027, 0.0)
        current = int(g.loc[g.vintage_year == 2026, "cumulative_stations"].iloc[0])
        row = got.loc[fips]
        assert row.current_stations == current
        assert row.projected_new_stations == pytest.approx(expected_new, rel=1e-6, abs=1e-6)
        assert row.forecast_stations == pytest.approx(current + expected_new, rel=1e-6, abs=1e-6)
