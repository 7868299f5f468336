"""Supply by delivery and opening year, and energy prices, against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from gridgap.plans import supply_trends
from gridgap.plans.curated import fct_stations_by_city
from gridgap.plans.reference_sql import reference_sql
from tests.duck_compare import assert_same


@pytest.mark.parametrize("name", ["city_supply_by_snapshot", "connector_mix_by_open_year", "energy_price_by_state_network"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    assert_same(getattr(supply_trends, name)(spark, base), reference_sql(name), base)


def test_newest_snapshot_agrees_with_the_city_table(spark, sf0001):
    supply = supply_trends.city_supply_by_snapshot(spark, sf0001)
    newest = supply.agg(F.max("feed_token")).scalar()
    columns = ["state_fips", "city", F.col("stations").alias("total_stations")]
    now = fct_stations_by_city(spark, sf0001).select("state_fips", "city", "total_stations")
    assert sorted(supply.where(F.col("feed_token") == newest).select(*columns).collect()) == sorted(now.collect())


def test_only_amounts_by_the_kilowatt_hour_are_energy_prices(spark):
    # Price texts made up for this test.
    texts = {
        "$0.35/kWh": ["0.35"],
        "$.35 per KWH, then $2 / kwh": [".35", "2"],
        "$3 per hour plus $0.20perkWh": ["0.20"],
        "0.35/kWh; $1/min; $5 session": [],
        "": [],
    }
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", F.regexp_extract_all("text", F.lit(supply_trends.ENERGY_PRICE), F.lit(1)).alias("prices")
    )
    assert {r["text"]: r["prices"] for r in found.collect()} == texts
