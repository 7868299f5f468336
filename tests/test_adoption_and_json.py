"""The adoption forecast on its held-out year, and typed JSON entries; small values are made up."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridgap.plans import blocks, forecast
from gridgap.plans.curated import fct_ev_adoption_by_state_year
from gridgap.sources.json_text import typed_entries, whole_value


def test_held_out_error_is_at_most_half_of_repeating_the_year_before(spark, sf001):
    rows = forecast.ev_adoption_forecast(spark, sf001).collect()
    totals = {}
    for r in fct_ev_adoption_by_state_year(spark, sf001).collect():
        key = r["state_fips"], r["registration_year"]
        totals[key] = max(totals.get(key, 0), r["total_ev_count"])
    error = naive = 0
    for r in rows:
        before = max(year for fips, year in totals if fips == r["state_fips"] and year < r["last_year"])
        error += abs(r["holdout_total"] - r["last_total"])
        naive += abs(totals[r["state_fips"], before] - r["last_total"])
    assert len(rows) > 40 and error <= naive / 2


def test_held_out_forecast_ignores_the_last_year(spark, sf0001):
    adoption = fct_ev_adoption_by_state_year(spark, sf0001)
    last = adoption.agg(F.max("registration_year")).first()[0]
    changed = adoption.withColumn("total_ev_count", F.when(F.col("registration_year") == last, 7 * F.col("total_ev_count")).otherwise(F.col("total_ev_count")))
    kept, moved = ({r["state_fips"]: r["holdout_total"] for r in forecast.adoption_forecast(a).where(F.col("last_year") == last).collect()} for a in (adoption, changed))
    assert kept and kept == pytest.approx(moved)


def test_forecast_by_hand(spark):
    rows = [("1", y, t) for y, t in ((2020, 10), (2021, 20), (2022, 40), (2023, 60))] + [("2", 2022, 60), ("2", 2023, 90)]
    rows += [("3", y, 0) for y in range(2020, 2024)]
    table = spark.createDataFrame(rows, "state_fips string, registration_year int, total_ev_count long")
    table = table.withColumns({"state_abbr": F.lit("x"), "state_name": F.lit("x")})
    got = {r["state_fips"]: (r["last_year"], r["last_total"], r["forecast_total"], r["holdout_total"]) for r in forecast.adoption_forecast(table).collect()}
    assert got == {"1": (2023, 60, 60 * 150 / 100, 40 * 2.0), "3": (2023, 0, 0.0, 0.0)}


def test_entries_are_cast_by_key_and_position_and_fail_on_bad_values(spark):
    def read(body, path):
        return spark.range(1).select(*typed_entries(whole_value(F.lit(body)), {"n": (path, "bigint")})).first()["n"]

    assert read('{"a": 5}', "$.a") == 5 and read('["x", "7"]', "$[1]") == 7
    assert read('{"a": null}', "$.a") is None and read("[]", "$[1]") is None
    for body, path in (('{"a": "N/A"}', "$.a"), ('["x", "7.5x"]', "$[1]")):
        with pytest.raises(PySparkException):
            read(body, path)
