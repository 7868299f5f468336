"""Building blocks on their own: each runs on clean and odd tables, and the
non-trivial ones match a brute-force computation."""

import inspect

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridgap.operators.ranking import global_row_number, row_number_within
from gridgap.plans import blocks, curated

BLOCKS = sorted(
    name
    for name, fn in inspect.getmembers(blocks, inspect.isfunction)
    if fn.__module__ == blocks.__name__ and not name.startswith("_")
)


@pytest.mark.parametrize("name", BLOCKS)
def test_block_runs(spark, odd, name):
    df = getattr(blocks, name)(spark, odd)
    assert df.count() >= 0


def test_distributed_ranks_match_sorting(spark, sf001):
    cities = curated.fct_stations_by_city(spark, sf001)
    ranked = row_number_within(
        global_row_number(cities, [F.desc("total_stations"), F.asc("city"), F.asc("state_fips")], "national_rank", 5),
        ["state_fips"],
        [F.desc("total_stations"), F.asc("city")],
        "state_rank",
    ).toPandas()
    expected = cities.toPandas()
    expected = expected.sort_values(["total_stations", "city", "state_fips"], ascending=[False, True, True], kind="mergesort")
    expected["national_rank"] = range(1, len(expected) + 1)
    expected["state_rank"] = (
        expected.sort_values(["state_fips", "total_stations", "city"], ascending=[True, False, True], kind="mergesort")
        .groupby("state_fips")
        .cumcount()
        + 1
    )
    merged = ranked.merge(expected, on=["state_fips", "city"], suffixes=("", "_expected"))
    assert len(merged) == len(expected) == len(ranked)
    assert (merged.national_rank == merged.national_rank_expected).all()
    assert (merged.state_rank == merged.state_rank_expected).all()


def test_ranks_split_a_hot_group(spark):
    # Made-up frame: one group holds most rows, ranked over many ranges.
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, v int")
    ranked = row_number_within(df, ["g"], [F.desc("v")], "r").toPandas()
    for g, part in ranked.groupby("g"):
        ordered = part.sort_values("v", ascending=False)
        assert list(ordered.r) == list(range(1, len(part) + 1))


def test_running_total_equals_series(spark, sf001):
    got = blocks.running_total(spark, sf001).toPandas().set_index(["state_fips", "vintage_year"]).sort_index()
    series = curated.fct_stations_by_state_year(spark, sf001).toPandas().set_index(["state_fips", "vintage_year"]).sort_index()
    pd.testing.assert_series_equal(got.cumulative_stations, series.cumulative_stations, check_dtype=False)
