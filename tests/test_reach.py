"""Distances to the nearest fast station against measuring all pairs; the positions are made up."""

import math
import random

import pytest
from pyspark import TaskContext

from gridgap.operators import nearest
from gridgap.plans import reach
from gridgap.plans.reference_sql import reference_sql
from tests.duck_compare import assert_same


def kilometres(a: tuple, b: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * nearest.EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(half)))


@pytest.mark.parametrize("block_points, max_blocks", [(4, 1000), (4, 5), (128, 16_384)])
def test_distances_equal_brute_force_anywhere(spark, monkeypatch, block_points, max_blocks):
    monkeypatch.setattr(nearest, "BLOCK_POINTS", block_points)
    monkeypatch.setattr(nearest, "MAX_BLOCKS", max_blocks)
    rng = random.Random(2)
    crowd = [(40 + rng.random() / 10, -75 + rng.random() / 10) for _ in range(150)]
    targets = crowd + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(50)] + [(10.0, 179.99)]
    queries = crowd[:5] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)] + [(90.0, 0.0), (10.0, -179.99), (-90.0, 5.0)]
    odd = [(None, 1.0), (float("nan"), 1.0), (91.0, 0.0), (0.0, 181.0)]
    schema = "latitude double, longitude double"
    found = nearest.nearest_distance(spark.createDataFrame(queries + queries[:3] + odd, schema), spark.createDataFrame(targets + odd, schema))
    got = {(r["latitude"], r["longitude"]): r["km"] for r in found.collect()}
    assert got.keys() == set(queries)
    for place, km in got.items():
        assert math.isclose(km, min(kilometres(place, t) for t in targets), rel_tol=1e-9, abs_tol=1e-6)
    assert all(got[place] == 0 for place in crowd[:5])


def test_searches_are_shared_among_tasks(spark, monkeypatch, tmp_path):
    find_blocks, notes = nearest._find_blocks, str(tmp_path)

    def noting(*boxes):
        find = find_blocks(*boxes)

        def noted(batches):
            for batch in batches:
                if len(batch):
                    open(f"{notes}/{TaskContext.get().partitionId()}", "w").close()
                yield from find(iter([batch]))

        return noted

    monkeypatch.setattr(nearest, "_find_blocks", noting)
    places = spark.range(2000).selectExpr("40 + id % 50 / 100D AS latitude", "-75 + id / 4000D AS longitude")
    assert nearest.nearest_distance(places, places.where("longitude < -74.9")).count() == 2000
    assert len(list(tmp_path.iterdir())) >= 4


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distance_by_city_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(reach.fast_charging_distance_by_city(spark, base), reference_sql("fast_charging_distance_by_city"), base, rel_tol=1e-6)


def test_distances_are_unknown_without_a_fast_station(spark, sf0001):
    stations = reach.stg_stations(spark, sf0001).where("coalesce(ev_dc_fast_num, 0) = 0")
    rows = reach.distance_by_city(stations).collect()
    assert rows and all(r["nearest_km"] is None and r["mean_km"] is None for r in rows)
