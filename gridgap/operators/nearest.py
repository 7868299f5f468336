"""Exact nearest neighbours on a sphere through a packed tree of boxes.

Targets are sorted into strips of latitude with equally many targets each, and cut
into blocks of neighbours; each block is known by its bounding box in space. Boxes rule out all blocks that
cannot hold the nearest target, first for whole batches of neighbouring
queries, then for each query, and only the remaining blocks are searched. The
number of boxes is bounded whatever the number of targets, so every task can
hold them. Nothing limits the distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer, QuantileDiscretizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gridgap.session import new_work_dir

EARTH_RADIUS_KM = 6371.0088
# Targets in a block at least, and blocks at most; blocks grow when there are more targets.
BLOCK_POINTS = 128
MAX_BLOCKS = 16_384
# Neighbouring queries that are compared with the boxes together.
QUERY_BATCH = 512
AXES = ["x", "y", "z"]


def valid_position(latitude: Column | str, longitude: Column | str) -> Column:
    """Whether a position is on the sphere; NULL and NaN aren't."""
    lat, lon = (F.col(c) if isinstance(c, str) else c for c in (latitude, longitude))
    # NaN compares greater than any number.
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Positions in degrees as points on the unit sphere, a row each."""
    lat, lon = np.radians(latitude), np.radians(longitude)
    return np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _by_strips(points: DataFrame, strips: Bucketizer, *tasks: int) -> DataFrame:
    """Neighbours beside each other: by strip of latitude, then by longitude."""
    order = ["_strip", "longitude", "latitude"]
    return strips.transform(points).repartitionByRange(*tasks, *order).sortWithinPartitions(*order).drop("_strip")


def _cut_blocks(size: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = unit_vectors(batch["latitude"].to_numpy(), batch["longitude"].to_numpy())
            parts = [points[i : i + size] for i in range(0, len(points), size)]
            yield pd.DataFrame(
                {axis: [part[:, i] for part in parts] for i, axis in enumerate(AXES)}
                | {"low": [part.min(axis=0) for part in parts], "high": [part.max(axis=0) for part in parts]}
            )

    return cut


def _between_boxes(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared least and greatest distance between points of one box and of others."""
    gap = np.maximum(0, np.maximum(lows - high, low - highs))
    span = np.maximum(highs - low, high - lows)
    return (gap**2).sum(axis=-1), (span**2).sum(axis=-1)


def _find_blocks(numbers: np.ndarray, lows: np.ndarray, highs: np.ndarray):
    """Blocks that may hold the nearest target, with the queries that must look there."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for start in range(0, len(batch), QUERY_BATCH):
                part = batch.iloc[start : start + QUERY_BATCH]
                places = part[["latitude", "longitude"]].to_numpy()
                points = unit_vectors(places[:, 0], places[:, 1])
                least, greatest = _between_boxes(points.min(axis=0), points.max(axis=0), lows, highs)
                near = np.flatnonzero(least <= greatest.min() * (1 + 1e-9))
                least, greatest = _between_boxes(points[:, None], points[:, None], lows[near], highs[near])
                wanted = least <= greatest.min(axis=1, keepdims=True) * (1 + 1e-9)
                for i in np.flatnonzero(wanted.any(axis=0)):
                    rows.append((int(numbers[near[i]]), places[wanted[:, i], 0], places[wanted[:, i], 1]))
            yield pd.DataFrame(rows, columns=["block", "latitudes", "longitudes"])

    return find


def _least_distances(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    """Distance in km from each listed query to the nearest point of its block."""
    for part in parts:
        found = []
        for latitudes, longitudes, x, y, z in zip(*part):
            queries, best = unit_vectors(latitudes, longitudes), np.full(len(latitudes), np.inf)
            targets = np.column_stack([x, y, z])
            for start in range(0, len(targets), BLOCK_POINTS):
                gaps = queries[:, None] - targets[start : start + BLOCK_POINTS]
                best = np.minimum(best, (gaps**2).sum(axis=-1).min(axis=1))
            found.append(2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(best) / 2)))
        yield pd.Series(found, dtype=object)


def nearest_distance(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Great-circle distance from every distinct position to the nearest target: (latitude, longitude, km).

    Both frames hold latitude and longitude in degrees; positions off the sphere
    are left out. Without targets no position gets a row.
    """
    on_sphere = valid_position("latitude", "longitude")
    targets = _stored(targets.where(on_sphere).select("latitude", "longitude").distinct(), "targets")
    total = targets.count()
    size = max(BLOCK_POINTS, -(-total // MAX_BLOCKS))
    if not total:
        return queries.where(on_sphere).select("latitude", "longitude").distinct().limit(0).withColumn("km", F.lit(None).cast("double"))
    # Strips of equal height would be far too high where the targets crowd, and a query would meet all blocks side by side.
    count = max(2, round((total / size) ** 0.5))
    strips = QuantileDiscretizer(numBuckets=count, inputCol="latitude", outputCol="_strip").fit(targets)
    arrays = ", ".join(f"{name} array<double>" for name in (*AXES, "low", "high"))
    blocks = _stored(
        _by_strips(targets, strips).mapInPandas(_cut_blocks(size), arrays).withColumn("block", F.monotonically_increasing_id()), "blocks"
    )
    boxes = blocks.select("block", "low", "high").collect()  # about MAX_BLOCKS rows at most
    positions = queries.where(on_sphere).select("latitude", "longitude").distinct()
    listed = "block long, latitudes array<double>, longitudes array<double>"
    find = _find_blocks(*(np.array([row[name] for row in boxes]) for name in ("block", "low", "high")))
    # Positions are few bytes but much work: without a number, adaptive execution would merge them into one task.
    spark = targets.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    searches = _by_strips(positions, strips, tasks).mapInPandas(find, listed).repartition(tasks, "block").join(blocks, "block")
    distances = pandas_udf(_least_distances, "array<double>")("latitudes", "longitudes", *AXES)
    return (
        searches.select(F.inline(F.arrays_zip("latitudes", "longitudes", distances.alias("km"))))
        .toDF("latitude", "longitude", "km")
        .groupBy("latitude", "longitude")
        .agg(F.min("km").alias("km"))
    )
