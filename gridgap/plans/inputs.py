"""The landed inputs every model starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridgap.operators.conform import bounded_broadcast
from gridgap.sources import tables
from gridgap.sources.seeds import REGISTRATIONS_SCHEMA, STATE_DIM_SCHEMA, with_declared_types


def station_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, tables.STATION_RECORDS)


def feed_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, tables.FEED_ENVELOPES)


def station_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, tables.STATION_PAGES)


def feed_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, tables.FEED_MANIFESTS)


def feed_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, tables.FEED_POLLS)


def population_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, tables.POPULATION_PAYLOADS)


def registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registration seed with its declared types."""
    return with_declared_types(tables.read_table(spark, base_dir, tables.EV_REGISTRATIONS), REGISTRATIONS_SCHEMA)


def state_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """The conformed dimension with declared types, broadcast once its size is checked."""
    dim = with_declared_types(tables.read_table(spark, base_dir, tables.STATE_DIM), STATE_DIM_SCHEMA)
    return bounded_broadcast(dim)
