"""Hand-kept seeds and the conformed dimension, with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

STATE_DIM_SCHEMA = StructType(
    [
        StructField("state_fips", StringType()),
        StructField("state_name", StringType()),
        StructField("state_abbr", StringType()),
        StructField("census_region", StringType()),
    ]
)

REGISTRATIONS_SCHEMA = StructType(
    [
        StructField("state_name", StringType()),
        StructField("registration_year", IntegerType()),
        StructField("bev_count", LongType()),
        StructField("phev_count", LongType()),
    ]
)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV seed with a header row and inferred column types."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV seed read with declared types, so codes such as '01' keep their zero."""
    return spark.read.schema(schema).csv(path, header=True, mode="FAILFAST")


def with_declared_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Project a seed to its declared columns and types (a failing cast raises)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
