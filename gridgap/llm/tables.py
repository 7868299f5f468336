"""The text tables the operators read, and written intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap.session import new_work_dir
from gridgap.sources.tables import read_table

# ASCII white space as a regular expression.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pages")


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labels")


def benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "benchmark")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame below the shared folder and read it back.

    Costly columns are computed once, the plan's lineage ends here, and a lost
    executor costs only the unfinished tasks.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def written_for_now(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `written`, but the folder goes when the block ends.

    For large intermediate results that only other written frames are made of.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def drawn(rows: DataFrame, max_rows: int, id_col: str = "doc_id") -> DataFrame:
    """About `max_rows` rows at most, drawn by a hash of their id, so that a run repeats exactly."""
    fraction = min(1.0, max_rows / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < F.lit(int(fraction * 1_000_000)))
