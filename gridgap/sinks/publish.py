"""Safe table replacement through a load log.

A Parquet overwrite that fails midway leaves nothing readable. Instead every
load writes a complete new folder and only then appends one row to the load
log; readers follow the newest log row. A failed or rejected load therefore
leaves the previous version readable, and the log row is also where a feed's
change token is remembered. One writer per warehouse is assumed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

LOAD_LOG = "_load_log"

LOAD_LOG_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("seq", LongType()),
        StructField("token", StringType()),
        StructField("path", StringType()),
        StructField("row_count", LongType()),
        StructField("status", StringType()),
        StructField("logged_at", TimestampType()),
        StructField("upto_batch", LongType()),
    ]
)

PUBLISHED = "published"
REJECTED = "rejected"


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """All log rows of a warehouse (empty when nothing was ever loaded)."""
    try:
        return spark.read.schema(LOAD_LOG_SCHEMA).parquet(f"{root}/{LOAD_LOG}")
    except AnalysisException:
        return spark.createDataFrame([], LOAD_LOG_SCHEMA)


def _latest(spark: SparkSession, root: str, table: str, status: str | None = PUBLISHED):
    log = load_log(spark, root).where(F.col("table_name") == table)
    if status:
        log = log.where(F.col("status") == status)
    rows = log.orderBy(F.desc("seq")).limit(1).collect()
    return rows[0] if rows else None


def _append_log(
    spark: SparkSession,
    root: str,
    table: str,
    token: str | None,
    path: str | None,
    rows: int | None,
    status: str,
    upto_batch: int | None = None,
) -> None:
    _append_entries(spark, root, [(table, token, path, rows, status, upto_batch)])


def _append_entries(spark: SparkSession, root: str, entries: list[tuple]) -> None:
    """Append log rows (table, token, path, rows, status, upto_batch) in one small write.

    Sequence numbers come from the clock in nanoseconds (one writer per
    warehouse), so appending needs no read of the log.
    """
    now = dt.datetime.now(dt.timezone.utc)
    base = time.time_ns()
    rows = [
        (table, base + i, token, path, count, status, now, upto)
        for i, (table, token, path, count, status, upto) in enumerate(entries)
    ]
    spark.createDataFrame(rows, LOAD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{LOAD_LOG}")


# Folders this process has written, so that it can remove its own and no others.
_written_here: set[str] = set()


class Published(NamedTuple):
    table: str
    path: str
    rows: int
    token: str | None = None


def write_version(df: DataFrame, root: str, table: str, token: str | None = None) -> Published:
    """Write df as a complete new version of a table; readers do not see it yet."""
    path = f"{root}/{table}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    _written_here.add(path)
    rows = df.sparkSession.read.parquet(path).count()
    return Published(table, path, rows, token)


def record_versions(spark: SparkSession, root: str, versions: list[Published]) -> None:
    """Make written versions current, all in one log append."""
    _append_entries(spark, root, [(v.table, v.token, v.path, v.rows, PUBLISHED, None) for v in versions])


def drop_superseded(spark: SparkSession, root: str) -> int:
    """Remove the table versions of a warehouse that this process wrote and that are no longer current.

    Current versions and those of other runs stay. Frames read from a removed
    version can't be evaluated any more. Returns how many were removed.
    """
    newest = load_log(spark, root).where(F.col("status") == PUBLISHED).groupBy("table_name").agg(F.max_by("path", "seq").alias("path"))
    current = {row["path"] for row in newest.collect()}
    old = [path for path in _written_here if path.startswith(f"{root}/") and path not in current]
    for path in old:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _written_here.discard(path)
    return len(old)


def publish(df: DataFrame, root: str, table: str, token: str | None = None) -> Published:
    """Write df to a new folder, then record it as the table's current version."""
    version = write_version(df, root, table, token)
    record_versions(df.sparkSession, root, [version])
    return version


def publish_staged(spark: SparkSession, root: str, table: str, staged_path: str, token: str, upto_batch: int, rows: int) -> None:
    """Publish a snapshot that is already stored as immutable staged batches.

    The log row names the staged folder, the snapshot and the last batch it
    includes; readers take exactly those batches, so nothing is copied and
    later batches stay invisible until the next log row.
    """
    _append_log(spark, root, table, token, staged_path, rows, PUBLISHED, upto_batch)


def latest_entry(spark: SparkSession, root: str, table: str):
    """The newest published log row of a table, or None."""
    return _latest(spark, root, table)


def record_rejection(spark: SparkSession, root: str, table: str, token: str | None) -> None:
    """Note a rejected load once per token; the published version stays as it was."""
    seen = (
        load_log(spark, root)
        .where((F.col("table_name") == table) & (F.col("status") == REJECTED) & F.col("token").eqNullSafe(F.lit(token)))
        .limit(1)
        .count()
    )
    if not seen:
        _append_log(spark, root, table, token, None, None, REJECTED)


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table's newest published version, whether a batch load or a stream published it."""
    entry = _latest(spark, root, table)
    if entry is None:
        raise LookupError(f"no published version of {table} in {root}")
    rows = spark.read.parquet(entry["path"])
    if entry["upto_batch"] is None:
        return rows
    # Tokens are ISO instants; left to itself, partition discovery would turn them into timestamps.
    schema = StructType([f for f in rows.schema if f.name not in ("batch", "feed_token")])
    staged = spark.read.schema(schema.add("batch", LongType()).add("feed_token", StringType())).parquet(entry["path"])
    chosen = (F.col("feed_token") == entry["token"]) & (F.col("batch") <= entry["upto_batch"])
    return staged.where(chosen).drop("batch", "feed_token")


def table_size(spark: SparkSession, root: str, table: str) -> int | None:
    """Row count of the table's current version, as recorded when it was published."""
    row = _latest(spark, root, table)
    return row["row_count"] if row else None


def stored_token(spark: SparkSession, root: str, table: str) -> str | None:
    """Change token of the newest successful load of a table."""
    row = _latest(spark, root, table)
    return row["token"] if row else None


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a staging model as a session view (it stores nothing)."""
    df.createOrReplaceTempView(name)
    return df
