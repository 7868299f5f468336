"""WARC archives: a Spark data source that reads them and a writer for pages.

Reading plans one partition per archive file. Each record's headers are parsed
first; filters on header columns are applied there, and the record's payload is
decoded only if the record passes and the schema asks for it. Writing is a plain
Spark text write, so it works on any file system Spark can reach.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
)
from pyspark.sql.types import StructType

from gridgap.llm import tables
from gridgap.operators.conform import bounded_broadcast
from gridgap.session import new_work_dir

HEADER_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long"
)
FULL_SCHEMA = HEADER_SCHEMA + ", payload string"
FIELDS = {
    "record_id": b"warc-record-id",
    "record_type": b"warc-type",
    "target_uri": b"warc-target-uri",
    "date": b"warc-date",
    "refers_to": b"warc-refers-to",
    "payload_digest": b"warc-payload-digest",
}
# Bytes skipped or copied at once.
CHUNK = 1 << 20
# Repeated payload digests up to this many rows are broadcast; more join by shuffle.
BROADCAST_DIGESTS = 1_000_000
# Records in one archive file, which is also what one reading task gets.
RECORDS_PER_FILE = 50_000


def read_headers(stream: BinaryIO) -> dict[bytes, bytes] | None:
    """Header block of the next record, names in lower case; None at the end of the archive."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    return _fields(stream)


def _fields(stream: BinaryIO) -> dict[bytes, bytes]:
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _skip(stream: BinaryIO, size: int) -> None:
    while size > 0 and (chunk := stream.read(min(size, CHUNK))):
        size -= len(chunk)


def _column(fields: dict[bytes, bytes], name: str) -> str | None:
    value = fields.get(FIELDS[name])
    if value is None:
        return None
    text = value.decode("utf-8", "replace")
    if name == "payload_digest":
        return text.rpartition(":")[2]
    return text.removeprefix("<").removesuffix(">") if name in ("record_id", "refers_to") else text


def read_records(stream: BinaryIO, columns: list[str], wanted: Callable[[dict], bool]) -> Iterator[tuple]:
    """Rows of an archive's records whose headers are wanted.

    payload_bytes is the size of the full payload: the HTTP Content-Length
    where the record has one (a revisit carries no payload), else the block's
    size after any HTTP headers.
    """
    while (fields := read_headers(stream)) is not None:
        size = int(fields.get(b"content-length", 0))
        row = {name: _column(fields, name) for name in FIELDS}
        if not wanted(row):
            _skip(stream, size)
            continue
        if fields.get(b"content-type", b"").startswith(b"application/http"):
            start = _Counted(stream)
            start.readline()
            http = _fields(start)
            size -= start.used
            row["payload_bytes"] = int(http.get(b"content-length", size))
        else:
            row["payload_bytes"] = size
        if "payload" in columns:
            row["payload"] = stream.read(size).decode("utf-8", "replace") if row["record_type"] != "revisit" else None
        else:
            _skip(stream, size)
        yield tuple(row[c] for c in columns)


class _Counted:
    """Counts the bytes of the lines read from a stream."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.used = stream, 0

    def readline(self) -> bytes:
        line = self.stream.readline()
        self.used += len(line)
        return line


def open_archive(path: str) -> BinaryIO:
    """Buffered bytes of an archive, unpacked when gzipped as a whole or record by record."""
    system, name = fs.FileSystem.from_uri(path)
    raw = io.BufferedReader(system.open_input_stream(name, compression=None), CHUNK)
    return gzip.open(raw) if raw.peek(2)[:2] == b"\x1f\x8b" else raw


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, paths: list[str], columns: list[str]):
        self.paths, self.columns = paths, columns
        self.equal: list[tuple[str, tuple]] = []
        self.prefixes: list[tuple[str, str]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over comparisons of header columns with constants; Spark keeps the rest."""
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name not in FIELDS:
                yield f
            elif isinstance(f, EqualTo):
                self.equal.append((name, (f.value,)))
            elif isinstance(f, In):
                self.equal.append((name, tuple(f.value)))
            elif isinstance(f, StringStartsWith):
                self.prefixes.append((name, f.value))
            elif isinstance(f, IsNotNull):
                self.prefixes.append((name, ""))
            else:
                yield f

    def wanted(self, row: dict) -> bool:
        return all(row[name] is not None and row[name] in values for name, values in self.equal) and all(
            row[name] is not None and row[name].startswith(prefix) for name, prefix in self.prefixes
        )

    def partitions(self) -> list[ArchiveFile]:
        return [ArchiveFile(path) for path in self.paths]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        with open_archive(partition.path) as stream:
            yield from read_records(stream, self.columns, self.wanted)


class WarcDataSource(DataSource):
    """`spark.read.format("warc").schema(...).option("files", newline-separated URIs)`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return FULL_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader([p for p in self.options.get("files", "").split("\n") if p], schema.names)


def archive_files(spark: SparkSession, folder: str) -> list[str]:
    """URIs of the files of a folder, listed by Spark on whatever file system holds it."""
    names = spark.read.format("binaryFile").load(folder).select(F.col("_metadata.file_path").alias("path"))
    return sorted(row["path"] for row in names.collect())


def read_warc(spark: SparkSession, folder: str, schema: str = FULL_SCHEMA) -> DataFrame:
    """Records of all archives in a folder; a schema without `payload` skips the payloads."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").schema(schema).option("files", "\n".join(archive_files(spark, folder))).load()


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in upper-case base 32."""
    digits = F.sha1(payload.cast("binary"))
    # 5 hexadecimal digits are 20 bits, which are 4 digits in base 32.
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_uri(id_: Column) -> Column:
    """URN of a record made from a long id; ids that are NULL share a URN of their own."""
    digits = F.lpad(F.lower(F.hex(id_)), 16, "0")
    urn = F.concat(F.lit("urn:uuid:"), F.substring(digits, 1, 8), F.lit("-"), F.substring(digits, 9, 4), F.lit("-"), F.substring(digits, 13, 4), F.lit("-8000-000000000000"))
    return F.coalesce(urn, F.lit("urn:uuid:00000000-0000-0000-0000-000000000000"))


def id_of_record(uri: Column) -> Column:
    """The long id inside a URN made by record_uri."""
    digits = F.regexp_replace(F.substring(uri, 10, 18), "-", "")
    return F.when(F.substring(uri, 29, 1) == "8", F.conv(digits, 16, -10).cast("long"))


def _header(name: str, value: Column) -> Column:
    """One header line; nothing when the value is NULL. Control characters are percent-encoded."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def write_warc(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, compression: str = "gzip") -> None:
    """Archive (page_id long, url, html) as WARC records in a new folder.

    Of pages with equal payloads of at least `min_revisit_bytes` bytes, the one
    with the smallest page_id is a response with the payload and the others
    are revisits that refer to it. NULL html is an empty payload; a NULL url
    leaves the header out; rows repeated with the smallest id are all responses.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    records = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    repeated = (
        records.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy(F.col("digest").alias("known"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1 AND first_id IS NOT NULL")
        .drop("copies")
    )
    joined = records.join(bounded_broadcast(repeated, BROADCAST_DIGESTS), F.col("digest") == F.col("known"), "left")
    size = F.octet_length("payload")
    revisit = F.coalesce(F.col("first_id") != F.col("page_id"), F.col("first_id").isNotNull())
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    profile = F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", F.concat(F.lit("<"), record_uri(F.col("page_id")), F.lit(">"))),
        _header("WARC-Date", F.lit(now)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<"), record_uri(F.col("first_id")), F.lit(">")))),
        _header("WARC-Profile", F.when(revisit, profile)),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        F.col("block"),
    )
    joined.withColumn("block", block).select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).option("compression", compression).text(folder)


def archive_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page and list the records found in the archives.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to);
    only headers are read back.
    """
    folder = new_work_dir(spark, "warc")
    write_warc(tables.pages(spark, base_dir), folder)
    return read_warc(spark, folder, HEADER_SCHEMA).select(
        id_of_record(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        id_of_record(F.col("refers_to")).alias("refers_to"),
    )
