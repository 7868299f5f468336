"""Removal of passages that repeat across a corpus, found with one FM-index per shard.

Every run of WINDOW_WORDS words is a window, and a word goes when a window over
it also starts earlier in the corpus. Windows are dealt to shards by their
anchor, the smallest hash among the shorter word runs inside them, so equal
windows always meet while a document's neighbouring windows stay together. Only
passages whose anchor occurs again leave their document. Equal passages are
merged before they travel; each shard then indexes its passages, streams them
through the index and reports the windows that occur there for the first time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gridgap.llm import tables
from gridgap.llm.fm_index import FmIndex
from gridgap.operators.conform import bounded_broadcast

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
# Different passages with one anchor beyond which each window is dealt by its own hash.
ANCHOR_PASSAGES = 2_000
# Crowded anchors sent to every task, 8 bytes each; if there are more, the passages are shuffled to them.
SENT_ANCHORS = 500_000
# A shard holds about this many passages.
SHARD_PASSAGES = 20_000
MIN_SHARDS = 48
HASH_BYTES = 8
DOC = ["doc", "part"]


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space."""
    words = (text or "").encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def passages(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a document's windows into runs over one anchor: first window, number of windows, anchor.

    A window that occurs twice in a document lies over two anchors of equal hash.
    """
    total = len(hashes) - WINDOW_WORDS + 1
    if total < 1:
        return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int64)
    grams, length = hashes, 1
    while length < ANCHOR_WORDS:
        grams = grams[:-length] * np.uint64(0x9E3779B97F4A7C15) + grams[length:]
        grams = (grams ^ grams >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
        length *= 2
    # The leftmost smallest gram of every window, from ever wider neighbourhoods.
    least, place, covered, wanted = grams, np.arange(len(grams)), 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        right = least[step:] < least[:-step]
        least, place = np.where(right, least[step:], least[:-step]), np.where(right, place[step:], place[:-step])
        covered += step
    starts = np.append(0, np.flatnonzero(place[1:] != place[:-1]) + 1)
    return starts.astype(np.int32), np.diff(starts, append=total).astype(np.int32), least[starts].view(np.int64)


def _document_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [passages(word_hashes(text)) for text in batch["text"]]
        sizes = [len(starts) for starts, _, _ in found]
        starts, windows, anchors = (np.concatenate(part) for part in zip(*found)) if found else ([], [], [])
        yield pd.DataFrame(
            {
                "doc": np.repeat(batch["doc"].to_numpy(), sizes),
                "part": np.repeat(batch["part"].to_numpy(), sizes),
                "at": starts,
                "windows": windows,
                "anchor": anchors,
            }
        )


def _cut_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word hashes of the passages listed beside each text."""
    for batch in batches:
        columns = {name: [] for name in ("doc", "part", "at", "windows", "anchor", "words")}
        for row in batch.itertuples(index=False):
            data = word_hashes(row.text).tobytes()
            columns["doc"].append(np.full(len(row.ats), row.doc))
            columns["part"].append(np.full(len(row.ats), row.part))
            columns["at"].append(row.ats)
            columns["windows"].append(row.counts)
            columns["anchor"].append(row.anchors)
            ends = row.ats + row.counts + WINDOW_WORDS - 1
            columns["words"].extend(data[HASH_BYTES * a : HASH_BYTES * b] for a, b in zip(row.ats.tolist(), ends.tolist()))
        words = columns.pop("words")
        if words:
            yield pd.DataFrame({name: np.concatenate(values) for name, values in columns.items()} | {"words": words})


def first_windows(shard: pd.DataFrame) -> pd.DataFrame:
    """Which windows of a shard's passages occur there for the first time, as one bit each."""
    shard = shard.sort_values(["doc", "part", "at"])
    lengths = np.fromiter(map(len, shard["words"]), np.int64, len(shard)) // HASH_BYTES
    numbers = np.unique(np.frombuffer(b"".join(shard["words"]), np.uint64), return_inverse=True)[1]
    starts = np.cumsum(lengths + 1) - lengths - 1
    text = np.zeros(int(lengths.sum()) + len(shard), np.int64)  # a separator after each passage
    text[np.arange(len(numbers)) + np.repeat(np.arange(len(shard)), lengths)] = numbers + 1
    found = FmIndex(text, WINDOW_WORDS).windows(starts + lengths, lengths - WINDOW_WORDS + 1)
    at = np.flatnonzero(found >= 0)
    first = at[np.unique(found[at], return_index=True)[1]]
    passage = np.searchsorted(starts, first, side="right") - 1
    bits = np.zeros(len(shard), np.uint64)
    np.bitwise_or.at(bits, passage, np.uint64(1) << (first - starts[passage]).astype(np.uint64))
    result = shard[["doc", "part", "at"]].assign(first=bits.view(np.int64))
    return result[result["first"] != 0]


def _merged(found: DataFrame, keys: list[str]) -> DataFrame:
    """Equal passages once each, with their earliest place."""
    return found.groupBy(*keys, "words").agg(F.min(F.struct(*DOC, "at")).alias("place")).select(*keys, "words", "place.*")


def _sharded(found: DataFrame) -> DataFrame:
    """Deal passages to shards of bounded size; those of crowded anchors go window by window."""
    sizes = tables.written(found.groupBy("anchor").count(), "anchor-sizes")
    # Few by nature, at most one anchor in ANCHOR_PASSAGES passages; sent to all tasks, they leave the passages in place.
    crowded = bounded_broadcast(sizes.where(F.col("count") > ANCHOR_PASSAGES).select("anchor"), SENT_ANCHORS)
    windows = F.expr(
        f"transform(sequence(0, cast(length(words) / {HASH_BYTES} as int) - {WINDOW_WORDS}),"
        f" i -> substring(words, {HASH_BYTES} * i + 1, {HASH_BYTES * WINDOW_WORDS}))"
    )
    single = (
        found.join(crowded, "anchor", "left_semi")
        .select(*DOC, "at", F.posexplode(windows).alias("offset", "words"))
        .withColumn("at", F.col("at") + F.col("offset"))
    )
    keyed = found.join(crowded, "anchor", "left_anti").select("words", *DOC, "at", F.col("anchor").alias("key")).unionByName(
        _merged(single, []).withColumn("key", F.xxhash64("words"))
    )
    total = sizes.agg(F.coalesce(F.sum(F.when(F.col("count") > ANCHOR_PASSAGES, F.lit(ANCHOR_WORDS)).otherwise(1) * F.col("count")), F.lit(0)))
    shards = max(MIN_SHARDS, total.first()[0] // SHARD_PASSAGES)
    return keyed.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents in reading order: by id, NULL first, then by a checksum of the text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    return docs.select(F.col(id_col).alias("doc_id"), doc.alias("doc"), F.crc32(text.cast("binary")).alias("part"), text.alias("text"))


def repeated_windows(keyed: DataFrame) -> DataFrame:
    """Per document with any, its passages whose anchor occurs again and their first-time windows.

    Returns (doc, part, spans): spans of `windows` windows from word `at` on that
    may repeat, and others whose bits in `first` mark windows that don't.
    """
    place = "doc long, part long, at int"
    source = keyed.select(*DOC, "text")
    found = source.mapInPandas(_document_passages, f"{place}, windows int, anchor long")
    with tables.written_for_now(found, "passages") as every:
        # Written, so that a skewed join can deal a common anchor's rows to several tasks.
        common = every.groupBy("anchor").count().where("count > 1").select("anchor")
        with tables.written_for_now(common, "common-anchors") as again:
            candidates = tables.written(every.join(again, "anchor"), "repeated-anchors")
    listed = candidates.groupBy(*DOC).agg(F.collect_list(F.struct("at", "windows", "anchor")).alias("all"))
    listed = listed.select(*DOC, F.col("all.at").alias("ats"), F.col("all.windows").alias("counts"), F.col("all.anchor").alias("anchors"))
    cut = source.join(listed, DOC).mapInPandas(_cut_passages, f"{place}, windows int, anchor long, words binary")
    merged = tables.written(_merged(cut, ["anchor"]), "different-passages")
    first = _sharded(merged).groupBy("shard").applyInPandas(first_windows, f"{place}, first long")
    spans = candidates.select(*DOC, "at", "windows", F.lit(0).cast("long").alias("first")).unionByName(
        first.withColumn("windows", F.lit(0))
    )
    return spans.groupBy(*DOC).agg(F.collect_list(F.struct("at", "windows", "first")).alias("spans"))


def removed_words(n_words: int, ats: np.ndarray, counts: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Which words of a document stand in a window that occurs earlier."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, ats, (counts > 0).astype(np.int64))
    np.add.at(edges, ats + counts, -(counts > 0).astype(np.int64))
    repeats = np.cumsum(edges) > 0
    marked = firsts != 0
    bits = np.unpackbits(firsts[marked].astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    passage, offset = np.nonzero(bits)
    repeats[ats[marked][passage] + offset] = False
    starts = np.flatnonzero(repeats)
    edges = np.zeros(n_words + 1, np.int64)
    edges[starts] += 1
    np.add.at(edges, starts + WINDOW_WORDS, -1)
    return np.cumsum(edges)[:n_words] > 0


def _without_repeats(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, ats, counts, firsts in zip(*batch):
            words = text.encode().split()
            gone = np.zeros(len(words), bool) if ats is None else removed_words(len(words), ats, counts, firsts)
            kept = compress(words, (~gone).tolist()) if gone.any() else words
            rows.append((len(words), int(gone.sum()), b" ".join(kept).decode()))
        yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the passages of WINDOW_WORDS words or more that occur earlier in the corpus.

    Returns (doc_id, n_words, n_removed, kept), a row per document; `kept` joins
    the remaining words by single spaces. Earlier means a smaller id, or an
    earlier place in the same document. NULL and empty texts have no words and
    keep none. Rows that repeat an id and text count as one document and get the
    same result; rows that repeat an id with another text follow each other in
    a fixed order; a NULL id comes before all others. Other columns aren't read.
    """
    keyed = _keyed(docs, id_col, text_col)
    joined = keyed.join(repeated_windows(keyed), DOC, "left")
    without = pandas_udf(_without_repeats, "n_words long, n_removed long, kept string")
    result = without("text", F.col("spans.at"), F.col("spans.windows"), F.col("spans.first"))
    return joined.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def kept_text_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's word counts before and after removal, and a digest of what is left."""
    kept = drop_repeated_passages(tables.documents(spark, base_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
