"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds one bit per position: whether most of the document's
shingle hashes have that bit set. Similar texts differ in few bits. To find
all pairs within d bits, the 64 positions are split into d + 1 blocks: such a
pair agrees on at least one whole block, so only fingerprints sharing a block
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gridgap.llm import tables
from gridgap.llm.components import connected_components
from gridgap.llm.worker_memory import releasing
from gridgap.operators.conform import bounded_broadcast

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Shingle hashes whose bits are counted at once; bounds memory for long texts.
HASHES_PER_BLOCK = 1 << 16
# Documents to drop up to this many are broadcast; more join by shuffle.
BROADCAST_IDS = 2_000_000
# Buckets with more distinct fingerprints are split by further bits before any comparison.
BUCKET_MAX = 1024
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint of a text; 0 when it has no word."""
    words = (text or "").encode().lower().split()  # on bytes, both act on ASCII only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    total = len(words) - size + 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), "<u8", total)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, HASHES_PER_BLOCK):
        block = hashes[start : start + HASHES_PER_BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint_udf(shingle_words: int = SHINGLE_WORDS):
    """Column function text -> fingerprint as a signed long."""

    @pandas_udf("long")
    @releasing
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = np.fromiter((fingerprint(t, shingle_words) for t in batch), np.uint64, len(batch))
            yield pd.Series(values.view(np.int64))

    return fingerprints


def split_positions(mask: int, parts: int) -> list[int]:
    """Divide the positions outside `mask` into blocks and add each block to the mask."""
    free = [i for i in range(64) if not mask >> i & 1]
    blocks = [free[len(free) * p // parts : len(free) * (p + 1) // parts] for p in range(parts)]
    return [mask | sum(1 << i for i in block) for block in blocks]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _bucketed(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """One row per fingerprint and mask; bucket = the bits under the mask."""
    return fingerprints.withColumn("mask", F.explode(F.array(*[F.lit(_signed(m)) for m in masks]))).withColumn(
        "bucket", F.col("fp").bitwiseAND(F.col("mask"))
    )


def link_members(fps: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Edges that connect all members of one bucket reachable over links, one per member at most."""
    edges = []
    waiting = np.arange(len(fps))
    while len(waiting):
        reached, waiting = waiting[:1], waiting[1:]
        root = int(nodes[reached[0]])
        while len(reached) and len(waiting):
            near = np.zeros(len(waiting), bool)
            for i in reached:
                near |= np.bitwise_count(fps[waiting] ^ fps[i]) <= max_bits
            reached, waiting = waiting[near], waiting[~near]
            edges.extend((int(n), root) for n in nodes[reached])
    return edges


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) between nodes whose fingerprints link, directly or over others in their bucket.

    `fingerprints` holds distinct fingerprints: (node long, fp long). Buckets
    with over BUCKET_MAX members are split again by the positions not yet
    compared; a close pair still agrees on one of the new blocks, so no link is
    lost and no task compares more than BUCKET_MAX members with each other.
    """

    @pandas_udf("array<struct<a:long,b:long>>")
    @releasing
    def links(members: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in members:
            out = []
            for bucket in batch:
                pairs = np.array([(m["node"], m["fp"]) for m in bucket], np.int64)
                out.append([{"a": a, "b": b} for a, b in link_members(pairs[:, 1].view(np.uint64), pairs[:, 0], max_bits)])
            yield pd.Series(out)

    masks = split_positions(0, max_bits + 1)
    level = _bucketed(fingerprints, masks)
    found = []
    while True:
        sizes = level.groupBy("mask", "bucket").count()
        crowded = tables.written(sizes.where(F.col("count") > BUCKET_MAX).drop("count"), "crowded-buckets")
        any_crowded = not crowded.isEmpty()
        small = level.join(crowded, ["mask", "bucket"], "left_anti") if any_crowded else level
        buckets = small.groupBy("mask", "bucket").agg(F.collect_list(F.struct("node", "fp")).alias("members"))
        found.append(buckets.where(F.size("members") > 1).select(F.inline(links("members"))))
        if not any_crowded:
            break
        finer = {_signed(m): split_positions(m, max_bits + 1) for m in masks}
        steps = fingerprints.sparkSession.createDataFrame(
            [(m, _signed(child)) for m, children in finer.items() for child in set(children)], "mask long, finer long"
        )
        level = (
            level.join(crowded, ["mask", "bucket"], "left_semi")
            .join(F.broadcast(steps), "mask")
            .select("node", "fp", F.col("finer").alias("mask"), F.col("fp").bitwiseAND(F.col("finer")).alias("bucket"))
            .distinct()
        )
        masks = sorted({child for children in finer.values() for child in children})
    edges = found[0]
    for more in found[1:]:
        edges = edges.union(more)
    return edges


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group documents whose fingerprints differ in at most `max_bits` bits, directly or through others.

    Returns (doc_id, fingerprint, component_id, n_same): the fingerprint in hex,
    the smallest id reachable over links, and how many documents share the
    fingerprint. NULL and empty texts have fingerprint zero and link like any
    other; repeated rows stay; rows with a NULL id stay with a NULL component
    unless others share their group; other columns are not read. Copies
    collapse into one fingerprint before any comparison.
    """
    prints = tables.written(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), fingerprint_udf(shingle_words)(F.col(text_col)).alias("fp")),
        "fingerprints",
    )
    classes = tables.written(
        prints.groupBy("fp").agg(F.min("doc_id").alias("node"), F.count("*").alias("n_same")), "fingerprint-classes"
    )
    components = connected_components(link_fingerprints(classes.where("node IS NOT NULL").select("node", "fp"), max_bits))
    labelled = classes.join(components, "node", "left").select(
        "fp", "n_same", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(labelled, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "n_same"
    )


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document it is a near copy of."""
    return near_duplicates(tables.documents(spark, base_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without those that are near copies of a smaller doc_id, with their own columns.

    Rows that repeat one doc_id count as the same document and stay together.
    """
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(bounded_broadcast(tables.written(copies, "copies"), BROADCAST_IDS), "doc_id", "left_anti")
