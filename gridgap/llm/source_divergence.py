"""How a corpus' sources differ in wording, per language.

Every source of a language gets smoothed term probabilities in whole billionths.
Sources are compared with each other by the chi-square distance of those
numbers, and each source with its language by the terms it overuses most. The
strongest terms are found without ranking all of them: a term's excess grows
with its count in the source and shrinks with its count in the language, so a
term that `top` others beat in both, and precede in order, cannot be among the
first `top`. What remains, the dominance skyband, is small; each partition keeps
its own, they are merged, and only the merged one is ranked.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridgap.llm import tables

MIN_DOCS = 3
TOP_TERMS = 200
SCALE_STEPS = (1000, 1000, 1000)  # multiplied, the billion that a probability of one stands for
# Text whose terms a task counts at once; bounds its memory. A longer text is counted alone.
PIECE_BYTES = 8_000_000
# New rows a task gathers before it reduces them to skybands.
WAITING_ROWS = 500_000
# Terms compared with a skyband at once.
BLOCK = 512
# Totals at which the remaining terms are compared with a skyband as a whole.
QUICK_TESTS = 64
# Lower-cases A-Z; other ASCII characters than letters become blanks.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
GROUP = ["lang", "source"]


def _count_piece(groups: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, occurrences and documents of the blank-separated terms of some texts, given each text's group."""
    found = pc.ascii_split_whitespace(texts)
    encoded = found.flatten().dictionary_encode()
    words = encoded.dictionary
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(found).to_numpy(zero_copy_only=False))
    in_text, times = np.unique(text * len(words) + encoded.indices.to_numpy(), return_counts=True)
    text, word = np.divmod(in_text, max(len(words), 1))
    in_group, place = np.unique(groups[text] * len(words) + word, return_inverse=True)
    n = np.bincount(place, weights=times, minlength=len(in_group)).astype(np.int64)
    group, word = np.divmod(in_group, max(len(words), 1))
    return group, words.take(pa.array(word)), n, np.bincount(place, minlength=len(in_group))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, in parts.

    Terms are runs of ASCII letters and non-ASCII characters, in UTF-8.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        langs, sources = (batch[name].dictionary_encode() for name in GROUP)
        groups = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        texts = batch["text"]
        _, offsets, data = texts.buffers()
        plain = (data.to_pybytes() if data else b"").translate(TERM_BYTES)
        texts = pa.Array.from_buffers(texts.type, len(texts), [None, offsets, pa.py_buffer(plain)], offset=texts.offset)
        piece = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // PIECE_BYTES
        starts = np.append(0, np.flatnonzero(np.diff(piece)) + 1)
        for start, end in zip(starts, np.append(starts[1:], len(texts))):
            group, term, n, n_docs = _count_piece(groups[start:end], texts.slice(start, end - start))
            lang, source = np.divmod(group, len(sources.dictionary))
            columns = [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), term.cast(pa.binary())]
            counted = pa.RecordBatch.from_arrays([*columns, pa.array(n), pa.array(n_docs)], ["lang", "source", "term", "n", "n_docs"])
            yield counted.filter(pc.not_equal(pc.binary_length(term), 0))  # blanks at a text's ends leave an empty term


def probabilities(counts: np.ndarray, total: np.ndarray | int, n_terms: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / (total + n_terms)), by long division so that nothing overflows."""
    divisor = total + n_terms
    result, rest = np.zeros_like(counts), counts + 1
    for step in SCALE_STEPS:
        rest = rest * step
        result = result * step + rest // divisor
        rest = rest % divisor
    return result + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _clearly_beaten(rows: np.ndarray, kept: np.ndarray, total: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Which rows k of the kept ones dominate, by a quick test that may miss some.

    For some totals it finds the k-th place in `order` among the kept rows up
    to that total; later rows with a total as high are dominated by all k.
    """
    by_total = kept[np.argsort(total[kept], kind="stable")]
    sizes = np.unique(np.linspace(k, len(kept), QUICK_TESTS).astype(int))
    limits = np.array([np.partition(order[by_total[:size]], k - 1)[k - 1] for size in sizes])
    test = np.searchsorted(total[by_total[sizes - 1]], total[rows], side="right") - 1
    return (test >= 0) & (order[rows] > limits[test])


def skyband(count: np.ndarray, total: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Rows that fewer than k others dominate: with a count as high, a total as low, and earlier in `order`."""
    rows = np.lexsort((order, total, -count))
    # Places instead of values: half the bytes to compare.
    total, order = np.unique(total, return_inverse=True)[1].astype(np.int32), order.astype(np.int32)
    kept = rows[:0]
    while len(rows):
        block, rows = rows[:BLOCK], rows[BLOCK:]
        low, early = total[block], order[block]
        # Terms run along the last axis, so that whole rows of the comparison are added up.
        beaten = np.zeros(len(block), np.int32)
        for start in range(0, len(kept), 255):
            some = kept[start : start + 255]
            beaten += ((total[some, None] <= low) & (order[some, None] < early)).sum(axis=0, dtype=np.uint8)
        beaten += np.triu((total[block, None] <= low) & (order[block, None] < early), 1).sum(axis=0)
        kept = np.append(kept, block[beaten < k])
        if len(kept) >= k and len(rows):
            rows = rows[~_clearly_beaten(rows, kept, total, order, k)]
    return kept


def _group_skyband(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    order = np.empty(len(rows), np.int64)
    order[pc.sort_indices(pa.array(rows["term"], pa.binary())).to_numpy()] = np.arange(len(rows))
    return rows.iloc[skyband(rows["n"].to_numpy(), rows["total"].to_numpy(), order, k)]


def _keep_skybands(k: int):
    """Reduce a partition's rows of (lang, source, term, n, total, value) to each group's skyband."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, n_waiting = [], 0
        for batch in batches:
            waiting.append(batch)
            n_waiting += len(batch)
            if n_waiting > WAITING_ROWS:
                waiting = [_group_skyband(rows, k) for _, rows in pd.concat(waiting).groupby(GROUP, sort=False)]
                n_waiting = 0
        if waiting:
            yield from (_group_skyband(rows, k) for _, rows in pd.concat(waiting).groupby(GROUP, sort=False))

    return reduce


def _strongest(totals: dict, languages: dict, k: int):
    """Skybands of the terms that are likelier in the source than in the language, with their excess."""

    def valued(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lang, langs = pd.factorize(batch["lang"])
            source, sources = pd.factorize(batch["source"])
            sizes = np.array([[totals[a].get(b, 0) for b in sources] for a in langs], np.int64).reshape(len(langs), len(sources))
            n_terms, total = np.array([languages[a] for a in langs], np.int64).reshape(-1, 2)[lang].T
            p = probabilities(batch["n"].to_numpy(), sizes[lang, source], n_terms)
            q = probabilities(batch["total"].to_numpy(), total, n_terms)
            yield batch.assign(value=excess(p, q))[p > q]

    return lambda batches: _keep_skybands(k)(valued(batches))


def _pair_sums(totals: dict, languages: dict):
    """Sum the excess over a partition's terms for every ordered pair of a language's sources."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang", sort=False):
                place = {source: i for i, source in enumerate(totals[lang])}
                counts = np.zeros((len(place), len(rows)), np.int64)
                at = np.repeat(np.arange(len(rows)), rows["sources"].map(len))
                counts[[place[s] for sources in rows["sources"] for s in sources], at] = np.concatenate(rows["counts"].to_list())
                p = probabilities(counts, np.array(list(totals[lang].values()))[:, None], languages[lang][0])
                found = sums.setdefault(lang, np.zeros((len(place), len(place)), np.int64))
                for i in range(len(place)):
                    found[i] += excess(p[i], p).sum(axis=1)
        for lang, found in sums.items():
            names = np.array(list(totals[lang]), object)
            yield pd.DataFrame(
                {"lang": lang, "source": np.repeat(names, len(names)), "item": np.tile(names, len(names)), "value": found.ravel()}
            )

    return summed


def _ranked(df: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return df.select(*GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def divergence(docs: DataFrame, top: int = TOP_TERMS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Distances between a language's sources, and each source's most overused terms.

    `docs` holds text, lang and source; NULL in any of them counts as ''. Other
    columns aren't read. Returns (lang, source, part, item, value, rank): in part
    'pair' every other source of the language, in part 'term' the first `top`
    terms. Terms in fewer than `min_docs` documents of a language are left out;
    a language without any other terms has distances of zero. Ties rank by UTF-8
    order, repeated rows count each time, and an empty table gives no rows.
    Since the result has a row per pair of sources, the list of a language's
    sources is short beside it and is sent to every task.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")])
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term binary, n long, n_docs long")
    by_source = counted.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("in"), F.sum("n").alias("total"), F.sum("n_docs").alias("n_docs")
    )
    kept = tables.written(by_term.where(F.col("n_docs") >= min_docs).select("lang", "term", "total", "in"), "kept-terms")
    by_source = kept.select("lang", "term", "total", F.inline("in"))

    groups = texts.select(*GROUP).distinct()
    sizes = groups.join(by_source.groupBy(*GROUP).agg(F.sum("n").alias("size")), GROUP, "left")
    sizes = tables.written(sizes.select(*GROUP, F.coalesce("size", F.lit(0)).alias("size")), "source-sizes")
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for row in sizes.orderBy(*GROUP).collect():
        totals[row["lang"]][row["source"]] = row["size"]
    found = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("size")).collect()
    languages = {row["lang"]: (row["terms"], row["size"]) for row in found}

    sums = kept.select("lang", F.col("in.source").alias("sources"), F.col("in.n").alias("counts")).mapInPandas(
        _pair_sums(totals, languages), "lang string, source string, item string, value long"
    )
    sums = sums.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    pairs = sizes.select(*GROUP).join(sizes.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    distances = pairs.join(sums, [*GROUP, "item"], "left").select(*GROUP, "item", F.coalesce("value", F.lit(0)).alias("value"))

    valued = "lang string, source string, term binary, n long, total long, value long"
    local = by_source.select(*GROUP, "term", "n", "total").mapInPandas(_strongest(totals, languages, top), valued)
    merged = local.repartition(*GROUP).mapInPandas(_keep_skybands(top), valued)
    strongest = _ranked(merged.withColumn("item", F.col("term").cast("string")), "term").where(F.col("rank") <= top)
    return _ranked(distances, "pair").unionByName(strongest)


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each source's wording differs from the other sources and from its language."""
    return divergence(tables.documents(spark, base_dir))
