"""Finds benchmark passages in documents, verbatim or paraphrased.

Benchmark passages become TF-IDF vectors, and a randomised singular value
decomposition over all of them gives a small latent space. Every stretch of
every document is projected into it; stretches whose cosine with a passage is
high are candidates, which a longest common subsequence of words and, for
paraphrases, a check of the answer confirm.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gridgap.llm import tables
from gridgap.llm.worker_memory import releasing

BUCKETS = 1 << 18
RANK = 256
# Least weight of a benchmark term, however many passages share it.
MIN_WEIGHT = 0.1
# A stretch of a document is STEPS_PER_WINDOW neighbouring steps of STEP_WORDS words.
STEP_WORDS = 8
STEPS_PER_WINDOW = 4
MIN_COSINE = 0.3
# A stretch must also hold this part of the passage's weight, less for passages longer than a stretch.
MIN_COVERAGE = 0.25
# A paraphrase must also share words with this part of the passage's weight.
MIN_WEIGHT_SHARE = 0.34
# Share of a passage's words found in order: enough alone, and enough together with the answer.
VERBATIM_SHARE = 0.8
PARAPHRASE_SHARE = 0.5
# Closing words that stand for the answer where a benchmark names none.
ANSWER_WORDS = 4
# Benchmark passages are searched in blocks of this many, so a task's memory is bounded.
BLOCK_PASSAGES = 4096
# Tasks of the decomposition; each hands over one partial product.
FIT_TASKS = 16
# Lines of a partial product that travel as one row.
LINES_PER_PART = 256
WORDS_PER_CHUNK = 1 << 16
SEED = 7

# White space for all ASCII characters but letters and digits; other bytes stay as they are.
ASCII_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
OTHER_PUNCTUATION = re.compile(r"[^\w\x00-\x7f]+")


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits in any script, without regard to case."""
    folded = (text or "").casefold()
    if not folded.isascii():
        folded = OTHER_PUNCTUATION.sub(" ", folded)
    return folded.encode().translate(ASCII_WORDS).split()


def buckets_of(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % BUCKETS


def term_weights(passages: DataFrame) -> np.ndarray:
    """Inverse passage frequency of each hashed term: positive for every benchmark term, 0 for all others.

    Only the benchmark decides, so a passage weighs the same however many
    documents hold it.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                found[np.unique(buckets_of(words_of(text)))] += 1
        at = np.flatnonzero(found)
        yield pd.DataFrame({"bucket": np.append(at, -1), "n": np.append(found[at], rows)})

    distinct = passages.select("text").distinct()
    counts = distinct.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    pairs = np.array([tuple(row) for row in counts.collect()] or [(-1, 0)], np.int64)  # BUCKETS + 1 rows at most
    frequencies = np.zeros(BUCKETS + 1, np.int64)
    frequencies[pairs[:, 0]] = pairs[:, 1]
    weights = np.maximum(np.log((frequencies[-1] + 1) / (frequencies[:-1] + 0.5)), MIN_WEIGHT)
    return np.where(frequencies[:-1] > 0, weights, 0).astype(np.float32)


def tfidf(text: str | None, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """A passage's terms, their values scaled to a vector of length one, and its length before."""
    terms, counts = np.unique(buckets_of(words_of(text)), return_counts=True)
    values = counts * weights[terms]
    length = float(np.linalg.norm(values))
    return terms, values / max(length, 1e-9), length


def latent_space(passages: DataFrame, weights: np.ndarray, rank: int = RANK) -> tuple[np.ndarray, np.ndarray]:
    """Leading right singular vectors of the passages' TF-IDF matrix.

    Returns (line, vectors): line[bucket] is the row of `vectors` of a term, 0
    (a row of zeros) for terms that no passage holds. Tasks multiply their
    passages with a thin matrix and Spark adds up the products; only matrices
    of terms x rank reach the driver.
    """
    spark = passages.sparkSession
    shared_weights = spark.sparkContext.broadcast(weights)
    used = np.flatnonzero(weights)
    line = np.zeros(BUCKETS, np.int32)
    line[used] = np.arange(1, len(used) + 1)
    rank = max(1, min(rank, len(used)))
    spread = passages.select("text").repartition(FIT_TASKS)

    def product(thin: np.ndarray) -> np.ndarray:
        """Transposed passage matrix times passage matrix times `thin`."""
        shared = spark.sparkContext.broadcast((line, thin))

        def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            lines, factor = shared.value
            total = np.zeros_like(factor)
            for batch in batches:
                for text in batch["text"]:
                    terms, values, _ = tfidf(text, shared_weights.value)
                    at = lines[terms]
                    np.add.at(total, at, np.outer(values, values @ factor[at]).astype(np.float32))
            starts = range(0, len(total), LINES_PER_PART)
            yield pd.DataFrame({"start": starts, "values": [total[i : i + LINES_PER_PART].tobytes() for i in starts]})

        def add(parts: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(v, np.float32) for v in parts["values"])
            return pd.DataFrame({"start": parts["start"].iloc[:1], "values": [total.tobytes()]})

        schema = "start long, values binary"
        parts = spread.mapInPandas(multiply, schema).groupBy("start").applyInPandas(add, schema).collect()
        result = np.zeros_like(thin)
        for part in parts:
            rows = np.frombuffer(part["values"], np.float32).reshape(-1, thin.shape[1])
            result[part["start"] : part["start"] + len(rows)] = rows
        result[0] = 0
        return result

    start = np.random.default_rng(SEED).standard_normal((len(used) + 1, rank)).astype(np.float32)
    start[0] = 0
    basis = np.linalg.qr(product(start))[0]
    basis[0] = 0
    _, rotation = np.linalg.eigh(basis.T @ product(basis))
    return line, np.ascontiguousarray((basis @ rotation[:, ::-1]).astype(np.float32))


def common_subsequence(sequence: list[bytes], positions: dict[bytes, int], length: int) -> int:
    """Longest common subsequence with a passage of `length` words, given as bit masks of its words' positions."""
    full = (1 << length) - 1
    state = full
    for word in sequence:
        if word in positions:
            matched = state & positions[word]
            state = ((state + matched) | (state - matched)) & full
    return length - state.bit_count()


def positions_of(words: list[bytes]) -> dict[bytes, int]:
    masks: dict[bytes, int] = {}
    for at, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << at
    return masks


@dataclass
class Passage:
    item: str
    size: int
    positions: dict[bytes, int]
    weights: dict[bytes, float]
    weight: float
    answer: dict[bytes, int]
    answer_size: int


class PassageIndex:
    """A block of benchmark passages with their latent vectors, searched for in whole texts."""

    def __init__(self, rows: list[tuple[str, str, str | None]], weights: np.ndarray, line: np.ndarray, vectors: np.ndarray):
        self.line, self.scaled = line, vectors.copy()
        used = np.flatnonzero(line)
        self.scaled[line[used]] *= weights[used, None]
        self.passages, latent, lengths = [], [], []
        for item, text, answer in rows:
            words = words_of(text)
            closing = words_of(answer) or words[-ANSWER_WORDS:]
            weight_of = dict(zip(words, weights[buckets_of(words)].tolist()))
            self.passages.append(
                Passage(item, len(words), positions_of(words), weight_of, sum(weight_of.values()), positions_of(closing), len(closing))
            )
            terms, values, length = tfidf(text, weights)
            latent.append(values @ vectors[line[terms]])
            lengths.append(length)
        found = np.array(latent, np.float32).reshape(len(rows), vectors.shape[1])
        self.latent = _unit(found)
        sizes = np.array([max(passage.size, 1) for passage in self.passages])
        reachable = np.minimum(1.0, STEPS_PER_WINDOW * STEP_WORDS / sizes)
        self.least = (MIN_COVERAGE * reachable * np.array(lengths) * np.linalg.norm(found, axis=1)).astype(np.float32)

    def _windows(self, words: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
        """(first step, latent vector) blocks of all stretches that hold a benchmark term."""
        overlap = (STEPS_PER_WINDOW - 1) * STEP_WORDS
        for offset in range(0, len(words), WORDS_PER_CHUNK):
            lines = self.line[buckets_of(words[offset : offset + WORDS_PER_CHUNK + overlap])]
            at = np.flatnonzero(lines)
            if not len(at):
                continue
            steps, first = np.unique(at // STEP_WORDS, return_index=True)
            sums = np.add.reduceat(self.scaled[lines[at]], first, axis=0)
            # A step adds to the window that starts with it and to those that start up to three steps before.
            starts = np.unique(np.maximum(steps[:, None] - np.arange(STEPS_PER_WINDOW), 0))
            windows = np.zeros((len(starts), sums.shape[1]), np.float32)
            for shift in range(STEPS_PER_WINDOW):
                found = np.searchsorted(steps, starts + shift)
                hit = (found < len(steps)) & (steps[np.minimum(found, len(steps) - 1)] == starts + shift)
                windows[hit] += sums[found[hit]]
            yield offset + starts * STEP_WORDS, windows

    def search(self, text: str | None) -> list[tuple[str, int, float, float]]:
        """(item, first word of the best stretch, cosine, share of the passage found in order) per passage found."""
        words = words_of(text)
        best: dict[int, tuple[str, int, float, float]] = {}
        for starts, windows in self._windows(words):
            products = windows @ self.latent.T
            cosines = products / np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), np.float32(1e-9))
            close = (cosines >= MIN_COSINE) & (products >= self.least)
            for window, number in zip(*np.nonzero(close & _peaks(starts, cosines) if close.any() else close)):
                passage, start = self.passages[number], int(starts[window])
                stretch = words[max(0, start - passage.size) : start + STEP_WORDS * STEPS_PER_WINDOW + passage.size]
                shared = passage.positions.keys() & stretch
                # No more words can be in order than are there at all.
                most = sum(passage.positions[word].bit_count() for word in shared) / passage.size
                telling = sum(passage.weights[word] for word in shared) >= MIN_WEIGHT_SHARE * passage.weight
                if most < (PARAPHRASE_SHARE if telling else VERBATIM_SHARE):
                    continue
                share = common_subsequence(stretch, passage.positions, passage.size) / passage.size
                known = best.get(number)
                if share < (PARAPHRASE_SHARE if telling else VERBATIM_SHARE) or (known and known[3] >= share):
                    continue
                if share < VERBATIM_SHARE and common_subsequence(stretch, passage.answer, passage.answer_size) < passage.answer_size:
                    continue
                best[number] = (passage.item, start, float(cosines[window, number]), share)
        return [best[number] for number in sorted(best)]


def _peaks(starts: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Whether a stretch is at least as close to a passage as the overlapping ones beside it."""
    apart = (np.diff(starts) > STEP_WORDS)[:, None]
    peaks = np.ones(cosines.shape, bool)
    peaks[:-1] &= apart | (cosines[:-1] >= cosines[1:])
    peaks[1:] &= apart | (cosines[1:] >= cosines[:-1])
    return peaks


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), np.float32(1e-9))


FOUND = "array<struct<item_id:string,first_word:long,cosine:double,share:double>>"


def passage_searches(docs: DataFrame, benchmark: DataFrame) -> list:
    """Column functions text -> passages found, one for each block of benchmark passages.

    `benchmark` holds item_id, text and optionally answer. Passages without
    text are left out.
    """
    spark = docs.sparkSession
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    passages = benchmark.select(F.col("item_id").cast("string"), "text", answer.cast("string").alias("answer")).where(
        F.col("text").rlike(r"[\p{L}\p{N}]")
    )
    blocks = -(-passages.count() // BLOCK_PASSAGES)
    if not blocks:
        return []
    weights = term_weights(passages)
    line, vectors = latent_space(passages, weights)

    def search(block: int):
        member = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        rows = sorted(tuple(row) for row in passages.where(member).collect())
        shared = spark.sparkContext.broadcast((rows, weights, line, vectors))

        @pandas_udf(FOUND)
        @releasing
        def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = PassageIndex(*shared.value)
            for batch in texts:
                yield pd.Series([[dict(zip(("item_id", "first_word", "cosine", "share"), hit)) for hit in index.search(t)] for t in batch])

        return found.asNondeterministic()

    return [search(block) for block in range(blocks)]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages found in documents: (doc_id, item_id, first_word, cosine, share).

    One row per document and passage; clean documents, NULL and empty texts
    give none. Passages given twice are reported twice.
    """
    searches = passage_searches(docs, benchmark)
    if not searches:
        searches = [lambda text: F.lit(None).cast(FOUND)]
    found = F.concat(*[search("text") for search in searches]) if len(searches) > 1 else searches[0]("text")
    return docs.select("doc_id", found.alias("found")).select("doc_id", F.inline("found"))


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark passage found in any document."""
    return benchmark_leaks(tables.documents(spark, base_dir).select("doc_id", "text"), tables.benchmark(spark, base_dir))


def drop_leaking(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without any benchmark passage, with their own columns."""
    for search in passage_searches(docs, tables.benchmark(spark, base_dir)):
        docs = docs.where(F.size(search("text")) == 0)
    return docs
