"""Text quality scores from a hashed n-gram logistic regression.

The model is trained with follow-the-regularised-leader (FTRL-Proximal)
updates, one document at a time, on several shards of the labelled documents at
once; the shards' weights are averaged. A score is the logistic function of a
sparse dot product between the weights and a text's n-gram shares.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gridgap.llm import tables
from gridgap.llm.worker_memory import release, releasing

BUCKETS = 1 << 18
# N-gram shares of a text sum to this, whatever its length.
FEATURE_SCALE = 20.0
# Upper bound of labelled documents used for training, drawn by a hash of their id.
TRAINING_DOCUMENTS = 40_000
SHARDS = 8
EPOCHS = 3
ACCEPT_SCORE = 0.7
# FTRL-Proximal: learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.001, 0.01
# Tokens turned into features at once; bounds memory for long texts.
TOKENS_PER_BLOCK = 1 << 17

TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")


def feature_blocks(text: str | None) -> Iterator[np.ndarray]:
    """Bucket numbers of a text's words, symbol runs and pairs of neighbours."""
    tokens = map(zlib.crc32, (m.group() for m in TOKEN.finditer((text or "").encode())))
    last = np.zeros(0, np.uint32)
    while len(ones := np.fromiter(islice(tokens, TOKENS_PER_BLOCK), np.uint32)):
        chain = np.concatenate([last, ones])
        # All pairs of a word with itself count as one pair, so stuttering texts look alike whatever the word.
        pairs = np.where(chain[:-1] == chain[1:], np.uint32(0), chain[:-1] * np.uint32(0x9E3779B1) + chain[1:])
        yield ones % BUCKETS
        yield (pairs ^ pairs >> np.uint32(15)) % BUCKETS
        last = ones[-1:]


def shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and each one's scaled share of its n-grams."""
    blocks = list(feature_blocks(text))
    if not blocks:
        return np.zeros(0, np.int64), np.zeros(0)
    buckets, counts = np.unique(np.concatenate(blocks), return_counts=True)
    return buckets, counts * (FEATURE_SCALE / counts.sum())


def score(text: str | None, weights: np.ndarray, bias: float) -> float:
    """Probability of good quality; an empty text gets the bias alone."""
    total, count = 0.0, 0
    for block in feature_blocks(text):
        total += float(weights[block].sum())
        count += len(block)
    return float(1.0 / (1.0 + np.exp(-(bias + FEATURE_SCALE * total / max(count, 1)))))


class FtrlModel:
    """Per-coordinate state of FTRL-Proximal; the last coordinate is the bias."""

    def __init__(self, size: int = BUCKETS + 1):
        self.z = np.zeros(size)
        self.n = np.zeros(size)

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        step = (BETA + np.sqrt(self.n[at])) / ALPHA + L2
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / step)

    def update(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        w = self.weights(at)
        gradient = (1.0 / (1.0 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
        seen = self.n[at]
        sigma = (np.sqrt(seen + gradient**2) - np.sqrt(seen)) / ALPHA
        self.z[at] += gradient - sigma * w
        self.n[at] = seen + gradient**2


def _train_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["order", "doc_id"])
    examples = []
    for text, label in zip(rows["text"], rows["label"]):
        at, values = shares(text)
        examples.append((np.append(at, BUCKETS), np.append(values, 1.0), label))
    model = FtrlModel()
    for _ in range(EPOCHS):
        for at, values, label in examples:
            model.update(at, values, label)
    weights = model.weights().astype(np.float32)
    del examples[:]
    release()
    return pd.DataFrame({"weights": [weights.tobytes()], "rows": [len(rows)]})


def train(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, float]:
    """Fit weights and bias to rows of (doc_id, text, label 0/1).

    At most about `max_documents` rows are used, drawn by a hash of doc_id, so
    a run repeats exactly and its cost stays bounded. Rows without a label are
    skipped. Without any labelled row every weight is zero and every score 0.5.
    """
    rows = labelled.where("label IS NOT NULL")
    fraction = min(1.0, max_documents / max(rows.count(), 1))
    order = F.xxhash64("doc_id", F.lit("order"))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(fraction * 1_000_000))).select(
        "doc_id", "text", F.col("label").cast("double").alias("label"), order.alias("order"), F.pmod(order, F.lit(SHARDS)).alias("shard")
    )
    shards = chosen.groupBy("shard").applyInPandas(_train_shard, "weights binary, rows long").collect()
    total = sum(s["rows"] for s in shards)
    if not total:
        return np.zeros(BUCKETS, np.float32), 0.0
    mean = sum(np.frombuffer(s["weights"], np.float32) * (s["rows"] / total) for s in shards)
    return mean[:BUCKETS].astype(np.float32), float(mean[BUCKETS])


def score_udf(spark: SparkSession, weights: np.ndarray, bias: float):
    """Column function text -> score in [0, 1]; the weights (1 MB) are broadcast once."""
    shared = spark.sparkContext.broadcast(weights)

    @pandas_udf("double")
    @releasing
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for batch in texts:
            yield pd.Series([score(t, model, bias) for t in batch], dtype="float64")

    return scores.asNondeterministic()  # keeps Spark from scoring a text twice when a filter uses the score


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the quarter kept away from training."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def train_on_labels(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, float]:
    """Fit the model to at most about `max_documents` labelled documents outside the held-out quarter.

    They are drawn from the labels by a hash of doc_id before any text is read,
    so their ids are few enough to send to every task and no other text moves.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out("doc_id")).groupBy("doc_id").agg(F.max("quality").alias("label"))
    return train(docs.select("doc_id", "text").join(F.broadcast(tables.drawn(known, max_documents)), "doc_id"), max_documents)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score: (doc_id, held_out, score, predicted).

    NULL and empty texts get the score of a text without words.
    """
    docs = tables.documents(spark, base_dir)
    scores = score_udf(spark, *train_on_labels(docs, tables.labels(spark, base_dir)))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), scores("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT_SCORE).cast("int")
    )


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the model accepts, with their own columns; it learns from those that have a label."""
    scores = score_udf(spark, *train_on_labels(docs, tables.labels(spark, base_dir)))
    return docs.where(scores("text") >= ACCEPT_SCORE)
