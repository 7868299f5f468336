"""Rule-based text filtering: counting rules and a log-likelihood ratio.

Every text is measured by plain counts (words, symbols, repeated lines and word
windows). Texts that pass the base rules are then judged by how much likelier
their hashed word n-grams are in a trusted target corpus than in the raw
corpus, per n-gram. An n-gram's count is the number of texts that hold it. All
of it runs as built-in column functions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap.llm import tables

NOT_SYMBOLS = "[^#*$%&|<>]+"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# N-grams are counted in this many hash buckets, so the ratio table has a fixed size.
BUCKETS = 1 << 16
# A text is rejected when its average n-gram is likelier in the raw corpus by this much (natural log).
MIN_LOG_RATIO = -0.1
# Pseudo-count per bucket and corpus; keeps the chance counts of a small corpus from weighing like evidence.
SMOOTHING = 3.0
# Ids of trusted texts sent to every task, about 10 bytes each; if there are more, the texts are shuffled to them.
SENT_IDS = 20_000_000
# Ids are sent in groups of about this many, which take far less memory than a row for each.
IDS_PER_GROUP = 64

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def word_hashes(text: Column) -> Column:
    """Hashes of the words between ASCII white space, in order; NULL text has none."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), tables.SPACE_PATTERN), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _runs(hashes: Column, length: int) -> Column:
    """Hash of every run of `length` neighbouring words, in order; none for shorter texts."""
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda first, at: F.xxhash64(first, *[F.get(hashes, at + i) for i in range(1, length)]))


def _bucket(hash_: Column) -> Column:
    return F.pmod(hash_, F.lit(BUCKETS)).cast("int")


def _pair(word: Column, following: Column) -> Column:
    """Hash of a word and its right neighbour; the last word pairs with NULL."""
    return F.xxhash64(word, following)


def _lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _words_in_repeated_windows(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words: words covered by windows of WINDOW_WORDS words that occur twice or more.

    Sorted by (hash, position), equal windows are neighbours, so long texts
    cost n log n. Each repeated window covers the words up to the next one.
    """
    windows, ordered, starts = F.col("_windows"), F.col("_ordered"), F.col("_starts")
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    placed = F.transform(windows, lambda hash_, at: F.struct(hash_.alias("hash"), at.alias("at")))

    def beside_equal(window: Column, at: Column) -> Column:
        return window["hash"].eqNullSafe(F.get(ordered, at - 1)["hash"]) | window["hash"].eqNullSafe(
            F.get(ordered, at + 1)["hash"]
        )

    def newly_covered(start: Column, at: Column) -> Column:
        return F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, at + 1) - start, F.lit(WINDOW_WORDS)))

    return (
        docs.withColumn("_windows", _runs(F.col("_hashes"), WINDOW_WORDS))
        .withColumn("_ordered", F.when(has_repeats, F.sort_array(placed)))
        .withColumn("_starts", F.sort_array(F.transform(F.filter(ordered, beside_equal), lambda window: window["at"])))
        .withColumn(
            "n_repeat_words",
            F.coalesce(
                F.aggregate(F.transform(starts, newly_covered), F.lit(0), lambda total, words: total + words), F.lit(0)
            ).cast("long"),
        )
        .drop("_windows", "_ordered", "_starts")
    )


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the MEASURES of each text and its word hashes (`_hashes`).

    NULL text counts as empty. Columns of the same names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.withColumns(
        {
            "_hashes": word_hashes(text),
            "word_chars": F.length(F.regexp_replace(text, tables.SPACE_PATTERN, "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long"),
            "_lines": _lines_with_words(text),
        }
    ).withColumns(
        {
            "n_words": F.size("_hashes").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    return _words_in_repeated_windows(counted.drop("_lines")).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )


class LogRatios(list[float]):
    """Log ratio per n-gram bucket for texts outside the trusted corpus, then for those inside.

    `trusted` holds the doc_ids of the trusted corpus; None if there is none.
    """

    def __init__(self, ratios: Iterable[float], trusted: DataFrame | None = None):
        super().__init__(ratios)
        self.trusted = trusted


def mark_trusted(docs: DataFrame, trusted: DataFrame, name: str = "target") -> DataFrame:
    """Add the column `name`: 1 for the documents whose doc_id is in `trusted`, else NULL.

    The ids travel to the texts, which are far larger and stay where they are.
    """
    known = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct()
    total = known.count()
    if total > SENT_IDS:
        return docs.join(known.withColumn(name, F.lit(1)), "doc_id", "left")
    # Hashed as text, since the two tables may hold ids of different integer types.
    group = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(total // IDS_PER_GROUP + 1))
    groups = known.groupBy(group.alias("_group")).agg(F.collect_list("doc_id").alias("_ids"))
    joined = docs.withColumn("_group", group).join(F.broadcast(groups), "_group", "left")
    return joined.withColumn(name, F.when(F.array_contains("_ids", F.col("doc_id")), 1)).drop("_group", "_ids")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> LogRatios:
    """Per n-gram bucket, log of its share in the trusted texts over that in all texts.

    `docs` holds (doc_id, text), `trusted` the doc_ids of the target corpus.
    Every text of `docs` is counted, once for each bucket it has: the n-grams of
    one text come together, so its repeats say nothing about other texts. A text
    is judged by all texts but itself, as its own n-grams would favour the trusted
    ones. That takes 1 off its buckets' counts, hence BUCKETS numbers for texts
    outside the trusted corpus and BUCKETS for those inside; 0 where no such text
    has the bucket. Without a trusted text all ratios are zero.
    """
    hashes = F.col("_hashes")
    words = F.transform(hashes, _bucket)
    pairs = F.transform(hashes, lambda word, at: _bucket(_pair(word, F.get(hashes, at + 1))))
    counts = (
        mark_trusted(docs, trusted)
        .select("target", word_hashes(F.col("text")).alias("_hashes"))
        .select("target", F.explode(F.array_distinct(F.concat(words, pairs))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("target").alias("target"))
        .collect()  # BUCKETS rows at most
    )
    raws, targets = sum(row["raw"] for row in counts), sum(row["target"] for row in counts)
    ratios = [0.0] * (2 * BUCKETS)
    for bucket, raw, target in counts if targets else ():
        # Raw counts scaled to the target corpus' size, so that the pseudo-count weighs alike in both.
        expected = (raw - 1) * targets / raws + SMOOTHING
        if raw > target:
            ratios[bucket] = math.log((target + SMOOTHING) / expected)
        if target:
            ratios[BUCKETS + bucket] = math.log((target - 1 + SMOOTHING) / expected)
    return LogRatios(ratios, trusted)


def mean_log_ratio(hashes: Column, trusted: Column, ratios: list[float]) -> Column:
    """Average log ratio of a text's n-grams; 0 for a text without words. `trusted` is 1 or NULL."""
    # One string literal, folded into a constant array by the optimiser.
    table = F.split(F.lit(" ".join(f"{r:.4f}" for r in ratios)), " ").cast("array<double>")

    first = F.coalesce(trusted, F.lit(0)) * BUCKETS

    def both(word: Column, at: Column) -> Column:
        return F.get(table, first + _bucket(word)) + F.get(table, first + _bucket(_pair(word, F.get(hashes, at + 1))))

    total = F.aggregate(F.transform(hashes, both), F.lit(0.0), lambda sum_, ratio: sum_ + ratio)
    return F.coalesce(total / F.nullif(2 * F.size(hashes), F.lit(0)), F.lit(0.0))


def judge(docs: DataFrame, ratios: list[float], text_col: str = "text") -> DataFrame:
    """Add the MEASURES, log_ratio (NULL where the base rules fail) and the verdict `kept`.

    `docs` are the texts that `ratios` were counted in, with their doc_id. NULL
    and empty texts fail the base rules; repeated rows are judged alike.
    """
    trusted = ratios.trusted if isinstance(ratios, LogRatios) else None
    marked = docs.withColumn("_trusted", F.lit(None).cast("int")) if trusted is None else mark_trusted(docs, trusted, "_trusted")
    # A filter on a plain column would be pushed below the steps that compute it, each repeating the ones before.
    # The row number, always 0 or more, holds it in place.
    in_place = F.monotonically_increasing_id() >= 0
    return (
        measure(marked, text_col)
        .withColumn("log_ratio", F.when(~F.col("base_failed"), mean_log_ratio(F.col("_hashes"), F.col("_trusted"), ratios)))
        .withColumn("kept", F.coalesce(F.col("log_ratio") >= MIN_LOG_RATIO, F.lit(False)) & in_place)
        .drop("_hashes", "_trusted")
    )


def ratios_from_labels(docs: DataFrame, labels: DataFrame) -> LogRatios:
    """Log ratios with the documents labelled as good quality for the trusted corpus."""
    return log_ratios(docs.select("doc_id", "text"), labels.where("quality = 1"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's counts, rule result and verdict."""
    docs = tables.documents(spark, base_dir).select("doc_id", "text")
    ratios = ratios_from_labels(docs, tables.labels(spark, base_dir))
    return judge(docs, ratios).select("doc_id", *MEASURES, "kept", "log_ratio")


def keep_by_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the rules keep, with their own columns."""
    ratios = ratios_from_labels(docs, tables.labels(spark, base_dir))
    text = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return judge(text, ratios).where("kept").select("row.*")
