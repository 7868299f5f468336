"""Turns messages that quote each other into reply-ordered conversations without quotes.

Mail and forum messages repeat what they answer behind `>` marks, nested once
per reply. Every quoted passage, a line or a sentence that runs over several lines, is
hashed and linked to the latest earlier message that wrote it, however its lines were
wrapped since; the closest quote level names the message replied to. Following those
links gives each message its thread. All of it runs as built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridgap.llm import tables
from gridgap.operators.conform import bounded_broadcast

# Replies up to this many are broadcast; more join by shuffle.
BROADCAST_REPLIES = 1_000_000
QUOTE_MARKS = r"^(?:[ \t]*>)+"
# Lines that announce a quote, in the four languages of the corpus.
ATTRIBUTION = r"(?i)^.{0,200}\b(?:wrote|schrieb|a écrit|escribió) ?:\s*$"
# Ends of sentences and of paragraphs.
SENTENCE_END = r"[.!?…]+\s+|\n"


def _level(line: Column) -> Column:
    """Number of quote marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), r"[^>]", ""))


def _unmarked(line: Column) -> Column:
    return F.trim(F.regexp_replace(line, QUOTE_MARKS, ""))


def _normalised(passage: Column) -> Column:
    """Letters and digits in lower case with single spaces."""
    return F.trim(F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]+", " "))


def _passages(lines: Column, level: Column) -> Column:
    """Distinct normalised lines and sentences of one quote level.

    Sentences run on over line breaks, but not over blank lines or other levels.
    """
    here = F.transform(lines, lambda line: F.when(line["level"] == level, line["words"]).otherwise(""))
    joined = F.array_join(F.transform(here, lambda words: F.when(words == "", "\n").otherwise(words)), " ")
    return F.array_distinct(F.transform(F.array_union(here, F.split(joined, SENTENCE_END)), _normalised))


def own_text(text: Column) -> Column:
    """A message without quoted lines and without the lines that announce them."""
    lines = F.split(text, "\r?\n")

    def own(line: Column, at: Column) -> Column:
        announces = line.rlike(ATTRIBUTION) & F.coalesce(F.get(lines, at + 1).rlike(QUOTE_MARKS), F.lit(False))
        return ~line.rlike(QUOTE_MARKS) & ~announces

    return F.trim(F.array_join(F.filter(lines, own), "\n"), F.lit(" \t\n"))


def reply_links(messages: DataFrame) -> DataFrame:
    """The message each message answers: (conv_id, turn, reply_to, quote_levels).

    Only messages that quote an earlier one have a row. A quoted passage that
    several messages wrote comes from the latest of them before the quote. The
    closest quote level with a known passage decides; within it the message with most quoted characters, then
    the latest.
    """
    split = F.transform(F.split("text", "\r?\n"), lambda line: F.struct(_level(line).alias("level"), _unmarked(line).alias("words")))
    passages = (
        messages.where("conv_id IS NOT NULL AND turn IS NOT NULL")
        .select("conv_id", "turn", split.alias("lines"))
        .select("conv_id", "turn", "lines", F.explode(F.array_distinct("lines.level")).alias("level"))
        .select("conv_id", "turn", "level", F.explode(_passages(F.col("lines"), F.col("level"))).alias("words"))
        .where("words != ''")
        .select("conv_id", "turn", "level", F.xxhash64("words").alias("passage"), F.length("words").alias("size"))
    )
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    votes = (
        passages.withColumn("origin", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier))
        .where("level > 0 AND origin IS NOT NULL")
        .groupBy("conv_id", "turn", "level", "origin")
        .agg(F.sum("size").alias("size"))
    )
    return votes.groupBy("conv_id", "turn").agg(
        F.max(F.struct((-F.col("level")).alias("closeness"), "size", "origin"))["origin"].alias("reply_to"),
        F.max("level").alias("quote_levels"),
    )


def threads(links: DataFrame) -> DataFrame:
    """First message of each reply's thread and its distance: (conv_id, turn, thread, reply_depth).

    Each pass doubles how far every message looks back, so the number of passes
    is the logarithm of the longest chain of replies.
    """
    finished: list[DataFrame] = []
    waiting = tables.written(
        links.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("reply_depth"), F.lit(True).alias("open")),
        "replies",
    )
    while True:
        onward = reduce(DataFrame.union, finished, waiting).select(
            "conv_id",
            F.col("turn").alias("thread"),
            F.col("thread").alias("further"),
            F.col("reply_depth").alias("more"),
            F.col("open").alias("open_there"),
        )
        moved = tables.written(
            waiting.join(onward, ["conv_id", "thread"], "left").select(
                "conv_id",
                "turn",
                F.coalesce("further", "thread").alias("thread"),
                (F.col("reply_depth") + F.coalesce("more", F.lit(0))).alias("reply_depth"),
                F.coalesce("open_there", F.lit(False)).alias("open"),
            ),
            "replies",
        )
        finished.append(moved.where("NOT open"))
        waiting = moved.where("open")
        if waiting.isEmpty():
            return reduce(DataFrame.union, finished).drop("open")


def unquoted_conversations(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, each with its place in the conversation.

    `messages` holds (conv_id, turn, role, text). Returns (conv_id, thread,
    turn, reply_to, reply_depth, quote_levels, role, text). Ordered by
    conv_id, thread and turn, every reply follows what it answers; the rows
    come unsorted, so texts are not shuffled.
    Messages that quote nothing known start a thread; NULL texts stay NULL,
    rows with a NULL conversation or turn are kept unlinked, repeated rows stay.
    """
    links = tables.written(reply_links(messages), "reply-links")
    replies = tables.written(links.join(threads(links), ["conv_id", "turn"]), "placed-replies")
    return (
        messages.select("conv_id", "turn", "role", own_text(F.col("text")).alias("text"))
        .join(bounded_broadcast(replies, BROADCAST_REPLIES), ["conv_id", "turn"], "left")
        .select(
            "conv_id",
            F.coalesce("thread", "turn").alias("thread"),
            "turn",
            "reply_to",
            F.coalesce("reply_depth", F.lit(0)).alias("reply_depth"),
            F.coalesce("quote_levels", F.lit(0)).alias("quote_levels"),
            "role",
            "text",
        )
    )
