"""Groups the spelling variants of a corpus' words around their commonest form.

Two words are near when one letter more, less or other turns one into the other.
Near words are found in a trie of letter counts: each level holds how many
letters of one group a word has. An edit adds one letter to a group, takes one
from a group, or does both, so a search may leave a word's own path by one
surplus and one deficit. Words reached that way are compared letter by letter.

Since one edit leaves a word's first letters or its last letters as they are, a
trie is kept for each beginning and each ending. Of a trie with many words,
Spark opens the upper levels: words then meet at the nodes their searches reach,
until every node fits a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridgap.llm import tables

# Runs of at least MIN_LETTERS letters, once A-Z are in lower case.
MIN_LETTERS = 5
WORD = re.compile(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}")
MIN_COUNT = 3
# An edit among the first HEAD_LETTERS letters of a word leaves its last TAIL_LETTERS as they are.
HEAD_LETTERS = 2
TAIL_LETTERS = MIN_LETTERS - HEAD_LETTERS
# A form is at least this many times as common as its variant.
FORM_FACTOR = 2
# Letters counted together at one level of the trie; all others fall into the last OTHER_GROUPS groups by their code.
LETTER_GROUPS = ("e", "a", "i", "n", "t", "o", "r", "s", "u", "l", "dhcm", "pgbfvy")
OTHER_GROUPS = 3
LEVELS = len(LETTER_GROUPS) + OTHER_GROUPS
GROUP_OF = {letter: group for group, letters in enumerate(LETTER_GROUPS) for letter in letters}
# Spark opens this many levels at once, and goes on below nodes with more rows than NODE_ROWS.
OPENED_LEVELS = 3
NODE_ROWS = 50_000
# A subtree of so few words is kept as a list.
LEAF_WORDS = 4
COUNTED_WORDS = 500_000
# Names of the tries of beginnings and endings start with these.
HEAD, TAIL = "^", "$"
VISITS = "node string, word string, n long, surplus int, deficit int"


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(WORD.findall((text or "").encode().lower().decode()))  # on bytes, lower() acts on ASCII only
        if len(counts) > COUNTED_WORDS:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
            counts.clear()
    if counts:
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def word_counts(docs: DataFrame, text_col: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """Words of MIN_LETTERS letters or more that occur `min_count` times or more: (word, n)."""
    parts = docs.select(F.col(text_col).alias("text")).mapInPandas(_count_words, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(word: str) -> list[int]:
    """How many letters of each group a word has."""
    counts = [0] * LEVELS
    for letter in word:
        group = GROUP_OF.get(letter)
        counts[len(LETTER_GROUPS) + ord(letter) % OTHER_GROUPS if group is None else group] += 1
    return counts


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns `a` into `b`."""
    if len(a) < len(b):
        a, b = b, a
    half = len(b) // 2
    # One edit leaves the first or the last half of the shorter word as it is; few other pairs get past this.
    if (a[:half] != b[:half] and a[len(a) - half :] != b[len(b) - half :]) or a == b or len(a) > len(b) + 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[at + 1 :] == b[at + (len(a) == len(b)) :]


def build_trie(words: list[tuple], level: int):
    """Trie over (counts, word, n) from a level on: dicts by count, with lists of words at the ends."""
    if level == LEVELS or len(words) <= LEAF_WORDS:
        return words
    children: dict[int, list] = {}
    for entry in words:
        children.setdefault(entry[0][level], []).append(entry)
    return {count: build_trie(entries, level + 1) for count, entries in children.items()}


def search_trie(trie, level: int, word: str, counts: list[int], surplus: int, deficit: int) -> list[tuple]:
    """(counts, word, n) of all near words below a node, with the surplus and deficit still to spend."""
    found, waiting = [], [(trie, level, surplus, deficit)]
    while waiting:
        node, level, surplus, deficit = waiting.pop()
        if isinstance(node, list):
            found += [entry for entry in node if one_edit(word, entry[1])]
            continue
        count = counts[level]
        if (child := node.get(count)) is not None:
            waiting.append((child, level + 1, surplus, deficit))
        if surplus and (child := node.get(count + 1)) is not None:
            waiting.append((child, level + 1, surplus - 1, deficit))
        if deficit and (child := node.get(count - 1)) is not None:
            waiting.append((child, level + 1, surplus, deficit - 1))
    return found


def _open_nodes(level: int):
    """Move each visit on to the nodes it reaches OPENED_LEVELS further down."""

    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for node, word, n, surplus, deficit in batch.itertuples(index=False):
                reached = [(node, surplus, deficit)]
                for count in letter_counts(word)[level : level + OPENED_LEVELS]:
                    reached = (
                        [(f"{path},{count}", more, less) for path, more, less in reached]
                        + [(f"{path},{count + 1}", 0, less) for path, more, less in reached if more]
                        + [(f"{path},{count - 1}", more, 0) for path, more, less in reached if less and count]
                    )
                rows += [(path, word, n, more, less) for path, more, less in reached]
            yield pd.DataFrame(rows, columns=batch.columns)

    return opened


def _search_node(level: int):
    """Near words among a node's visits; those that have spent nothing are the node's own words."""

    def searched(visits: pd.DataFrame) -> pd.DataFrame:
        rows = [(letter_counts(v.word), v.word, v.n, v.surplus, v.deficit) for v in visits.itertuples(index=False)]
        trie = build_trie([row[:3] for row in rows if row[3] and row[4]], level)
        at_tail = len(visits) > 0 and visits["node"].iloc[0].startswith(TAIL)
        pairs = [
            (word, near, near_n)
            for counts, word, _, surplus, deficit in rows
            for _, near, near_n in search_trie(trie, level, word, counts, surplus, deficit)
            # Words that begin alike have met in their beginning's trie.
            if not (at_tail and word[:HEAD_LETTERS] == near[:HEAD_LETTERS])
        ]
        return pd.DataFrame(pairs, columns=["word", "near", "near_n"])

    return searched


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, each both ways round: (word, near, near_n). `words` holds distinct (word, n)."""
    ends = F.array(
        F.concat(F.lit(HEAD), F.substring("word", 1, HEAD_LETTERS)), F.concat(F.lit(TAIL), F.substring("word", -TAIL_LETTERS, TAIL_LETTERS))
    )
    visits = words.select(F.explode(ends).alias("node"), "word", "n", F.lit(1).alias("surplus"), F.lit(1).alias("deficit"))
    level, pairs = 0, None
    while True:
        sizes = visits.groupBy("node").agg(F.count("*").alias("rows"), F.max(F.col("surplus") + F.col("deficit")).alias("budget"))
        sizes = tables.written(sizes.where("budget = 2"), "trie-nodes")  # other nodes have no words of their own
        crowded = sizes.where((F.col("rows") > NODE_ROWS) & F.lit(level < LEVELS)).select("node")
        ready = visits.join(sizes.join(crowded, "node", "left_anti").select("node"), "node")
        found = ready.groupBy("node").applyInPandas(_search_node(level), "word string, near string, near_n long")
        pairs = found if pairs is None else pairs.union(found)
        if crowded.isEmpty():
            return pairs
        crowded_visits = visits.join(crowded, "node", "left_semi").select("node", "word", "n", "surplus", "deficit")
        visits = tables.written(crowded_visits.mapInPandas(_open_nodes(level), VISITS), "trie-visits")
        level = min(level + OPENED_LEVELS, LEVELS)


def _followed(forms: DataFrame) -> DataFrame:
    """Last form of every word that has one; each pass doubles the steps taken."""
    roots = tables.written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = tables.written(roots.join(further, "root", "left").select("word", "root", "next"), "spelling-roots")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """Every word with the form it is a variant of: (word, form, root, n, n_near, form_n).

    A word's form is its commonest near word (of equals the first in code-point
    order) if that is at least FORM_FACTOR times as common, else NULL. `root` is
    where following forms ends, the word itself if it has none. `n` counts a
    word's occurrences, `n_near` its near words. NULL and empty texts have no
    words, repeated rows count each time, an empty table gives no rows, and
    other columns aren't read.
    """
    words = tables.written(word_counts(docs, text_col, min_count), "word-counts")
    nearest = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near"))).alias("best")
    )
    commoner = -F.col("best.minus_n") >= FORM_FACTOR * F.col("n")
    judged = words.join(nearest, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(commoner, F.col("best.near")).alias("form"),
        F.when(commoner, -F.col("best.minus_n")).alias("form_n"),
    )
    judged = tables.written(judged, "spelling-forms")
    roots = _followed(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
