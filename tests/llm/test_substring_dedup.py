"""Passage removal against a plain dictionary of windows; every text here is made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest

from gridgap.llm import substring_dedup
from gridgap.llm.fm_index import FmIndex
from gridgap.session import shared_dir

WINDOW = substring_dedup.WINDOW_WORDS


def brute_force(rows: list[tuple]) -> dict:
    """Per (id, text): words, removed words and what is left."""
    seen, result = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - WINDOW + 1):
            window = tuple(words[at : at + WINDOW])
            if seen.setdefault(window, (doc_id, at)) != (doc_id, at):
                gone.update(range(at, at + WINDOW))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        result[doc_id] = (len(words), len(gone), kept.decode())
    return result


def corpus() -> list[tuple]:
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "日本"]
    passages = [" ".join(rng.choices(vocabulary, k=k)) for k in (19, 20, 21, 55, 130)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "la " * 300), (5, "la " * 25 + "end")]
    for doc_id in range(10, 90):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(4)]
        parts[1:1] = rng.choices(passages, k=rng.randrange(4))
        rows.append((doc_id, rng.choice([" ", "\n", "  "]).join(parts)))
    rows += [(100 + i, rows[20][1]) for i in range(30)]
    return rows


@pytest.mark.parametrize("crowded", [1, 10_000])
def test_removed_passages_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "ANCHOR_PASSAGES", crowded)
    monkeypatch.setattr(substring_dedup, "MIN_SHARDS", 3)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, words string, at int")
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in substring_dedup.drop_repeated_passages(docs).collect()}
    assert got == brute_force(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (6, text + " new")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_removed"]) for r in substring_dedup.drop_repeated_passages(docs).collect())
    assert got == [(0, 0), (5, 40), (5, 40), (6, 40)]
    assert substring_dedup.drop_repeated_passages(docs.limit(0)).count() == 0


def test_passages_leave_the_disk_before_texts_are_cut(spark):
    def written() -> set[str]:
        return {name for name in os.listdir(shared_dir(spark)) if name.startswith(("passages-", "common-anchors-"))}

    before = written()
    docs = spark.createDataFrame(corpus(), "doc_id long, text string")
    assert substring_dedup.drop_repeated_passages(docs).count() == len(corpus())
    assert written() == before


def test_registered_result_equals_brute_force(spark, sf0001):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    want = {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in brute_force(rows).items()}
    got = {r["doc_id"]: tuple(r)[1:] for r in substring_dedup.kept_text_digests(spark, sf0001).collect()}
    assert got == want


def test_windows_found_by_backward_search():
    rng = np.random.default_rng(3)
    passages = [rng.integers(1, 4, size) for size in (5, 9, 30, 5, 12)]
    text = np.concatenate([np.append(p, 0) for p in passages])
    ends = np.cumsum([len(p) + 1 for p in passages]) - 1
    found = FmIndex(text, 5).windows(ends, np.array([len(p) - 4 for p in passages]))
    at = np.flatnonzero(found >= 0)
    assert len(at) == sum(len(p) - 4 for p in passages)
    windows = {}
    for start in at:
        windows.setdefault(found[start], set()).add(tuple(text[start : start + 5]))
    assert all(len(w) == 1 for w in windows.values())
    assert len(windows) == len({tuple(text[s : s + 5]) for s in at})
