"""Spelling variants against comparing all words with each other; the words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from gridgap.llm import spelling


def edits(word: str, letters: set) -> set:
    """Every string one edit away from a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return found - {word}


def brute_force(texts: list) -> dict:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters, result, forms = set("".join(words)), {}, {}
    for word, n in words.items():
        near = sorted((-words[w], w) for w in edits(word, letters) if w in words)
        forms[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        result[word] = (len(near), forms[word], words[forms[word]] if forms[word] else None)
    for word, (n_near, form, form_n) in result.items():
        root = word
        while forms[root]:
            root = forms[root]
        result[word] = (form, root, words[word], n_near, form_n)
    return result


def texts() -> list:
    rng = random.Random(11)
    stems = ["charging", "station", "Électrique", "voltage", "aaaaaaa", "network", "stations", "niño", "garçon", "x" * 300]
    result = [None, "", "abc de", "naïveĀnaïve"]
    for _ in range(900):
        word = rng.choices(stems, weights=range(len(stems), 0, -1))[0]
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            at = rng.randrange(len(word) - 1)
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("aeé") + word[at:], word[:at] + "z" + word[at + 1 :]])
        result.append(f"{word} {word.upper()},{word}-{word}")
    return result


@pytest.mark.parametrize("node_rows", [5, 20_000])
def test_forms_equal_brute_force(spark, monkeypatch, node_rows):
    monkeypatch.setattr(spelling, "NODE_ROWS", node_rows)
    rows = texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in rows], "text string, word string, n long")
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.spelling_variants(docs).collect()}
    assert got == brute_force(rows)
    assert sum(r[0] is not None for r in got.values()) > 20


def test_empty_table_and_words_without_neighbours(spark):
    docs = spark.createDataFrame([("alone alone alone",)], "text string")
    assert [tuple(r) for r in spelling.spelling_variants(docs).collect()] == [("alone", None, "alone", 3, 0, None)]
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_one_edit():
    assert spelling.one_edit("abcde", "abde") and spelling.one_edit("abde", "abcde") and spelling.one_edit("abcde", "abxde")
    assert not spelling.one_edit("abcde", "abcde") and not spelling.one_edit("abcde", "abdce") and not spelling.one_edit("abcde", "abc")
