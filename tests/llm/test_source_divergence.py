"""Source comparison against plain arithmetic; every text here is made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from gridgap.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def brute_force(rows: list[tuple], top: int = 200) -> set:
    """(text, lang, source) rows -> result rows, by the definitions."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        found = TERM.findall(text.translate(lower))
        docs[lang].update(set(found))
        counts[lang, source].update(found)
        groups.add((lang, source))
    result = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        others = [s for code, s in groups if code == lang]

        def shares(found):
            size = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 1) // (size + len(kept)) for t in kept}

        p = shares(counts[lang, source])
        pairs = []
        for other in others:
            q = shares(counts[lang, other])
            if other != source:
                pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()))
        q = shares(sum((counts[lang, s] for s in others), Counter()))
        strong = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(strong)[:top])):
            result |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return result


def corpus() -> list[tuple]:
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in "abéZ" for b in "oué" for c in "xyz日"]
    rows = []
    for i in range(200):
        source = rng.choice(["a", "a", "a", "b", "ü", None])
        text = " ".join(rng.choices(words, weights=[1 + j % 7 for j in range(len(words))], k=rng.randrange(60)))
        rows.append((text + "-Don't 42", rng.choice(["en", "fr", None]), source))
    return rows + [(None, "de", "a"), ("", "de", "b"), ("once", "it", "only"), ("A_b", "en", "a")]


def test_all_rows_equal_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n long, term string")
    for top in (5, 200):
        got = [tuple(r) for r in source_divergence.divergence(docs, top).collect()]
        assert len(got) == len(set(got)) and set(got) == brute_force(rows, top)
    assert source_divergence.divergence(docs.limit(0)).count() == 0


def test_registered_result_equals_brute_force(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "lang", "source")
    got = {tuple(r) for r in source_divergence.source_divergence(spark, sf0001).collect()}
    assert got == brute_force([tuple(r) for r in table.collect()])


def test_skyband_keeps_every_possible_leader():
    rng = np.random.default_rng(1)
    count, total, order = rng.integers(1, 30, 2000), rng.integers(30, 60, 2000), rng.permutation(2000)
    kept = set(source_divergence.skyband(count, total, order, 7).tolist())
    for i in range(2000):
        beaten = ((count >= count[i]) & (total <= total[i]) & (order < order[i])).sum()
        assert (i in kept) == (beaten < 7)


def test_probabilities_do_not_overflow():
    counts = np.array([0, 5, 10**13])
    got = source_divergence.probabilities(counts, 2 * 10**13, 10**6)
    assert got.tolist() == [1 + 10**9 * (c + 1) // (2 * 10**13 + 10**6) for c in counts.tolist()]
