"""Small hand-made inputs, odd rows included; every text here is made up for the tests."""

import base64
import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridgap.llm import bpe, components, decontaminate, html_text, lexicon, quality_model, quality_rules, quotes
from gridgap.llm import simhash, token_counts, url_rules, warc, worker_memory
from gridgap.session import new_work_dir

DOCS = "doc_id long, text string, fingerprint string, score double"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies, exact copies, NULL and empty texts, and columns named like results."""
    base = prose(1, 600)
    rows = [(1, base), (2, base.replace("w7 ", "w8 ", 1)), (3, base), (4, prose(2, 300)), (5, None), (6, ""), (7, " \n"), (8, "one")]
    return spark.createDataFrame([(i, t, "x", 0.5) for i, t in rows], DOCS)


def test_near_duplicates_match_brute_force(docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {r["doc_id"]: simhash.fingerprint(r["text"]) for r in docs.collect()}
    for a in prints:
        assert got[a]["fingerprint"] == f"{prints[a]:016x}"
        reached = {a}
        while more := {b for b in prints for c in reached if (prints[b] ^ prints[c]).bit_count() <= 3} - reached:
            reached |= more
        assert got[a]["component_id"] == min(reached)
    assert got[5]["fingerprint"] == "0" * 16


def test_crowded_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_MAX", 3)
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    prints = sorted({centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(40)})
    rows = [(i, int(np.uint64(p).view(np.int64))) for i, p in enumerate(prints)]
    edges = simhash.link_fingerprints(spark.createDataFrame(rows, "node long, fp long"))
    labels = dict(components.connected_components(edges).collect())
    reached = {0}
    while more := {b for b in range(len(prints)) for c in reached if (prints[b] ^ prints[c]).bit_count() <= 3} - reached:
        reached |= more
    assert {n for n in range(len(prints)) if labels.get(n, n) == 0} == reached


def test_components_of_a_long_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    got = dict(components.connected_components(chain).collect())
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}
    assert components.connected_components(chain.limit(0)).count() == 0


def test_rule_counts(spark):
    text = "a b c d e\nx y\nx y\na b c d e #$"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "tiny")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality_rules.judge(rows, [0.0] * (2 * quality_rules.BUCKETS)).collect()}
    first = got[1]
    assert (first["n_words"], first["word_chars"], first["n_symbols"], first["n_dup_lines"], first["n_repeat_words"]) == (15, 16, 2, 1, 10)
    assert first["base_failed"] and got[2]["n_words"] == 0 and got[2]["base_failed"] and not got[3]["kept"]


def test_rules_keep_texts_like_the_trusted_ones(spark):
    good = [(i, prose(i, 80)) for i in range(40)]
    bad = [(100 + i, " ".join(f"{w}***" for w in prose(i, 80).split())) for i in range(20)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string")
    ratios = quality_rules.log_ratios(rows, rows.where("doc_id < 40").select("doc_id"))
    kept = {r["doc_id"] for r in quality_rules.judge(rows, ratios).where("kept").collect()}
    assert kept == {i for i, _ in good}


def test_every_trusted_text_counts(spark):
    rows = spark.range(300_000).selectExpr("id AS doc_id", "concat('word', id % 50) AS text")
    # When all texts are trusted, no n-gram is likelier in one corpus than in the other.
    assert set(quality_rules.log_ratios(rows, rows.select("doc_id"))) == {0.0}


def test_a_text_is_judged_by_all_texts_but_itself(spark):
    texts = ["a b a b", "a b", "a c", "b c d", "a d", None, "c"]
    trusted = {0, 2, 3}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratios = quality_rules.log_ratios(rows, rows.where("doc_id IN (0, 2, 3)").select("doc_id"))
    grams = [{*(w := (t or "").split()), *zip(w, [*w[1:], None])} for t in texts]
    raws, targets = sum(map(len, grams)), sum(len(grams[i]) for i in trusted)
    word = F.xxhash64(F.lit("a"))
    bucket = spark.range(1).select(quality_rules._bucket(word)).first()[0]
    for inside, judged in ((0, 1), (1, 0)):
        others = [i for i, held in enumerate(grams) if "a" in held and i != judged]
        expected = len(others) * targets / raws + quality_rules.SMOOTHING
        found = len(trusted.intersection(others)) + quality_rules.SMOOTHING
        assert ratios[inside * quality_rules.BUCKETS + bucket] == pytest.approx(np.log(found / expected))


def test_trusted_ids_travel_to_the_texts(spark, capsys):
    docs = spark.createDataFrame([(i, "text") for i in [*range(1000), 7, None]], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in [*range(0, 1000, 3), 3, 5000, None]], "doc_id int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = quality_rules.mark_trusted(docs, trusted)
        marked.explain()
        rows = marked.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert len(rows) == 1002 and all((r["target"] == 1) == (r["doc_id"] is not None and r["doc_id"] % 3 == 0) for r in rows)


def test_memory_goes_back_to_the_system_after_the_last_batch():
    def resident_mb() -> float:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    kept = []

    def wasteful(batches):
        for batch in batches:
            blocks = [bytes(1000) for _ in range(200_000)]
            kept.append(blocks[-1])  # the last block keeps the allocator from shrinking by itself
            del blocks
            yield batch

    batches = worker_memory.releasing(wasteful)(iter([1]))
    assert next(batches) == 1
    held = resident_mb()
    assert list(batches) == [] and resident_mb() < held - 100


def test_encoding_starts_without_reading_the_texts(spark):
    unread = spark.range(5).selectExpr("id AS doc_id", "CAST(raise_error('read') AS string) AS text")
    assert bpe.encode_documents(unread).columns == ["doc_id", "text", "ids", "decoded"]


def test_quality_model_on_held_out_labels(spark, sf001):
    scores = quality_model.quality_scores(spark, sf001).where("held_out")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality IS NOT NULL")
    right = scores.join(labels, "doc_id").selectExpr("avg(int(predicted = quality))").first()[0]
    assert right > 0.93


def test_model_without_labels_is_undecided(docs):
    weights, bias = quality_model.train(docs.selectExpr("doc_id", "text", "CAST(NULL AS INT) AS label"))
    assert quality_model.score("any text", weights, bias) == 0.5 and quality_model.score(None, weights, bias) == 0.5


def test_main_text_without_furniture():
    page = """<html><head><title>T</title></head><body><nav>Menu</nav><div class="cookie-notice">We use cookies</div>
      <article><h1>Head &amp; line</h1><p>First<br>part <b>bold</b><p>Second &lt;p&gt;<div class="comments"><p>Nice!</p></div>
      <script>x="</p>"</script></article><aside>Side</aside><footer>Foot</footer></body></html>"""
    assert html_text.main_text(page) == "Head & line\n\nFirst part bold\n\nSecond <p>"
    assert html_text.main_text(None) == html_text.main_text("") == "" and html_text.main_text("plain") == "plain"


@pytest.mark.parametrize("body", ["<body><p>Story", "<p>Story", "<b>Story</b>", "Story", "<body><article><p>Story</article>"])
def test_main_text_of_a_page_that_leaves_out_the_end_of_its_head(body):
    assert html_text.main_text(f"<html><head><meta charset=utf-8><title>T</title>\n<style>p {{}}</style>{body}") == "Story"


def test_site_template_is_learned_from_other_pages(spark):
    html = "<body><div>Home Contact</div><div><p>Story {0} about {0}</p></div></body>"
    rows = [(i, "http://a.test/x", html.format(i)) for i in range(8)] + [(9, None, None), (10, "http://b.test/", html.format(0))]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story 3 about 3" and got[9] == "" and got[10] == "Home Contact\n\nStory 0 about 0"


def test_site_template_on_few_pages_of_a_large_site(spark):
    html = "<body>{1}<div><p>Story {0} about {0}</p></div></body>"
    rows = [(i, "http://a.test/x", html.format(i, "<div>Home Contact</div>" if i < 6 else "")) for i in range(1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()} == {i: f"Story {i} about {i}" for i in range(1000)}


def test_archive_round_trip(spark):
    rows = [(1, "http://a\n", "x\r\n\r\nWARC/1.1\r\n"), (-5, None, "same é"), (7, "http://b", "same é"), (9, "c", None), (8, "c", "")]
    folder = new_work_dir(spark, "archive")
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r["payload_digest"] + r["record_type"]: r for r in warc.read_warc(spark, folder).collect()}
    digest = base64.b32encode(hashlib.sha1("same é".encode()).digest()).decode()
    assert got[digest + "response"]["payload"] == "same é" and got[digest + "revisit"]["payload_bytes"] == 7
    assert sorted(r["payload"] or "" for r in got.values()) == ["", "", "", "same é", "x\r\n\r\nWARC/1.1\r\n"]
    assert warc.read_warc(spark, folder, warc.HEADER_SCHEMA).where("record_type = 'revisit' AND target_uri = 'c'").count() == 1


def test_encoding_equals_the_tokenizer_library():
    path = bpe.default_tokenizer()
    library = Tokenizer.from_file(path)
    encoder = bpe.WordEncoder(path)
    rng = random.Random(3)
    letters = [chr(c) for c in [*range(0x180), *range(0x300, 0x310), 0x3A3, 0x2028, 0x3000, 0x1F600, 0xAC00]] + ["'s", "<|endoftext|>", " "]
    for length in [0, 1, 3, 12, 200] * 200:
        text = "".join(rng.choices(letters, k=length))
        ids = [i for word in text.encode().split() for i in encoder.encode(word.decode())]
        assert ids == library.encode(text, add_special_tokens=False).ids


def test_lexicon_finds_exactly_its_words(tmp_path):
    rng = random.Random(5)
    entries = {bytes(rng.choices(b"abc\xc3", k=rng.randint(1, 6))): [rng.randrange(99) for _ in range(rng.randint(1, 3))] for _ in range(300)}
    path = tmp_path / "lexicon.bin"
    path.write_bytes(lexicon.compile_lexicon(entries))
    words = lexicon.Lexicon(str(path))
    assert all(words.find(word) == ids for word, ids in entries.items())
    assert words.find(b"") is None and words.find(b"abcabcabc") is None and words.find(b"a\0") is None


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = [None, "", "http://net", "HTTP://Sub.NET/x", "http://example.net/en/1", "http://a.example.com/de/", "http://enet/"]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r["url"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(frame, url_rules.rule_table(spark)).collect()}
    assert got["HTTP://Sub.NET/x"] == ("net/", "block") and got["http://example.net/en/1"] == ("example.net/en/", "allow")
    assert got["http://a.example.com/de/"] == ("example.com/de/", "block")
    assert {got[u] for u in (None, "", "http://net", "http://enet/")} == {(None, "allow")}


def test_token_counts_match_plain_dynamic_programming():
    scores = token_counts.zipf_scores(["▁", "a", "b", "ab", "▁ab", "ba", "c", "abc"])
    counter = token_counts.TrieCounter(scores)
    rng = random.Random(6)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 8))) for _ in range(200)]

    def plain(text):
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            width = len(text[end - 1].encode())
            options = [(best[-1][0] + width * counter.byte_score, -(-best[-1][1] + width))]
            options += [(best[s][0] + scores[text[s:end]], best[s][1] - 1) for s in range(end) if text[s:end] in scores]
            best.append(max(options))
        return -best[-1][1]

    assert counter.count([" ".join(words), None, ""]) == [(200, sum(plain("▁" + w) for w in words)), (0, 0), (0, 0)]


def test_leaks_verbatim_and_paraphrased(spark):
    items = [(str(i), prose(1000 + i, 30)) for i in range(12)]
    changed = items[1][1].split()
    changed[3:9:2] = ["other"] * 3
    texts = [prose(1, 300) + " " + items[0][1].upper() + "! " + prose(2, 200), prose(3, 50) + " " + " ".join(changed), prose(4, 400), None, ""]
    background = [(100 + i, " ".join(f"v{j}" for j in range(i, i + 40))) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)) + background, "doc_id long, text string")
    found = decontaminate.benchmark_leaks(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, "0"), (1, "1")}
    assert decontaminate.benchmark_leaks(docs, spark.createDataFrame([], "item_id string, text string")).count() == 0


def test_leaks_of_a_passage_in_a_third_of_all_documents(spark):
    items = [(str(i), prose(1000 + i, 30)) for i in range(12)]
    texts = [prose(i, 60) + (" " + items[5][1] if i % 3 == 0 else "") + " " + prose(500 + i, 60) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.benchmark_leaks(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, "5") for i in range(0, 60, 3)}


def test_leaks_of_accented_passages_in_capitals(spark):
    items = [
        ("fr", "L’été dernier, les élèves étaient très fâchés à côté du théâtre fermé"),
        ("es", "¿Cuándo llegará el niño pequeño al jardín botánico después del almuerzo?"),
        ("de", "Die Straße führt über große Brücken zum schönen Schloß für müde Gäste"),
    ]
    texts = [f"{prose(i, 40)} «{text.upper()}» {prose(50 + i, 40)}" for i, (_, text) in enumerate(items)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.benchmark_leaks(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["share"]) for r in found} == {(0, "fr", 1.0), (1, "es", 1.0), (2, "de", 1.0)}


def test_quotes_become_threads(spark):
    rows = [
        (1, 0, "a", "How are you?\nAll well here."),
        (1, 1, "b", "> How are you?\nFine."),
        (1, 2, "a", "Bob wrote:\n> > How are you?\n> Fine.\nGood to hear."),
        (1, 3, "c", "Another topic"),
        (1, 4, "d", ">another  TOPIC\nYes"),
        (2, 0, "a", None),
        (None, 0, "a", "> Fine.\nlost"),
    ]
    got = quotes.unquoted_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    found = {(r["conv_id"], r["turn"]): (r["thread"], r["reply_to"], r["reply_depth"], r["text"]) for r in got}
    assert found[1, 2] == (0, 1, 2, "Good to hear.") and found[1, 4] == (3, 3, 1, "Yes")
    assert found[2, 0] == (0, None, 0, None) and found[None, 0] == (0, None, 0, "lost") and len(got) == len(rows)


def test_a_repeated_line_is_quoted_from_its_latest_message(spark):
    # Made-up messages.
    texts = ["Shall we meet?", "Yes", "Is the room free?", "Yes", "> Yes\nGood.", "Yes", "> Yes\nSo be it."]
    rows = [(1, turn, "a", text) for turn, text in enumerate(texts)]
    got = quotes.unquoted_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r["turn"]: r["reply_to"] for r in got if r["reply_to"] is not None} == {4: 3, 6: 5}


def test_texts_encode_and_decode_as_the_tokenizer_does(spark):
    rows = [(1, "The quick brown fox, isn't it?"), (2, None), (3, ""), (4, "Ünïcode \u4e2d\u6587 \U0001f600 x\x00y"), (5, "ab" * 3000), (1, "a\u00a0b")]
    found = bpe.encode_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(1)).collect()
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    assert len(found) == len(rows)
    for row in found:
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_ids_come_with_the_decoded_text(spark):
    docs = spark.createDataFrame([(1, "The quick brown fox"), (2, "Über Straßen")], "doc_id long, text string")
    rows = bpe.add_token_ids(spark, docs, "").collect()
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    assert len(rows) == 2
    for row in rows:
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids) and row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_filtering_on_the_verdict_keeps_the_same_rows(spark, sf0001):
    verdicts = quality_rules.rule_verdicts(spark, sf0001)
    kept = {r["doc_id"] for r in verdicts.collect() if r["kept"]}
    assert {r["doc_id"] for r in verdicts.where("kept").select("doc_id").collect()} == kept


@pytest.mark.parametrize("size, least", [("sf0.01", 0.85), ("sf0.1", 0.99)])
def test_good_texts_left_out_of_the_trusted_set_are_kept_about_as_often(spark, sf001, size, least):
    base = sf001.replace("sf0.01", size)
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{base}/labels.parquet").where("quality = 1").selectExpr("doc_id", "doc_id % 2 = 0 AS trusted")
    verdicts = quality_rules.judge(docs, quality_rules.log_ratios(docs, good.where("trusted")))
    judged = verdicts.where("NOT base_failed").join(good, "doc_id").groupBy("trusted")
    rates = dict(judged.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert abs(rates[True] - rates[False]) < 0.05 and min(rates.values()) > least, rates


def test_rewrapped_quotes_and_own_lines(spark):
    # Made-up messages: the second quotes the first with its lines wrapped anew, the third only announces something.
    first = "The garden needs water every day in summer.\nPlease close the gate when you leave it tonight."
    quote = "> The garden needs water every\n> day in summer. Please close the gate\n> when you leave it tonight."
    rows = [(1, 0, "a", "Unrelated opening."), (1, 1, "b", first), (1, 2, "a", f"Anna wrote:\n{quote}\nI will."),
            (1, 3, "b", "This is what my grandmother wrote:\nWater early."), (1, 4, "a", None), (1, 5, "a", "")]
    got = quotes.unquoted_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r["turn"]: (r["reply_to"], r["text"]) for r in got} == {
        0: (None, "Unrelated opening."),
        1: (None, first),
        2: (1, "I will."),
        3: (None, "This is what my grandmother wrote:\nWater early."),
        4: (None, None),
        5: (None, ""),
    }


@pytest.mark.parametrize(
    ("article", "text"),
    [
        ('<section id="search-for-life"><p>Mars</p></section>', "Mars"),
        ('<h2 id="social-reform">Reform</h2><p class="share-price">Up</p>', "Reform\n\nUp"),
        ('<header class="article-header"><h1>Title</h1></header><p>Body</p>', "Title\n\nBody"),
        ('<header class="header"><h1>Title</h1></header>', "Title"),
        ('<p>Before <span class="ad"><span>Buy</span> now cheap</span> after</p>', "Before after"),
        ('<p>Story</p><article class="comment"><p>First!</p></article>', "Story"),
        ('<p>Story</p><div class="cookie-bar site-notice">We use cookies</div>', "Story"),
        ('<p>Story</p><div id="comments"><p>Nice</p></div><div class="related-posts">More</div>', "Story"),
    ],
)
def test_names_that_mark_furniture(article, text):
    assert html_text.main_text(f"<html><body><main><article>{article}</article></main></body></html>") == text
    assert html_text.main_text(f"<html><body><main>{article}</main></body></html>") == text


def test_registered_url_and_text_queries_match_a_recount(spark, sf0001):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    for row in url_rules.page_verdicts(spark, sf0001).collect():
        _, found, rest = (row["url"] or "").partition("://")
        host = re.split(r"[/?#]", rest)[0] if found else ""
        path = re.split(r"[?#]", rest[len(host) :])[0] if found else ""
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict)
