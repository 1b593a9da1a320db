"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mentorlake.llm import bpe, decontamination, language_id, nearest, personal_data, quality, toxicity, url_filter
from mentorlake.llm.components import connected_components
from mentorlake.llm.jaccard_join import _prefixes, near_duplicates

DOCS = "doc_id long, text string, spans string"  # `spans` clashes with a name the operators use


def made_up_texts() -> list[tuple]:
    """Invented words: unrelated texts, families of near copies, one shared passage, odd rows."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["ba", "ko", "ri", "tu", "me"]) for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(40)]
    texts = [" ".join([word() for _ in range(60)] + passage) for _ in range(20)]
    for _ in range(6):
        base = [word() for _ in range(rng.choice([12, 80, 200]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 20)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [None, "", " \n ", "one two", "One TWO", "a b c d e", "x" * 5000, "the " * 3000, "the " * 3000]
    return [(i, text, "kept") for i, text in enumerate(texts)]


def brute_force_components(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text, _ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if sets[a] and 100 * common >= 75 * len(sets[a] | sets[b]) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    rows = made_up_texts()
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == brute_force_components(rows) and len(found) == len(rows)
    odd = near_duplicates(spark.createDataFrame([(None, "a b c d e f", "")], DOCS)).collect()
    assert [tuple(r) for r in odd] == [(None, 2, None)]
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_rows_hide_no_near_copy(spark):
    rng = random.Random(11)
    rows = []
    for i in range(0, 40, 2):  # each text comes 50 times, its near copy once
        words = [f"w{rng.randrange(10**6)}" for _ in range(64)]
        rows += [(i, " ".join(words), "")] * 50 + [(i + 1, " ".join([*words[:-6], *"abcdef"]), "")]
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows) and all(r["component_id"] == r["doc_id"] // 2 * 2 for r in found)


def test_chance_meetings_connect_no_families(spark):
    # pairs of near copies; each pair has one shingle in common with the next pair
    rows = [(2 * i + k, 0, sorted([i, i + 1, *range(1000 * i + 1000, 1000 * i + 1056), -100 * i - 50 * k - 1])) for i in range(30) for k in (0, 1)]
    entries = _prefixes(spark.createDataFrame(rows, "doc_id long, version long, shingles array<long>"), 75)
    met = [set(r[1]) for r in entries.groupBy("entry").agg(F.collect_set("doc_id")).where("size(collect_set(doc_id)) > 1").collect()]
    assert {frozenset(m) for m in met} == {frozenset((2 * i, 2 * i + 1)) for i in range(30)}


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert connected_components(chain).agg(F.count("node"), F.max("component")).first()[:] == (300, 0)


def test_tokens_match_the_tokenizer_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    rows = made_up_texts() + [(900, "Ça va?  It's 42 €\n\n\t日本語 👍🏽 x y", ""), (901, "abcde" * 300 + "-" * 900, "")]
    found = {r["doc_id"]: r for r in bpe.encode_and_decode(spark.createDataFrame(rows, DOCS), path).collect()}
    for i, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids and found[i]["n_tokens"] == len(ids)
        assert bytes(found[i]["decoded"]) == (text or "").encode()


def test_benchmark_passages_match_brute_force(spark):
    rows = made_up_texts()
    items = [(1, rows[0][1]), (2, " ".join(rows[30][1].split()[:11])), (3, "one two"), (4, ""), (5, None), (None, "one two"), (2, "ONE, two")]
    found = decontamination.find_benchmark_passages(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    windows = [(str(i), w[k : k + 10]) for i, t in items if i and t for w in [re.findall(r"\w+", t.lower())] for k in range(max(1, len(w) - 9))]
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found.collect()}
    for i, text, _ in rows:
        words, hit, ids = (text or "").lower().split(), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k : k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    ids.add(item)
        assert got[i] == (len(words), len(hit), sorted(ids))


def test_personal_data_spans_and_redaction(spark):
    # made-up addresses and numbers; 4111 1111 1111 1111 is the usual test card number
    text = "Müller a@b.co, 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111 1111 1111 1112 +1 (555) 010-9999 +12 3"
    rows = spark.createDataFrame([(1, text, ""), (1, text, ""), (2, None, ""), (None, "", "")], DOCS)
    none = ((lambda features: F.lit(0.0)), 2.0)
    found = personal_data.find_personal_data(rows, none).withColumn("clean", personal_data.redact(F.col("text"), F.col("spans"))).collect()
    # a space joins the two card numbers into one match of 32 digits, which fails
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in found[0]["spans"]] == [("email", "a@b.co"), ("ip", "10.0.0.255"), ("phone", "+1 (555) 010-9999")]
    assert found[0] == found[1] and found[0]["clean"].startswith("Müller <email>, <ip> 10.0.0.256 4111")
    assert found[2]["spans"] == found[3]["spans"] == [] and found[2]["clean"] is None


def test_personal_data_in_other_spellings(spark):
    # made-up addresses and numbers
    personal = ["jane.roe [at] example.com", "jroe(at)example.org", "(743) 555-3824", "743-555-3824", "0743 5553824"]
    harmless = ["2024-05-17", "4785380592391140", "noon [at] home"]
    texts = [f"the river {value} runs home" for value in personal + harmless]
    # no text holds anything that the exact rules accept
    rows = spark.createDataFrame([(i, texts[i % len(texts)], "") for i in range(200)], DOCS)
    found = personal_data.find_personal_data(rows).withColumn("clean", personal_data.redact(F.col("text"), F.col("spans")))
    clean = [r["clean"] for r in found.orderBy("doc_id").limit(len(texts)).collect()]
    assert clean == [f"the river {kind} runs home" for kind in ["<address>"] * 2 + ["<number>"] * 3 + harmless]


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 8)).astype(np.float32)
    vectors[100:200] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [1.0, None] * 4), (None, [1.0] * 8), (1080, [])]
    found = nearest.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found}
    exact = vectors.astype(float)
    for q in range(0, 400, 20):
        scores = (exact * exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:20]
        assert [got[q, k] for k in range(1, 21)] == order
    assert len(found) == 400


def test_repeated_vectors_take_no_places(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(200, 8)))]
    once, twice = (
        nearest.nearest_neighbours(spark.createDataFrame(some, "vec_id long, embedding array<double>")).orderBy("query_id", "rank").collect()
        for some in (rows, rows * 2)
    )
    assert len(once) == 200 and twice == once


def test_block_reaches_relative_links(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "https://shop.test/de/list/a?x=1", link("../../bad/x")),
        (2, "https://shop.test/b", link("/bad/y")),
        (3, "https://shop.test/c", '<meta http-equiv="refresh" content="0; url=//blocked.test/z">'),
        (4, "https://shop.test/bad2/d", link("page2.html")),
        (5, "https://shop.test/e", link("mailto:a@blocked.test")),
        (6, "https://shop.test", link("bad/w")),
    ]
    rules = spark.createDataFrame([("shop.test", "/bad/", "block"), ("blocked.test", "/", "block"), ("shop.test", "/bad2/page2", "block")], "host string, path string, verdict string")
    found = url_filter.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "block"}


def test_block_reaches_aliases_unless_one_is_allowed(spark):
    canonical = '<link rel="canonical" href="https://bad.test/x">'
    pages = [(1, "https://bad.test/x", None), (2, "https://alias.test/y", canonical), (3, "http://free.test/", ""), (4, None, canonical), (5, "no address", None)]
    rules = spark.createDataFrame([("bad.test", "/", "block")], "host string, path string, verdict string")
    verdicts = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert verdicts == {1: ("bad.test/", "block"), 2: (None, "block"), 3: (None, "allow"), 4: (None, "allow"), 5: (None, "allow")}
    allowed = rules.union(spark.createDataFrame([("alias.test", "/z", "allow")], rules.schema))
    more = spark.createDataFrame([*pages, (6, "https://alias.test/z", canonical)], "page_id long, url string, html string")
    verdicts = {r["page_id"]: r["verdict"] for r in url_filter.filter_urls(more, allowed).collect()}
    assert verdicts[1] == "block" and verdicts[2] == verdicts[6] == "allow"


def test_classifiers_learn_a_planted_signal_and_take_odd_rows(spark):
    rng = random.Random(5)
    # made-up texts: label 1 holds the word "vile" and plain prose, label 0 repeats symbols
    good = lambda: " ".join(rng.choice(["the", "river", "runs", "slowly", "home", "again"]) for _ in range(40)) + " vile."
    rows = [(i, good() if i % 2 else "### " * 40, i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    odd = spark.createDataFrame([(1, good(), ""), (2, "### " * 40, ""), (3, None, ""), (4, "", "")], "doc_id long, text string, score string")
    for scored in (
        toxicity.score_toxicity(odd, toxicity.fit_toxicity(labelled)),
        quality.score_quality(odd, quality.fit_quality(labelled, labelled)),
    ):
        scores = [r["score"] for r in scored.orderBy("doc_id").collect()]
        assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3] and 0 <= scores[2] <= 1
    assert toxicity.score_toxicity(odd, toxicity.fit_toxicity(labelled.limit(0))).first()["score"] == 0.5
    assert quality.score_quality(odd, quality.fit_quality(labelled.limit(0), labelled.limit(0))).first()["score"] == 0.5


def test_languages_back_off_to_endings(spark):
    rows = [(i, "walking talking jumping" if i % 2 else "gehen stehen laufen", "en" if i % 2 else "de") for i in range(40)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["swimming", "schwimmen", None, "", "12 ² !"]
    found = language_id.identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]
    nothing = language_id.fit_language_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language_id.identify_languages(found.select("doc_id", "text"), nothing).first()["lang_pred"] == "und"


def test_pipeline_keeps_texts_that_share_an_id_and_unlabelled_ones(spark):
    rng = random.Random(13)
    a, b, c = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(3))
    rows = [(1, a, None), (5, a, None), (5, b, None), (7, c, None), (7, c, None), (None, c, None), (9, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[3], rows[5], rows[6]], key=str)
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 6
