"""License notices: exact phrases against a direct search, changed notices, odd rows."""

from __future__ import annotations

import random
import re

from mentorlake.llm.license_scan import NOTICES, PHRASES, notice_table, scan_licenses

DOCS = "doc_id long, text string, label string, start int"  # the last two clash with names in use
MIT, BSD = NOTICES[0][1], NOTICES[2][1]


def scan(spark, texts: list, **options) -> dict[int, list[dict]]:
    rows = spark.createDataFrame([(i, text, "", 0) for i, text in enumerate(texts)], DOCS)
    return {row["doc_id"]: [s.asDict() for s in row["spans"]] for row in scan_licenses(rows, **options).collect()}


def test_phrases_are_found_wherever_they_stand(spark):
    rng = random.Random(2)
    parts = ["Under the MIT License", "apache; license, Version 2.0", "CC BY-NC", "cc by", "nc", "the", "license", "under", "mit"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    found = scan(spark, texts)
    for i, text in enumerate(texts):
        words = re.findall("[a-z0-9]+", text.lower())
        places = sorted((k, label) for label, phrase in PHRASES for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split())
        assert [(s["start"], s["label"]) for s in found[i] if s["literal"]] == places


def test_changed_notices_are_found_once(spark):
    words = BSD.split()
    added, left_out = [*words[:9], "really", *words[9:]], words[:12] + words[13:]
    texts = [" ".join(["intro"] * 5 + w + ["outro"] * 5) for w in (words, added, left_out)]
    texts += [BSD.upper().replace(" ", ", "), f"{MIT} x {MIT}", " ".join(words[:8]), " ".join(reversed(words))]
    found = scan(spark, texts)
    assert [[s["label"] for s in found[i]] for i in range(7)] == [["bsd"], ["bsd"], ["bsd"], ["bsd"], ["mit", "mit"], [], []]
    assert found[0][0]["start"] == 5 and found[0][0]["share"] == 1 > found[1][0]["share"] >= 0.7


def test_odd_rows(spark):
    long = "word " * 100_000 + "cc by nc"
    rows = [(0, None), (1, ""), (2, "cc by"), (3, "cc by nc"), (3, "cc by nc"), (3, "mit"), (None, "cc by nc"), (4, long)]
    found = scan_licenses(spark.createDataFrame([(i, t, "", 0) for i, t in rows], DOCS)).collect()
    counts = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_words"], len(r["spans"])) for r in found)
    assert counts == [(-1, 3, 1), (0, 0, 0), (1, 0, 0), (2, 2, 0), (3, 1, 0), (3, 3, 1), (3, 3, 1), (4, 100_003, 1)]
    assert scan_licenses(spark.createDataFrame([], DOCS)).count() == 0
    none = notice_table(spark, phrases=[], notices=[("short", "two words")])
    assert scan(spark, ["two words"], notices=none) == {0: []}
