"""Positions of matches, overlaps and redaction against plain Python, short texts and very long ones."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from mentorlake.llm.personal_data import KINDS, find_personal_data, redact
from mentorlake.llm.spans import clear_of, matches

SPANS = "array<struct<start:bigint,end:bigint>>"


def test_matches_have_the_places_that_python_finds(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["12", "é", " ", "x", "\U0001f600", "7"]) for _ in range(rng.choice([0, 3, 50, 900]))) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for row in rows.select("text", matches(F.col("text"), "[0-9]+").alias("found")).collect():
        text, expected = row["text"], list(re.finditer("[0-9]+", row["text"]))
        cuts = [0, *(x for m in expected for x in m.span()), len(text)]
        around = [(text[a:b][-24:], text[c:d][:24]) for a, b, c, d in zip(cuts[::2], cuts[1::2], cuts[2::2], cuts[3::2])]
        assert [tuple(m) for m in row["found"]] == [(*m.span(), m.group(), *near) for m, near in zip(expected, around)]


def random_spans(rng: random.Random, length: int) -> list[tuple[int, int]]:
    return sorted({(start, start + rng.randint(1, 6)) for start in (rng.randrange(length) for _ in range(rng.choice([0, 1, 5, 150])))})


def test_overlaps_and_redaction(spark):
    rng = random.Random(2)
    rows = [("".join(rng.choice("abé😀") for _ in range(700)), random_spans(rng, 690), random_spans(rng, 690)) for _ in range(200)]
    found = spark.createDataFrame(rows, f"text string, a {SPANS}, b {SPANS}").withColumns(
        {"free": clear_of(F.col("a"), F.col("b")), "named": F.transform("a", lambda s: F.struct(F.lit("kind").alias("kind"), s["start"].alias("start"), s["end"].alias("end")))}
    )
    for row in found.withColumn("clean", redact(F.col("text"), F.col("named"))).collect():
        assert row["free"] == [x for x in row["a"] if not any(x["start"] < y["end"] and y["start"] < x["end"] for y in row["b"])]
        at, clean = 0, ""
        for start, end in sorted(row["a"], key=lambda s: (s[0], -s[1])):
            clean += row["text"][at:start] + "<kind>" if start >= at else ""
            at = max(at, end)
        assert row["clean"] == clean + row["text"][at:]


def test_a_text_of_100_000_numbers(spark):
    text = " ".join(f"10.0.0.{i % 300} {i}" for i in range(50_000))
    rows = spark.createDataFrame([(1, text)], "doc_id int, text string")
    none = ((lambda features: F.lit(0.0)), 2.0)
    row = find_personal_data(rows, none).withColumn("clean", redact(F.col("text"), F.col("spans"))).first()
    expected = [m.span() for m in re.finditer(r"10\.0\.0\.(\d+)", text) if int(m[1]) < 256]
    assert [(s["start"], s["end"]) for s in row["spans"] if s["kind"] == KINDS[1]] == expected
    assert row["clean"].count("<ip>") == len(expected)
