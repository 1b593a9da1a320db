"""What models are fitted on: bounded samples, all languages, whole words, reviewed findings."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from mentorlake.llm.common import bounded_sample
from mentorlake.llm.language_id import fit_language_model, identify_languages
from mentorlake.llm.queries import _labelled
from mentorlake.llm.secrets import dictionary, find_secrets


def test_samples_are_bounded_at_any_size(spark):
    rows = spark.range(20_000_000)
    assert bounded_sample(rows, 20_000, total=50_000_000_000).count() < 40  # 8 expected
    assert 300 < bounded_sample(rows, 400, total=20_000_000).count() < 500
    hot = spark.range(60_000).select(F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("id"))
    assert bounded_sample(hot, 600).count() < 700
    assert bounded_sample(hot, 60_000).count() == 60_000


def test_labels_meet_only_the_texts_of_the_sample(spark, capsys):
    documents = spark.range(50_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = spark.range(50_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the labels were many
    try:
        rows = _labelled(documents, labels, "toxic", 1000)
        rows.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert 800 < rows.count() < 1200
        assert _labelled(documents, labels, "toxic", 50_000).count() == _labelled(documents, labels, "toxic").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_text_without_spaces_is_judged_whole(spark):
    # invented words of two made-up languages
    rng = random.Random(4)
    words = {lang: ["".join(rng.choice(letters) for _ in range(5)) for _ in range(60)] for lang, letters in {"aa": "bdaeo", "zz": "ktiuy"}.items()}
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(40)), lang) for i, lang in enumerate(["aa", "zz"] * 30)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    joined = "".join(words["zz"][:10] + [rng.choice(words["aa"]) for _ in range(200)])
    texts = spark.createDataFrame([(1, joined, 0.0), (2, None, 0.0), (3, "", 0.0), (4, "12", 0.0)], "doc_id long, text string, score double")
    assert [r["lang_pred"] for r in identify_languages(texts, model).orderBy("doc_id").collect()] == ["aa", "und", "und", "und"]


def test_rare_languages_keep_their_words(spark):
    rows = [(i, " ".join(f"common{chr(97 + i % 26)}{chr(97 + k)}" for k in range(20)), "aa") for i in range(200)] + [(999, "seldom heard", "zz")]
    rows = [(i, text.replace("0", ""), lang) for i, text, lang in rows]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), words=30)
    assert {"seldom", "heard"} <= set(model.words) and len(model.words) == 32


def test_secrets_among_harmless_strings(spark):
    # made-up keys and lines; none is a real credential
    rng = random.Random(6)
    key = lambda size: "".join(rng.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(size))
    secret = lambda: rng.choice([f"use password={key(18)} now", f'the token = "{key(40)}" here'])
    harmless = lambda: rng.choice([f"see /srv/river/forest/page{rng.randrange(999)}.html now", f"commit {rng.randbytes(20).hex()} here"])
    findings = spark.createDataFrame([(i, secret() if i % 2 else harmless(), i % 2 == 1) for i in range(600)], "finding_id long, text string, is_secret boolean")
    texts = [secret() if i % 2 else harmless() for i in range(100)] + [None, "", "river forest " * 40_000 + secret()]
    documents = spark.createDataFrame([(i, text, 0.5) for i, text in enumerate(texts)], "doc_id long, text string, score double")
    assert dictionary(documents, 2) == ["forest", "river"]
    found = find_secrets(documents, findings).collect()
    assert {r["doc_id"] for r in found} == {*range(1, 100, 2), 102}
    assert all(len(texts[r["doc_id"]][r["start"] : r["end"]]) >= 18 for r in found)
    assert find_secrets(documents.limit(0), findings).count() == 0
