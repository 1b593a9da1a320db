"""Jobs over a folder of corpus tables; each takes (spark, folder) and returns a DataFrame.

They apply the operators of this package to whole tables with production settings and put the
results into compact columns: digests of token ids and spans rather than the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentorlake.llm import bpe, decontamination, jaccard_join, language_id, license_scan, nearest, periodic_runs, personal_data, quality, toxicity, url_filter
from mentorlake.llm.common import bounded_sample, broadcast_if_small, fold_of, read_table

#: Host, path and verdict of the URL rules in force.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def tokenized_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes.

    `tokenizers` is the folder of vocabulary files, by default what TOKENIZER_DIR names.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokens = bpe.encode_and_decode(read_table(spark, folder, "documents"), ranks)
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and the group of near duplicates it belongs to."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts by kind, a digest of the rules' spans, all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    rules = F.filter("spans", lambda s: s["kind"].isin(*personal_data.KINDS))
    return found.select(
        "doc_id", *map(of, personal_data.KINDS), F.sha2(_listed(rules).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    found = decontamination.find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(read_table(spark, folder, "pages"), rules)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by a model that never saw the held-out quarter's labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = language_id.fit_language_model(documents.where(~held_out))
    return language_id.identify_languages(documents.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _labelled(documents: DataFrame, labels: DataFrame, label: str, sample: int | None = None) -> DataFrame:
    """Texts with their labels, those of the held-out fold left out.

    With `sample`, about so many at most. They are chosen by their labels' rows, so that no other
    text is moved to meet its label.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isNotNull() & (fold_of(F.col("doc_id"), 5) != 0))
    if sample is not None:
        total = documents.where("text IS NOT NULL").select("doc_id").join(known, "doc_id").count()
        known = broadcast_if_small(bounded_sample(known, sample, total))
    return documents.select("doc_id", "text").join(known, "doc_id")


def _decided(scored: DataFrame, threshold: float) -> DataFrame:
    held_out = (fold_of(F.col("doc_id"), 5) == 0).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labels of four folds in five."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    weights = toxicity.fit_toxicity(_labelled(documents, read_table(spark, folder, "labels"), "toxic", toxicity.SAMPLE))
    return _decided(toxicity.score_toxicity(documents, weights), 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from trusted texts of four folds in five."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(documents, _labelled(documents, read_table(spark, folder, "labels"), "quality"))
    return _decided(quality.score_quality(documents, model), 0.3)


def run_digests(documents: DataFrame) -> DataFrame:
    """Every document's periodic runs: their number, the most repeated one, and digests of all runs
    and of the text without repeats."""
    found = periodic_runs.find_runs(documents)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[k].cast("string") for k in ("start", "length", "period"))), F.lit("\n")))
    most = found.withColumn("most", periodic_runs.most_repeated(F.col("runs")))
    return most.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license labels: where license phrases stand, and what notices add."""
    found = license_scan.scan_licenses(read_table(spark, folder, "documents"))
    phrases = F.filter("spans", lambda s: s["literal"])
    labels = lambda spans: F.array_join(F.sort_array(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    start = lambda s: s["start"].cast("long")
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, start)).alias("first_word"),
        F.array_max(F.transform(phrases, start)).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
