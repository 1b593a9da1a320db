"""Turns raw documents into training tokens, stage by stage.

Every stage takes all documents that the one before kept and returns documents with the same
columns; the last returns token ids. `run` stores each stage's result, so that a lost executor
or a restart never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentorlake.llm import bpe, decontamination, jaccard_join, language_id, personal_data
from mentorlake.llm.common import broadcast_if_small, read_table, stored, use_small_batches
from mentorlake.llm.queries import VOCABULARY

#: A text whose best language gets less than this share of the evidence has no clear language.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and texts in no language that the labelled ones teach.

    Where no text has a label, every language stays.
    """
    use_small_batches(spark)
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs, model)
    clear = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(clear).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates, once.

    Different texts that share an id are documents of their own. Documents without an id are in no
    group and stay.
    """
    use_small_batches(spark)
    keyed = docs.withColumn("row_key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    found = jaccard_join.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    groups = stored(found, "near_duplicate_groups").where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("row_key"))
    groups = groups.agg(F.count(F.lit(1)).alias("copies"), F.min("component_id").alias("component_id"))
    ids = keyed.where("row_key IS NOT NULL").select("row_key", "doc_id").distinct()
    members = stored(groups.join(ids, "row_key"), "near_duplicate_members")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key", "copies")).alias("first")).select("first.*")
    repeated = broadcast_if_small(first.where("copies > 1").select("row_key"))
    # all but the first of each group, and the first itself where it comes several times
    others = broadcast_if_small(members.join(first.where("copies = 1").select("row_key"), "row_key", "left_anti").select("row_key"))
    single = keyed.join(others, "row_key", "left_anti").select(*docs.columns)
    return single.union(keyed.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    leaks = stored(found.where("n_hit > 0").select("row_key").distinct(), "benchmark_leaks")
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    return keyed.join(broadcast_if_small(leaks), "row_key", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind, as in `<email>`, and counts the characters anew."""
    found = personal_data.find_personal_data(docs).withColumn("text", personal_data.redact(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of the bytes that they decode to."""
    use_small_batches(spark, 500)
    tokens = bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return tokens.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the `documents` table of the folder `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
