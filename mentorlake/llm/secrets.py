"""Secrets in texts: strings that look like credentials, less those that a forest rejects.

A wide pattern proposes candidates: values assigned to names such as `password`, and long
strings that mix letters and digits. Most of the latter are harmless. A random forest trained on
labelled findings tells them apart by length, changes between kinds of characters, how much of
the string a dictionary covers, whether it is part of a path, and the words beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentorlake.llm.common import bounded_sample
from mentorlake.llm.spans import matches
from mentorlake.llm.trees import random_forest

#: A candidate never starts inside a string; that and the sign before a value are tested first,
#: as the look-behind for names is slow.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_.-])(?:"
    r"""(?<=[=:]\x20{0,2}["']?)(?<=(?i:password|passwd|secret|token|api_key|apikey)\x20{0,2}[=:]\x20{0,2}["']?)[^\s"'=:]{6,}+"""
    r"|(?=[A-Za-z+/_.-]*+[0-9])(?=[0-9+/_.-]*+[A-Za-z])[A-Za-z0-9+/_.-]{16,}+(?!@))"
)
FEATURES = ["length", "changes", "figures", "distinct", "covered", "path", "secret_word", "harmless_word", "assigned"]

#: Findings to fit on at most, dictionary words, and the share of trees' votes a secret needs.
SAMPLE, DICTIONARY, VOTES = 20_000, 300, 0.5


def dictionary(documents: DataFrame, words: int = DICTIONARY) -> list[str]:
    """The most frequent lower-case words of four letters or more in all documents."""
    tokens = documents.select(F.explode(F.split("text", "[^A-Za-z0-9_]+")).alias("word")).where(F.col("word").rlike("^[a-z]{4,}$"))
    return [row["word"] for row in tokens.groupBy("word").count().orderBy(F.desc("count"), "word").limit(words).collect()]


def _features(match: Column, words: list[str]) -> dict[str, Column]:
    value, before = match["value"], F.lower(match["before"])
    beside = F.lower(F.concat(match["before"], F.lit(" "), match["after"]))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[A-Z]+", "A"), "[a-z]+", "a"), "[0-9]+", "0")
    rest = F.regexp_replace(F.lower(value), "|".join(words) or "(?!)", "")
    number = lambda condition: condition.cast("double")
    return {
        "length": number(F.length(value)),
        "changes": F.length(kinds) / F.length(value),
        "figures": F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "covered": 1 - F.length(rest) / F.length(value),
        "path": number(F.contains(value, F.lit("/")) | before.rlike(r"[/\\]$|://\S*$")),
        "secret_word": number(beside.rlike("password|passwd|secret|token|key|credential|auth")),
        "harmless_word": number(beside.rlike("commit|sha|hash|uuid|digest|checksum|version|example|file|id ")),
        "assigned": number(before.rlike("""[=:] {0,2}["']?$""")),
    }


def _described(text: Column, words: list[str]) -> Column:
    return F.transform(
        matches(text, CANDIDATE),
        lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), *(c.alias(n) for n, c in _features(m, words).items())),
    )


def find_secrets(documents: DataFrame, findings: DataFrame, votes: float = VOTES) -> DataFrame:
    """One row per secret: doc_id, start, end (code points, end exclusive) and score.

    `findings` (finding_id, text, is_secret) are reviewed lines, each labelled for the candidates
    in it. Without findings of both labels every candidate is returned or none, by their share of
    secrets (all, if there are no findings). A null or empty text has no secrets; repeated rows
    each give their own.
    """
    words = dictionary(documents)
    reviewed = bounded_sample(findings.where("text IS NOT NULL AND is_secret IS NOT NULL"), SAMPLE)
    rows = reviewed.select(F.col("is_secret").cast("int").alias("label"), F.explode(_described(F.col("text"), words)).alias("m"))
    known = rows.select("label", *(F.col(f"m.{name}") for name in FEATURES)).persist()  # of bounded size, read several times
    forest = random_forest(known, FEATURES)
    known.unpersist()
    found = documents.select("doc_id", F.explode(_described(F.col("text"), words)).alias("m"))
    score = forest({name: F.col(f"m.{name}") for name in FEATURES})
    return found.select("doc_id", "m.start", "m.end", score.alias("score")).where(F.col("score") >= votes)
