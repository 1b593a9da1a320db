"""Benchmark passages in documents, found by an exact prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words. A document contains a window only
if it contains the window's rarest word at the right place, so that one word is the whole
prefix to join on. Rarity is counted over all documents. Where the word occurs, the document
must have room for the window around it, and the words there must equal the window's.

The documents' words are counted where they are read, and only these counts are shuffled. Only the benchmark side is
broadcast, in blocks of bounded size; a larger benchmark takes more passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentorlake.llm.common import ascii_lower, stored

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Windows broadcast at a time; with ten words each, some tens of MB.
BLOCK = 100_000


def words_of(text: Column) -> Column:
    """The words of a text: runs of digits, letters and non-ASCII characters, A-Z lowered."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    last = F.greatest(F.size("words") - size + 1, F.lit(1))
    start = items.withColumn("start", F.explode(F.sequence(F.lit(1), last)))
    return start.select("item_id", F.slice("words", F.col("start"), F.lit(size)).alias("window")).distinct()


def _anchored(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Windows with their rarest word and its place; those with a word that no document has go."""
    placed = windows.select("item_id", "window", F.posexplode("window").alias("place", "word"))
    vocabulary = placed.select("word").distinct()
    counts = documents.select(F.explode("words").alias("word")).groupBy("word").count().join(vocabulary, "word")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")).alias("anchor")
    return (
        placed.join(counts, "word", "left")
        .groupBy("item_id", "window")
        .agg(rarest)
        .where("anchor.count > 0")
        .select("item_id", "window", F.col("anchor.word").alias("word"), F.col("anchor.place").alias("place"))
    )


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per row of `documents`: doc_id, n_words, n_hit, item_ids and row_key.

    A word is hit if it lies inside an occurrence of `size` consecutive words of an item; an
    item of fewer words must occur whole. `item_ids` are the items with such occurrences, as
    sorted strings. A null or empty text, or an empty benchmark, has no hits. Items that repeat
    count by their id; items without words or without an id are never found. `row_key` tells
    apart documents that share an id, so that repeated rows each get their own full result.
    """
    key = F.xxhash64("doc_id", "text").alias("row_key")
    rows = documents.select("doc_id", key, words_of(F.col("text")).alias("words"))
    windows = _windows(benchmark.where("item_id IS NOT NULL"), size)
    anchors = stored(_anchored(windows, rows).withColumn("block", F.xxhash64("window")), "benchmark_windows")
    blocks = -(-anchors.count() // BLOCK) or 1
    placed = rows.select("row_key", "words", F.posexplode("words").alias("at", "word"))

    def occurrences(block: int) -> DataFrame:
        some = F.broadcast(anchors.where(F.pmod("block", F.lit(blocks)) == block).drop("block"))
        begin = F.col("at") - F.col("place")
        fits = (begin >= 0) & (begin + F.size("window") <= F.size("words"))
        same = F.slice("words", F.greatest(begin + 1, F.lit(1)), F.size("window")) == F.col("window")
        return placed.join(some, (placed["word"] == some["word"]) & fits & same).select(
            "row_key", F.struct(begin.alias("begin"), F.size("window").alias("length")).alias("span"), F.col("item_id").cast("string").alias("item_id")
        )

    found = reduce(DataFrame.union, map(occurrences, range(blocks)))
    hits = found.groupBy("row_key").agg(F.collect_set("span").alias("spans"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["begin"], s["begin"] + s["length"] - 1))))
    return (
        rows.select("doc_id", "row_key", F.size("words").cast("long").alias("n_words"))
        .join(hits.select("row_key", F.size(covered).cast("long").alias("n_hit"), "item_ids"), "row_key", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "row_key")
    )
