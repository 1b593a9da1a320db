"""License notices in texts, by diagonal voting.

Every three words in a row of a text are hashed and joined to the places where a known notice
has them. Each match votes for a diagonal: the text's position less the notice's. A notice that
stands in the text unchanged puts all its votes on one diagonal. One with a word added or left
out spreads them over neighbouring diagonals, which are merged. A span counts if enough of the
notice's places are found in it.

Notices are few and bounded in size, so only they are sent around; of the texts, only matches
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentorlake.llm.common import broadcast_if_small
from mentorlake.llm.decontamination import words_of

#: Words hashed together, diagonals merged to either side, and the share of a notice to be found.
GRAM, SHIFT, SHARE = 3, 3, 0.7

#: Phrases that name a license where they stand word for word.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Opening sentences of common license notices, which texts quote with small changes.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "this work is licensed under the gnu general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
]


def notice_table(spark: SparkSession, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """(label, notice, literal) of all phrases and notices; literal ones must stand word for word."""
    rows = [(label, text, literal) for texts, literal in ((phrases, True), (notices, False)) for label, text in texts]
    return spark.createDataFrame(rows, "label string, notice string, literal boolean")


def _grams(rows: DataFrame, words: Column) -> DataFrame:
    """`rows` once for each place where GRAM words stand in a row: place, words and their hash."""
    listed = rows.withColumn("words", words)
    following = F.arrays_zip(*(F.slice("words", k + 1, F.greatest(F.size("words") - GRAM + 1, F.lit(0))).alias(f"w{k}") for k in range(GRAM)))
    placed = listed.select(*rows.columns, F.posexplode(following).alias("place", "gram"))
    return placed.withColumn("hash", F.xxhash64(*(F.col(f"gram.w{k}") for k in range(GRAM))))


def find_notices(documents: DataFrame, notices: DataFrame, share: float = SHARE) -> DataFrame:
    """One row for each notice found: row_key, label, literal, start, length and share.

    `documents` has row_key and text, `notices` is as from `notice_table`; a notice needs three words
    to be found. `start` counts words from 0, where the notice begins or would begin; `length` is the
    notice's own. `share` is the part of its three-word places that are there, 1 for literal ones. A
    repeated notice of one label, or repeated rows of one key, change nothing.
    """
    known = _grams(notices.distinct().where(F.col("notice").isNotNull()), words_of(F.col("notice")))
    spaced = lambda words: F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    known = known.withColumn("spoken", spaced(words_of(F.col("notice"))))
    known = broadcast_if_small(known.select("label", "notice", "literal", "spoken", F.col("place").alias("at"), "hash"))
    sizes = F.size(words_of(F.col("notice")))
    read = _grams(documents.select("row_key", "text"), words_of(F.col("text"))).drop("text")
    # equal hashes are checked against the notice's own words
    votes = read.join(known, "hash").where(F.contains("spoken", spaced(F.array(*(f"gram.w{k}" for k in range(GRAM))))))
    diagonals = votes.groupBy("row_key", "label", "notice", "literal", (F.col("place") - F.col("at")).alias("start")).agg(F.collect_set("at").alias("found"))
    near = Window.partitionBy("row_key", "label", "notice", "literal").orderBy("start").rangeBetween(-SHIFT, SHIFT)
    strength = F.struct(F.size("found"), -F.col("start"))
    merged = F.array_distinct(F.flatten(F.collect_list("found").over(near)))
    spans = diagonals.select(
        "*", sizes.alias("length"), (F.max(strength).over(near) == strength).alias("strongest"), F.when(F.col("literal"), F.col("found")).otherwise(merged).alias("places")
    ).withColumn("share", F.size("places") / (F.col("length") - GRAM + 1))
    kept = F.when(F.col("literal"), F.col("share") == 1).otherwise(F.col("strongest") & (F.col("share") >= share))
    return spans.where(kept).select("row_key", "label", "literal", "start", "length", "share")


def scan_licenses(documents: DataFrame, notices: DataFrame | None = None, share: float = SHARE) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_words, spans and row_key.

    `spans` holds every notice found as (start, label, literal, length, share), sorted. A null or
    empty text has no words and no spans. Documents that share an id keep their own
    results, told apart by `row_key`; repeated rows each give the same full result.
    """
    key = F.xxhash64("doc_id", "text").alias("row_key")
    notices = notice_table(documents.sparkSession) if notices is None else notices
    found = find_notices(documents.select(key, "text"), notices, share)
    spans = found.groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("start", "label", "literal", "length", "share"))).alias("spans"))
    count = F.size(words_of(F.col("text"))).cast("long")
    rows = documents.select("doc_id", key, count.alias("n_words")).join(spans, "row_key", "left")
    empty = F.array().cast(spans.schema["spans"].dataType)
    return rows.select("doc_id", "n_words", F.coalesce("spans", empty).alias("spans"), "row_key")
