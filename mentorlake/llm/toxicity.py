"""Toxicity scores by FTRL-proximal logistic regression on hashed word n-grams.

A text's features are the distinct words, word pairs and pairs around one skipped word that it
contains, hashed into a fixed number of slots. FTRL-proximal keeps a learning rate for each
slot and its L1 term leaves most weights at exactly zero, so the weights of the other slots are
small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorlake.llm.common import bounded_sample, text_slices
from mentorlake.llm.shingles import CHAIN, PUNCTUATION, mix, word_hashes

#: Slots of the hashed features, labelled documents to fit on at most, and passes over them.
SLOTS, SAMPLE, PASSES = 1 << 20, 12_000, 3
#: FTRL-proximal's learning rate, its smoothing, and the L1 and L2 terms.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 3.0, 0.1


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all texts' features, with repeats, and the text that each belongs to."""
    words, cuts = word_hashes(texts, PUNCTUATION)
    owner = np.repeat(np.arange(len(texts)), np.diff(cuts))
    slots, owners = [mix(words)], [owner]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        slots.append(mix(words[:-gap] * CHAIN + words[gap:] + np.uint64(gap))[same])
        owners.append(owner[gap:][same])
    return (np.concatenate(slots) % np.uint64(SLOTS)).astype(np.int64), np.concatenate(owners)


def _train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One learner over the bounded sample; returns the weights that are not zero."""
    examples: list[tuple[np.ndarray, int]] = []
    for frame in frames:
        for piece in text_slices(frame, "text"):
            slots, owner = features(piece["text"].tolist())
            pairs = np.unique(owner * SLOTS + slots)
            cuts = np.searchsorted(pairs, np.arange(len(piece) + 1) * SLOTS)
            for k, label in enumerate(piece["label"]):
                # slot SLOTS is the constant feature
                examples.append((np.append(pairs[cuts[k] : cuts[k + 1]] % SLOTS, SLOTS).astype(np.int32), label))
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(PASSES):
        for at, label in examples:
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    final = weights(slice(None))
    kept = np.flatnonzero(final)
    yield pd.DataFrame({"slot": kept, "weight": final[kept]})


def fit_toxicity(labelled: DataFrame, sample: int = SAMPLE) -> pd.DataFrame:
    """The non-zero weights (slot, weight) learnt from `labelled` (doc_id, text, label 0 or 1).

    Fits on about `sample` rows, in an order that depends on their ids alone. Rows without text
    or label are left out; without any rows there are no weights and every score is 0.5.
    """
    rows = bounded_sample(labelled.where("text IS NOT NULL AND label IS NOT NULL").select("doc_id", "text", "label"), sample)
    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    return ordered.mapInPandas(_train, "slot long, weight double").toPandas()


def score_toxicity(documents: DataFrame, weights: pd.DataFrame) -> DataFrame:
    """`documents` with a column score (0 to 1, higher for toxic), read from the text alone.

    Every word of a text counts, each feature once. A null or empty text gets the score of a
    text without known features. A column named score is replaced.
    """
    table = np.zeros(SLOTS + 1)
    table[weights["slot"].to_numpy(np.int64)] = weights["weight"]
    shared = documents.sparkSession.sparkContext.broadcast(table)  # 8 MB, whatever the corpus

    def predict(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = shared.value
        for texts in frames:
            margins = [np.zeros(0)]
            for piece in text_slices(texts.to_frame("text"), "text"):
                slots, owner = features(piece["text"].tolist())
                known = table[slots] != 0
                pairs = np.unique(owner[known] * SLOTS + slots[known])
                margins.append(np.bincount(pairs // SLOTS, table[pairs % SLOTS], len(piece)) + table[SLOTS])
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(margins), -30, 30))))

    return documents.withColumn("score", F.pandas_udf(predict, "double")("text"))
