"""Text quality by positive-unlabelled learning.

Good texts are known from trusted labels; of web text at large nobody knows which is good. The
classifier minimises the non-negative unbiased risk: the loss on unlabelled texts taken as bad,
less what the good ones among them contribute by the estimated class prior, never below zero.

A text is described by measures of its form. Each measure is cut at quantiles of the unlabelled
texts, and the model is a sum of one weight per interval, so both ends of a scale can be bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorlake.llm.common import bounded_sample, text_slices
from mentorlake.llm.shingles import PUNCTUATION, word_hashes

MEASURES = ["letters", "capitals", "figures", "symbols", "stops", "lines", "repeated", "distinct", "word_length"]

#: Documents to fit on at most, for either side; intervals of a measure; steps of the descent.
SAMPLE, INTERVALS, STEPS = 15_000, 16, 400

_BYTES = np.arange(256)
_CLASSES = {
    "letters": (_BYTES >= 0x80) | np.array([b < 0x80 and chr(b).isalpha() for b in _BYTES]),
    "capitals": (_BYTES >= ord("A")) & (_BYTES <= ord("Z")),
    "figures": (_BYTES >= ord("0")) & (_BYTES <= ord("9")),
    "symbols": np.isin(_BYTES, list(b"!#$%&*+/<=>@[\\]^_`{|}~")),
    "stops": np.isin(_BYTES, list(b".,;:?")),
    "lines": _BYTES == ord("\n"),
}


def measures(texts: list[str]) -> np.ndarray:
    """One row per text in the order of `MEASURES`: shares of its bytes by class, shares of its
    words that repeat the word before or are distinct, and bytes per word. An empty text has 0s."""
    raw = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    data, cuts = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
    size = np.maximum(np.diff(cuts), 1)
    columns = []
    for chosen in _CLASSES.values():
        total = np.concatenate([[0], np.cumsum(chosen[data])])
        columns.append((total[cuts[1:]] - total[cuts[:-1]]) / size)
    words, at = word_hashes(texts, PUNCTUATION)
    count = np.diff(at)
    owner = np.repeat(np.arange(len(texts)), count)
    again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    columns.append(np.bincount(owner[1:][again], minlength=len(texts)) / np.maximum(count, 1))
    # long texts repeat more words of necessity, so that distinct words are set against a root
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(at[:-1], at[1:])])
    columns.append(distinct / np.maximum(count, 1) ** 0.8)
    columns.append(np.diff(cuts) / np.maximum(count, 1))
    return np.column_stack(columns)


@dataclass(frozen=True)
class QualityModel:
    cuts: np.ndarray  # inner bounds of the intervals, one row per measure
    weights: np.ndarray  # one row per measure
    bias: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        margin = np.full(len(rows), self.bias)
        for k, cuts in enumerate(self.cuts):
            margin += self.weights[k][np.searchsorted(cuts, rows[:, k], side="right")]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def minimise_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Gradient descent (Adam) on the non-negative risk with the logistic loss."""
    cuts = np.quantile(unlabelled, np.linspace(0, 1, INTERVALS + 1)[1:-1], axis=0).T
    width = INTERVALS * len(cuts)

    def encoded(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), width + 1), np.float32)
        out[:, width] = 1
        for k, c in enumerate(cuts):
            out[np.arange(len(rows)), k * INTERVALS + np.searchsorted(c, rows[:, k], side="right")] = 1
        return out

    p, u = encoded(positive), encoded(unlabelled)
    w, first, second = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    share = lambda margin: 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
    for step in range(1, STEPS + 1):
        sp, su = share(p @ w), share(u @ w)
        as_good = p.T @ (sp - 1) / len(p)  # gradient of the loss of positives taken as good
        as_bad = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        negative_risk = np.mean(-np.log1p(-su + 1e-12)) - prior * np.mean(-np.log1p(-sp + 1e-12))
        gradient = prior * as_good + as_bad if negative_risk >= 0 else -as_bad
        gradient = gradient + 1e-4 * w
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(cuts, w[:-1].reshape(len(cuts), INTERVALS), float(w[-1]))


def _measured(documents: DataFrame) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for piece in text_slices(frame, "text"):
                yield pd.DataFrame(measures(piece["text"].tolist()), columns=MEASURES)

    return documents.select("text").mapInPandas(run, ", ".join(f"{name} double" for name in MEASURES))


def fit_quality(documents: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learns from the texts labelled 1 in `labelled` (doc_id, text, label) against `documents`.

    Only the share of 1s among the labelled rows is read from the others: it estimates the class
    prior. Either side is a sample of about `sample` texts. Without a trusted text, or without
    documents, every score is the prior (0.5 without labels).
    """
    prior = labelled.agg(F.avg("label")).first()[0]
    prior = 0.5 if prior is None else min(max(float(prior), 0.01), 0.99)
    good = bounded_sample(labelled.where("label = 1 AND text IS NOT NULL"), sample)
    web = bounded_sample(documents.where("text IS NOT NULL"), sample)
    positive, unlabelled = (_measured(rows).toPandas().to_numpy() for rows in (good, web))
    if not len(positive) or not len(unlabelled):
        empty = np.zeros((len(MEASURES), INTERVALS))
        return QualityModel(empty[:, 1:], empty, float(np.log(prior / (1 - prior))))
    return minimise_risk(positive, unlabelled, prior)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """`documents` with a column score (0 to 1, higher for good), read from the text alone.

    A null text counts as empty. A column named score is replaced.
    """

    def predict(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in frames:
            parts = [model.scores(measures(piece["text"].tolist())) for piece in text_slices(texts.to_frame("text"), "text")]
            yield pd.Series(np.concatenate([np.zeros(0), *parts]))

    return documents.withColumn("score", F.pandas_udf(predict, "double")("text"))
