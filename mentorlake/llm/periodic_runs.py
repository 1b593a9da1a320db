"""Periodic stretches of words ("to be or to be or to be or ..."), and texts without the repeats.

A run is a stretch that repeats its first `period` words four times or more. Runs are found
through string synchronising sets. At each dyadic scale a hash selects a sparse set of word
positions by what stands around them, so equal passages have equal selected positions. Inside a
run each selected position therefore returns one period later with the same context, and two such
neighbours propose that period. Short periods are found apart, by comparing the text with itself a
few words on. The regions that they fill are left out of the larger scales, where every position
would look alike.

The work on a text of n words is about n log n, whatever its repetitions look like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentorlake.llm.common import text_slices
from mentorlake.llm.shingles import CHAIN, mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: A run has this many periods and this many words at least; periods below SHORT are compared directly.
REPEATS, LEAST_WORDS, SHORT = 4, 6, 8

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _short_runs(words: np.ndarray) -> Iterator[np.ndarray]:
    for period in range(1, SHORT):
        same = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same, prepend=False, append=False))
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= max(LEAST_WORDS, REPEATS * period)
        yield np.column_stack([start[long], end[long], np.full(long.sum(), period)])


def _selected(hashes: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set: positions i where the least hash of the windows i to i + scale is
    that of the first or the last. `hashes` are those of windows of `scale` words. Windows inside
    a known run of a period of at most a quarter of the scale do not count."""
    inside = runs[(runs[:, 2] <= scale // REPEATS) & (runs[:, 1] - runs[:, 0] >= scale)]
    depth = np.zeros(len(hashes) + 1, np.int32)
    np.add.at(depth, inside[:, 0], 1)
    np.add.at(depth, inside[:, 1] - scale + 1, -1)
    none = np.uint64(2**64 - 1)
    order = np.where(np.cumsum(depth[:-1]) > 0, none, hashes)
    least, width = order, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], order[scale:])
    return np.flatnonzero(((least == order[: len(least)]) | (least == order[scale:])) & (least != none))


def _proposed(contexts: np.ndarray, chosen: np.ndarray, scale: int) -> np.ndarray:
    """Stretches (start, end, period) where the text equals itself `period` words on, as the next
    selected position of equal context tells; overlapping ones of a period are joined."""
    keys = contexts[chosen]
    order = np.argsort(keys, kind="stable")
    at, keys = chosen[order], keys[order]
    period = np.diff(at)
    near = (keys[1:] == keys[:-1]) & (period >= scale) & (period < 2 * scale)
    at, period = at[:-1][near], period[near]
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    first = np.ones(len(at), bool)
    first[1:] = (np.diff(period) != 0) | (np.diff(at) > 2 * scale)
    last = np.append(first[1:], True)[: len(at)]
    return np.column_stack([at[first], at[last] + 2 * scale, period[first]])


def _extended(words: np.ndarray, stretches: np.ndarray, scale: int) -> np.ndarray:
    """Runs that the stretches belong to. Selected positions lie at most `scale` words apart, so a
    run ends less than that beyond its stretch."""
    start, end, period = stretches[(stretches[:, 1] - stretches[:, 0]) + 2 * scale >= (REPEATS - 1) * stretches[:, 2]].T
    steps = np.arange(scale)

    def reach(positions: np.ndarray) -> np.ndarray:
        other = positions + period[:, None]
        valid = (positions >= 0) & (other < len(words))
        same = valid & (words[np.where(valid, positions, 0)] == words[np.where(valid, other, 0)])
        return np.where(same.all(axis=1), scale, same.argmin(axis=1))

    start, end = start - reach(start[:, None] - 1 - steps), end + reach(end[:, None] + steps) + period
    return np.column_stack([start, end, period])[end - start >= REPEATS * period]


def word_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of an array of word numbers, as rows (start, end, least period), sorted.

    `longest` bounds the length of a run where it is known, as in several texts set end to end.
    Words are compared by number, longer contexts by a 64-bit hash.
    """
    longest = len(words) if longest is None else longest
    runs = np.concatenate([np.empty((0, 3), np.int64), *_short_runs(words)])
    hashes, width, scale = mix(words.astype(np.uint64) + np.uint64(1)), 1, SHORT
    while REPEATS * scale <= longest:
        while width < 2 * scale:
            narrow, hashes = hashes, mix(hashes[:-width] * CHAIN + hashes[width:])
            width *= 2
        stretches = _proposed(hashes, _selected(narrow, scale, runs), scale)
        runs = np.concatenate([runs, _extended(words, stretches, scale)])
        scale *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # a run of period p also repeats every 2p words
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        # texts of like length share their scales
        for piece in text_slices(frame.iloc[np.argsort(frame["text"].str.len().fillna(0))], "text"):
            texts = [WORD.findall(text or "") for text in piece["text"]]
            sizes = np.array([len(words) for words in texts])
            numbers = np.arange(-1, -1 - len(texts) - sizes.sum(), -1)  # what stays below zero parts two texts
            begins = np.cumsum(sizes + 1) - sizes - 1
            flat = np.array([word for words in texts for word in words], object)
            isword = np.ones(len(numbers), bool)
            isword[begins + sizes] = False
            numbers[isword] = pd.factorize(flat)[0]
            runs = word_runs(numbers, int(sizes.max()))
            drop = np.zeros(len(numbers) + 1, np.int32)
            np.add.at(drop, runs[:, 0] + runs[:, 2], 1)
            np.add.at(drop, runs[:, 1], -1)
            kept = np.cumsum(drop) == 0
            owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
            cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
            found, collapsed = [], []
            for i, (words, begin) in enumerate(zip(texts, begins)):
                own = runs[cuts[i] : cuts[i + 1]]
                found.append([{"start": s - begin, "length": e - s, "period": p} for s, e, p in own.tolist()])
                collapsed.append(" ".join([w for w, k in zip(words, kept[begin:]) if k] if len(own) else words))
            yield pd.DataFrame({"doc_id": piece["doc_id"], "n_words": sizes, "runs": found, "collapsed": collapsed})


def find_runs(documents: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_words, runs and collapsed.

    Words are parted by ASCII white space. `runs` holds every stretch (start, length, period;
    words count from 0) of at least four periods and six words that neither neighbour extends,
    by start, then period; period is the least one. `collapsed` is the text with the first period of
    each run only, its words parted by one space. A null or empty text has no words, no runs and an empty
    `collapsed`. Repeated rows each give their own. Other columns are left out.
    """
    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInPandas(_described, f"doc_id {kind}, n_words bigint, runs {RUNS}, collapsed string")


def most_repeated(runs: Column) -> Column:
    """The run with the most periods, fractions included; null where there is none. The first one
    wins a tie."""
    more = lambda run, best: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    return F.aggregate(runs, none, lambda best, run: F.when(more(run, best), run).otherwise(best))
