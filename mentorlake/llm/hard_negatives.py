"""Hard negatives for contrastive training: rows of another label almost as near as a positive.

Nearness is the exact inner product of vectors rounded to integers. Several candidates share one
multiplication (Kronecker packing): their components are shifted to be non-negative and laid side
by side in separate bit fields of one wide integer. Multiplying that by an anchor's component
multiplies every field, and as no sum outgrows its field, all exact scores can be read off at
the end. A double holds integers of 53 bits exactly, so fast matrix products do the work; vectors
of unusually large components are packed into Python's unbounded integers instead.

Anchors are compared with all rows, in blocks of bounded size. Every task keeps only the best few
rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentorlake.llm.common import stored

#: Anchor components sent to the executors at a time, and scores that a task holds at a time.
ANCHOR_VALUES, SCORES = 4_000_000, 2_000_000

#: Rows for each task: small tables are not cut finer than the first figure, large ones into
#: tasks of the second, as every task returns a short list for each anchor.
FEW_ROWS, MANY_ROWS = 1 << 14, 1 << 20

#: Bits that a double holds exactly, and the fields packed into one of Python's own integers.
EXACT_BITS, WIDE_FIELDS = 53, 8

#: Rounded vectors must be shorter than this, so that a hundredfold score fits 64 bits.
LONGEST = 2.0**28

UNBOUNDED = np.iinfo(np.int64)


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two integer matrices, several rows to a multiplication."""
    size, low_a, low_r = anchors.shape[1], int(anchors.min()), int(rows.min())
    bits = max(1, ((int(anchors.max()) - low_a) * (int(rows.max()) - low_r) * size).bit_length())
    fits = bits <= EXACT_BITS
    fields, exact, packable = (EXACT_BITS // bits, np.int64, np.float64) if fits else (WIDE_FIELDS, object, object)
    a, r = anchors.astype(exact) - low_a, rows.astype(exact) - low_r
    r = np.concatenate([r, np.zeros((-len(r) % fields, size), exact)])
    packed = sum(r[k::fields] * (1 << bits * k) for k in range(fields))
    product = (a.astype(packable) @ packed.T.astype(packable)).astype(exact)
    scores = np.empty((len(a), len(r)), exact)
    for k in range(fields):
        scores[:, k::fields] = (product >> bits * k) & ((1 << bits) - 1)
    # undo the shifts: (a + low_a)(r + low_r) = ar + low_r a + low_a (r + low_r)
    scores = scores[:, : len(rows)] + low_r * a.sum(axis=1)[:, None] + low_a * rows.astype(exact).sum(axis=1)[None, :]
    return scores.astype(np.int64)


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """As `packed_products`; a few vectors of large components do not slow down all others."""
    limit = np.sqrt(2.0**EXACT_BITS / anchors.shape[1]) / 2 - 1
    parts = lambda matrix: [p for w in (False, True) if len(p := np.flatnonzero((np.abs(matrix).max(axis=1) > limit) == w))]
    scores = np.empty((len(anchors), len(rows)), np.int64)
    for some in parts(anchors):
        for others in parts(rows):
            scores[np.ix_(some, others)] = packed_products(anchors[some], rows[others])
    return scores


def _first(found: pd.DataFrame, count: int) -> pd.DataFrame:
    """The `count` best rows for each anchor and slot: higher scores first, then smaller ids."""
    found = found.sort_values(["anchor", "slot", "score", "vec_id"], ascending=[True, True, False, True])
    return found[found.groupby(["anchor", "slot"]).cumcount() < count]


class _Search:
    """Finds the best rows for each anchor in one task's share of the table.

    `anchors` has vec_id, label and vector. Each anchor has one or more slots, that is, pairs of a
    least and a greatest score allowed; every slot gets its own `count` rows. Rows have the anchor's label
    if `same_label` is set, and another one if not.
    """

    def __init__(self, anchors: pd.DataFrame, least: np.ndarray, most: np.ndarray, same_label: bool, count: int):
        self.keys = ["size", "label"] if same_label else ["size"]
        self.asked = {key: (at, np.stack(anchors["vector"].to_numpy()[at])) for key, at in self._groups(anchors)}
        self.ids, self.labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        self.least, self.most, self.same_label, self.count = least, most, same_label, count

    def _groups(self, rows: pd.DataFrame):
        return rows.assign(size=rows["vector"].str.len()).groupby(self.keys).indices.items()

    def run(self, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for frame in frames:
            frame = frame.sort_values("vec_id")
            for key, at in self._groups(frame):
                if key in self.asked:
                    rows = frame.iloc[at]
                    best = _first(pd.concat([best, *self._scored(*self.asked[key], rows)]), self.count)
        if best is not None:
            yield best

    def _scored(self, places: np.ndarray, anchors: np.ndarray, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        vectors, ids, labels = np.stack(rows["vector"].to_numpy()), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        step = max(1, SCORES // len(rows))
        for start in range(0, len(places), step):
            some = places[start : start + step]
            scores = inner_products(anchors[start : start + step], vectors)
            other = self.ids[some][:, None] != ids
            other &= (self.labels[some][:, None] == labels) == self.same_label
            for slot in range(self.most.shape[1]):
                open_ = other & (scores <= self.most[some, slot][:, None]) & (scores >= self.least[some, slot][:, None])
                if len(rows) > self.count:
                    masked = np.where(open_, scores, UNBOUNDED.min)
                    last = np.partition(masked, -self.count, axis=1)[:, -self.count, None]
                    ties = open_ & (scores == last)  # in the order of their ids
                    open_ &= (scores > last) | (ties & (np.cumsum(ties, axis=1) <= self.count))
                anchor, row = np.nonzero(open_)
                yield pd.DataFrame({"anchor": some[anchor], "slot": slot, "vec_id": ids[row], "score": scores[anchor, row]})


def _best(points: DataFrame, search: _Search) -> DataFrame:
    found = points.mapInPandas(search.run, "anchor int, slot int, vec_id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.count)


def _rounded(embeddings: DataFrame, scale: int) -> DataFrame:
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    floors = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    return (
        embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull())
        .where((F.size("embedding") > 0) & F.forall("embedding", lambda x: number(x.cast("double"))))
        .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), floors.alias("vector"))
        .where(length < LONGEST)
        .distinct()
    )


def mine_hard_negatives(embeddings: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, share: int = 80, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    `embeddings` has vec_id, embedding and label. Components are multiplied by `scale` and rounded
    down; a score is the inner product of the results. Anchors are the rows whose vec_id is
    divisible by `every`, their positives the `positives` best other rows of the same label. For each
    positive come the `negatives` best rows of another label that score at least `share` percent of the
    positive and no more than it. Higher scores come first, then smaller ids; rank counts from 1.

    Where fewer rows qualify, fewer come back. Rows without an id, a label or a vector take no part,
    nor do vectors that are empty, hold a null or non-finite component, or are longer than 2**28 when
    scaled. Vectors meet only those of their own size. Equal rows count once, and a row that shares
    the anchor's id is neither its positive nor its negative.
    """
    spark = embeddings.sparkSession
    points = stored(_rounded(embeddings, scale), "rounded_vectors")
    anchors = points.where(F.col("vec_id") % every == 0)
    total, values = points.count(), anchors.agg(F.sum(F.size("vector"))).first()[0] or 0
    tasks = max(-(-total // MANY_ROWS), min(spark.sparkContext.defaultParallelism, -(-total // FEW_ROWS)), 1)
    parts = max(1, -(-values // ANCHOR_VALUES))
    part = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts))
    found = []
    for i in range(parts):
        some = _negatives(points.coalesce(tasks), anchors.where(part == i).toPandas(), positives, negatives, share)
        found.append(some if parts == 1 else stored(some, "hard_negatives"))
    return reduce(DataFrame.union, found)


def _negatives(points: DataFrame, anchors: pd.DataFrame, positives: int, negatives: int, share: int) -> DataFrame:
    """The result for one part of the anchors, of bounded size."""
    free = np.full((len(anchors), 1), UNBOUNDED.max)
    near = _best(points, _Search(anchors, -free, free, True, positives)).toPandas().astype(np.int64)
    near["slot"] = near["rank"] - 1
    most = np.full((len(anchors), positives), UNBOUNDED.min)
    least = np.full_like(most, UNBOUNDED.max)
    most[near["anchor"], near["slot"]] = near["score"]
    least[near["anchor"], near["slot"]] = -(-share * near["score"] // 100)
    near["anchor_id"] = anchors["vec_id"].to_numpy(np.int64)[near["anchor"]]
    names = near[["anchor", "slot", "anchor_id", "vec_id", "score"]]
    kind = "anchor int, slot int, anchor_id long, positive_id long, positive_score long"
    pairs = F.broadcast(points.sparkSession.createDataFrame(names, kind))
    found = _best(points, _Search(anchors, least, most, False, negatives)).join(pairs, ["anchor", "slot"])
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
