"""Nearest neighbours by several shifted Hilbert orderings.

Each ordering projects the vectors onto a few random directions, shifts them and sorts them
along a Hilbert curve. Spark cuts the curve into ranges, and a query is compared with the rows
of its own range and of both neighbours. The merged result of all orderings is already good
where vectors form clusters.

In high dimensions without clusters no curve keeps neighbours together. So each query's window
then widens along the first curve: to every range whose centre and radius do not rule out a
nearer vector than the twenty found. Ranges that are ruled out cost one comparison. The result is
exact; on vectors without structure most ranges are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentorlake.llm.common import stored

#: Orderings, projected dimensions and bits of each; rows of a range; queries compared at a time.
ORDERINGS, DIMENSIONS, BITS, RANGE_ROWS, QUERY_ROWS = 3, 6, 10, 8192, 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer points, one row each, of `bits` bits a column."""
    x = cells.astype(np.int64).T.copy()
    side = 1 << (bits - 1)
    step = side
    while step > 1:  # undo the rotations, from the largest cube to the smallest
        low = step - 1
        for row in x:
            flip = (row & step) != 0
            swap = np.where(flip, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(flip, low, swap)
            row ^= swap
        step >>= 1
    for a, b in zip(x[:-1], x[1:]):
        b ^= a
    parity, step = np.zeros_like(x[0]), side
    while step > 1:
        parity ^= np.where(x[-1] & step, step - 1, 0)
        step >>= 1
    x ^= parity
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def _keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every valid vector once per ordering, with its place on that ordering's curve."""
    for frame in frames:
        for length, group in frame.groupby(frame["vector"].str.len()):
            vectors = np.stack(group["vector"].to_numpy()).astype(float)
            scaled = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * np.sqrt(length)
            for ordering in range(ORDERINGS):
                random = np.random.default_rng([ordering, int(length)])
                directions = np.linalg.qr(random.normal(size=(length, min(length, DIMENSIONS))))[0]
                shifted = scaled @ directions + random.uniform(-1, 1, directions.shape[1])
                cells = np.clip((shifted + 5) / 10 * (1 << BITS), 0, (1 << BITS) - 1)
                yield group.assign(ordering=ordering, length=length, key=hilbert_keys(cells, BITS))


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, count: int, prune: bool) -> pd.DataFrame:
    """The `count` best rows of `rows` for each query, by inner product, then smaller vec_id. With
    `prune`, only those that come before the query's last neighbour so far (`least`, `last`)."""
    found = []
    if len(queries) and len(rows):
        vectors, ids = np.stack(rows["vector"].to_numpy()).astype(float), rows["vec_id"].to_numpy()
        asked, names = np.stack(queries["vector"].to_numpy()).astype(float), queries["vec_id"].to_numpy()
        least = queries["least"].to_numpy() if prune else np.full(len(asked), -np.inf)
        last = queries["last"].to_numpy() if prune else np.full(len(asked), np.iinfo(np.int64).max)
        if prune:
            centre = vectors.mean(axis=0)
            radius = np.linalg.norm(vectors - centre, axis=1).max()
            most = asked @ centre + np.linalg.norm(asked, axis=1) * radius
            open_ = most * (1 + 1e-9) + 1e-9 >= least
            asked, names, least, last = asked[open_], names[open_], least[open_], last[open_]
        for start in range(0, len(asked), 256):
            rough = asked[start : start + 256] @ vectors.T
            for at, (scores, vector, name) in enumerate(zip(rough, asked[start : start + 256], names[start : start + 256]), start):
                scores[ids == name] = -np.inf
                near = np.arange(len(ids))
                if len(ids) > count:
                    # the product's rounding depends on a row's place: keep near ties, then score alike
                    bound = np.partition(scores, -count)[-count]
                    near = np.flatnonzero(scores >= bound - 1e-9 * (1 + abs(bound)))
                near = near[ids[near] != name]
                exact = (vectors[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:count]
                best = best[(exact[best] > least[at]) | ((exact[best] == least[at]) & (ids[near][best] < last[at]))]
                found.append(pd.DataFrame({"query_id": name, "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _compare(queries: DataFrame, rows: DataFrame, keys: list[str], count: int, prune: bool) -> DataFrame:
    """Best rows per query for queries and rows that meet in `keys`."""
    meet = lambda q, r: _nearest(q, r, count, prune)
    rows = rows.select(*(F.col(name).alias(name) for name in rows.columns))  # both come from one table
    pairs = queries.groupBy(*keys).cogroup(rows.groupBy(*keys))
    return _best(pairs.applyInPandas(meet, "query_id long, vec_id long, score double").distinct(), count)


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def nearest_neighbours(embeddings: DataFrame, every: int = 20, count: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the `count` rows of largest inner product for
    every row of `embeddings` (vec_id, embedding) whose vec_id is divisible by `every`.

    Ties go to the smaller vec_id. Fewer rows come back where there are fewer candidates. Vectors
    that are null, zero, or hold null or non-finite components take no part, nor do rows without
    a vec_id. Vectors are compared with those of their own length. Of rows that repeat a vec_id,
    each is a candidate of the others' queries, and equal ones count once.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    valid = (
        embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))
        .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0))
        .where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    )
    # before any range picks its best rows, or repeats would take the places of further neighbours
    valid = stored(valid.distinct(), "vectors")
    keyed = valid.mapInPandas(_keys, "vec_id long, vector array<double>, ordering int, length int, key long")
    ranges = max(ORDERINGS, -(-valid.count() * ORDERINGS // RANGE_ROWS))
    # vec_id splits a vector that many rows repeat over several ranges
    curve = stored(
        keyed.repartitionByRange(ranges, "ordering", "length", "key", "vec_id").withColumn("range", F.spark_partition_id()),
        "hilbert_ranges",
    )
    asked = curve.where(F.col("vec_id") % every == 0)
    around = curve.withColumn("range", F.explode(F.array(F.col("range") - 1, F.col("range"), F.col("range") + 1)))
    window = _compare(asked, around, ["ordering", "length", "range"], count, prune=False)
    least = window.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"), F.col("vec_id").alias("last"))
    first = curve.where("ordering = 0")
    groups = max(1, -(-first.where(F.col("vec_id") % every == 0).count() // QUERY_ROWS))
    deal = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    places = first.select("length", "range").distinct()
    questions = first.where(F.col("vec_id") % every == 0).join(least, "vec_id", "left").fillna({"least": float("-inf"), "last": 2**63 - 1}).drop("range").withColumn("deal", deal).join(places, "length")
    answers = first.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    wider = _compare(questions.withColumn("deal", F.col("deal").cast("int")), answers, ["deal", "length", "range"], count, prune=True)
    merged = _best(window.drop("rank").union(wider.drop("rank")).distinct(), count)
    return merged.select("query_id", "rank", "vec_id", "score")
