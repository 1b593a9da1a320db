"""Near-duplicate documents: an exact Jaccard join over word shingles.

The join works down from all documents to the few that can have a partner:

1. Filter. Two linked documents share most of their shingles, so they also share many
   combinations of two shingles that are neighbours in the order of hashes. A document whose
   smallest combinations are (almost) all its own has no partner. Documents with equal sets go
   on as one.
2. Prefixes. Among the rest, a document with too many shingles of its own has no partner either.
   The others are indexed by combinations of neighbours among the shingles that they share. Single
   shingles would not do: in a large corpus every text shares some with unrelated ones, and such
   chance meetings would connect most documents into one family.
3. Verification. Documents connected through shared index entries form families. Within a
   family every pair is compared exactly, in blocks of bounded size; only links leave a task.
4. Components of the links name each group after its smallest document.

No step emits the pairs of a group, and no link is lost: the tests
compare the result with all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentorlake.llm.common import broadcast_if_small, release_memory, stored, text_slices
from mentorlake.llm.components import connected_components
from mentorlake.llm.shingles import CHAIN, mix, shingle_sets

#: Documents per block of a comparison.
BLOCK = 256
_MANY = np.uint32(0xFFFFFFFF)  # stands for "at least two documents" in place of one
_NO_DOCUMENT = np.int64(-(1 << 63))  # in place of null, which would turn ids into floats and round them


def _broken(n, percent: int):
    """The most combinations of a set of n that a partner can lack.

    A shingle that the partner lacks breaks two combinations, one that only the partner has breaks
    one, and the similarity allows most breaks where all are of the first kind.
    """
    return n * (200 - 2 * percent) // 100


def _shared_needed(n):
    """How many of its smallest combinations, beyond those it may miss, a set of n is filtered by."""
    return 1 + n // 8


def _sketch(size: int, percent: int, ranges: int):
    """Rows of two kinds: per document its set's size and fingerprint, and packed lists of
    (hash of a combination, document). Hashes that several documents of a piece share are settled at
    once and leave it as one entry, however many documents hold them. A document goes by its
    place `at` in its piece, and a hash by 32 bits within its range: hashes that then look
    alike only let a document pass the filter that has no partner."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for frame in frames:
            for piece in text_slices(frame, "text", 8_000_000):
                number += 1
                sets = [s for part in text_slices(piece, "text") for s in shingle_sets(part["text"].tolist(), size)]
                n = np.array([len(s) for s in sets], np.int64)
                ids = piece["doc_id"].to_numpy(np.int64)
                heads = np.clip(_broken(n, percent) + _shared_needed(n), 0, np.maximum(n - 1, 0))
                hashes = np.concatenate([np.sort(mix(s[:-1] * CHAIN + s[1:]))[:k] for s, k in zip(sets, heads)])
                owners = np.repeat(np.arange(len(ids)), heads)
                order = np.argsort(hashes, kind="stable")
                hashes, owners = hashes[order], owners[order]
                first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
                copies = np.diff(first, append=len(hashes))
                shared = np.repeat(copies > 1, copies)
                yield pd.DataFrame(
                    {
                        "doc_id": ids,
                        "n": n,
                        "fingerprint": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                        "seen": np.bincount(owners[shared], minlength=len(ids)),
                        "piece": number,
                        "at": np.arange(len(ids)),
                        "part": np.arange(len(ids)) % ranges,
                        "hashes": None,
                        "owners": None,
                    }
                )
                hashes, owners = hashes[first], np.where(copies > 1, _MANY, owners[first]).astype(np.uint32)
                part, hashes = (hashes % np.uint64(ranges)).astype(np.int64), (hashes // np.uint64(ranges)).astype(np.uint32)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(ranges + 1))
                rows = [(k, order[a:b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                yield pd.DataFrame(
                    {
                        "doc_id": _NO_DOCUMENT,
                        "n": None,
                        "fingerprint": None,
                        "seen": None,
                        "piece": number,
                        "at": None,
                        "part": [k for k, _ in rows],
                        "hashes": [hashes[at].tobytes() for _, at in rows],
                        "owners": [owners[at].tobytes() for _, at in rows],
                    }
                )

    return run


def _count_shared(rows: pd.DataFrame) -> pd.DataFrame:
    """The documents' own rows as they are, and for each document with hashes in this range how
    many of them another document holds too."""
    own = rows["hashes"].isna()
    lists = rows[~own]
    hashes = np.frombuffer(b"".join(lists["hashes"]), np.uint32)
    owners = np.frombuffer(b"".join(lists["owners"]), np.uint32)
    pieces = np.repeat(lists["piece"].to_numpy(), lists["hashes"].str.len().to_numpy(int) // 4)
    order = np.argsort(hashes, kind="stable")
    hashes, owners, pieces = hashes[order], owners[order], pieces[order]
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    copies = np.diff(first, append=len(hashes))
    shared = np.repeat(np.logical_or.reduceat(owners == _MANY, first) | (copies > 1), copies) if len(first) else first > 0
    shared = shared & (owners != _MANY)
    found = pd.DataFrame({"piece": pieces[shared], "at": owners[shared].astype(np.int64)})
    counted = found.groupby(["piece", "at"]).size().rename("seen").reset_index().assign(doc_id=_NO_DOCUMENT)
    return pd.concat([rows.loc[own, ["piece", "at", "seen", "doc_id", "n", "fingerprint"]], counted])


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, entry): the index entries of every set, as the module's step 2 describes.

    `sets` has doc_id, version and shingles; versions tell the different sets of one document apart.

    A partner may lack some shingles of a set, and lacks those that no other set has. Each of these
    would break two combinations, but they are left out of the order, so a prefix longer than the
    remaining breaks meets a combination that the partner has too. Sets so small that every
    combination may break are indexed by their single shingles as well.
    """
    tokens = sets.select("doc_id", "version", F.explode("shingles").alias("shingle"))
    counts = tokens.groupBy("shingle").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    own, broken = F.col("n") - F.size("shared"), F.floor(F.col("n") * (200 - 2 * percent) / 100)
    per_set = (
        tokens.join(counts, "shingle")
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_list("shingle")).alias("shared"))
        .join(sets.select("doc_id", "version", F.size("shingles").alias("n")), ["doc_id", "version"])
        .where(own <= F.col("n") - F.ceil(F.col("n") * percent / 100))
    )
    pairs: Column = F.array_sort(
        F.zip_with(
            F.slice("shared", F.lit(1), F.size("shared") - 1),
            F.slice("shared", F.lit(2), F.size("shared") - 1),
            lambda a, b: F.xxhash64(a, b),
        )
    )
    longer = F.greatest(broken - 2 * own + 1, F.lit(1)).cast("int")
    single = F.when(F.col("n") - 1 - broken < 1, F.col("shared")).otherwise(F.array().cast("array<long>"))
    return per_set.select("doc_id", F.explode(F.concat(F.slice(pairs, F.lit(1), longer), single)).alias("entry"))


def _comparisons(families: DataFrame, percent: int) -> DataFrame:
    """(doc_id, version, component, low, high, side): which blocks each set is compared in.

    Partners' sizes differ by a factor of 100 / percent at most. So a family that does not fit a
    block is cut into bands of that width, and only blocks of equal or neighbouring bands meet.
    """
    counted = families.join(families.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component")
    band = F.floor(F.log("n") / F.log(F.lit(100 / min(percent, 99))) + 1e-9)
    members = counted.withColumn("band", F.when(F.col("size") > BLOCK, band).otherwise(0))
    cells = members.groupBy("component", "band").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    block = lambda band, number: F.col(band) * F.lit(1 << 32) + number
    mine = members.join(cells, ["component", "band"]).withColumn("side", block("band", F.pmod(F.xxhash64("node"), F.col("blocks"))))
    others = cells.select("component", F.col("band").alias("near"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("number"))
    met = mine.join(others, "component").where(F.abs(F.col("near") - F.col("band")) <= 1).withColumn("other", block("near", F.col("number")))
    return met.select(
        F.col("node").alias("doc_id"), "version", "component", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side"
    )


def _links(percent: int):
    """Compares the sets of two blocks, or of one block with itself, and returns each linked
    document with one partner per tree of links found in the task."""

    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        frame = frame.sort_values(["side", "doc_id"])
        sets = frame["shingles"].tolist()
        sizes, ids, side = np.array([len(s) for s in sets]), frame["doc_id"].to_numpy(), frame["side"].to_numpy()
        shingles, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        common = np.bincount(column)[column] > 1
        renumber = np.cumsum(np.bincount(column, minlength=len(shingles)) > 1) - 1
        column, row = renumber[column[common]], row[common]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        overlap = np.zeros((len(sets), len(sets)), np.float32)
        width = min(1024, int(column[-1]) + 1) if len(column) else 1
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [start, start + width])
            holds = np.zeros((len(sets), width), np.float32)
            holds[row[a:b], column[a:b] - start] = 1
            overlap += holds @ holds.T
        linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
        if low != high:
            linked &= side[:, None] != side[None, :]
        root = np.arange(len(sets), dtype=np.int32)
        while True:  # every document takes the least root among its partners and itself
            least = np.minimum(root, np.where(linked, root[None, :], np.int32(len(sets))).min(axis=1))
            least = np.minimum(least, least[least])
            if (least == root).all():
                break
            root = least
        moved = ids != ids[root]
        del overlap, linked
        release_memory()
        return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})

    return run


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Per row of `documents`: doc_id, n_shingles and component_id.

    Two documents link when their sets of `size`-word shingles have a Jaccard similarity of
    `percent` / 100 or more, which must be over 50. `component_id` is the smallest doc_id reachable through links. A
    null or empty text has no shingles and links with nothing. Rows that repeat a doc_id are one
    document of the graph. A row without a doc_id links with nothing and has no component.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    ranges = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "doc_id long, n long, fingerprint binary, seen long, piece long, at long, part long, hashes binary, owners binary"
    sketch = rows.where("doc_id IS NOT NULL").mapInPandas(_sketch(size, percent, ranges), schema)
    counted = "piece long, at long, seen long, doc_id long, n long, fingerprint binary"
    counts = stored(sketch.groupBy("part").applyInPandas(_count_shared, counted), "near_duplicates")
    sizes = counts.where("n IS NOT NULL").select("doc_id", "n", "fingerprint")
    enough = _shared_needed_column(F.col("n"), percent)
    different = F.col("n") * (100 - percent) >= percent  # smaller sets link with equal ones only
    groups = sizes.where("n > 0").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.max("n").alias("n"))
    seen = counts.groupBy("piece", "at").agg(F.sum("seen").alias("seen"), F.max("doc_id").alias("doc_id"))
    partnered = groups.join(seen, F.col("first_id") == F.col("doc_id")).where(different & (F.col("seen") >= enough)).select("doc_id").distinct()
    partnered = broadcast_if_small(stored(partnered, "near_duplicates"))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for piece in text_slices(frame, "text"):
                sets = [s.view(np.int64) for s in shingle_sets(piece["text"].tolist(), size)]
                yield pd.DataFrame({"doc_id": piece["doc_id"], "shingles": sets})

    # a set counts once per document: repeats would make its shingles frequent and fill its prefix
    repeated = sizes.join(partnered, "doc_id", "left_semi").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = broadcast_if_small(stored(repeated, "near_duplicates"))
    candidates = rows.join(partnered, "doc_id", "left_semi")
    packed = lambda some: some.mapInPandas(pack, "doc_id long, shingles array<long>").where("size(shingles) > 0")
    single = packed(candidates.join(repeated, "doc_id", "left_anti")).withColumn("version", F.lit(0).cast("long"))
    several = packed(candidates.join(repeated, "doc_id", "left_semi")).distinct().withColumn("version", F.xxhash64("shingles"))
    sets = stored(single.union(several), "near_duplicates")
    entries = stored(_prefixes(sets, percent), "near_duplicates")
    buckets = entries.groupBy("entry").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    families = connected_components(entries.join(buckets, "entry").select(F.col("doc_id").alias("a"), "b"))
    placed = _comparisons(families.join(sets.select(F.col("doc_id").alias("node"), "version", F.size("shingles").alias("n")), "node"), percent)
    links = (
        placed.join(sets, ["doc_id", "version"])
        .groupBy("component", "low", "high")
        .applyInPandas(_links(percent), "a long, b long")
    )
    components = connected_components(links)
    named = groups.join(components, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    known = sizes.join(named, "fingerprint", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
    unnamed = rows.where("doc_id IS NULL").mapInPandas(pack, "doc_id long, shingles array<long>")
    return known.union(unnamed.select("doc_id", F.size("shingles").cast("long"), F.lit(None).cast("long")))


def _shared_needed_column(n: Column, percent: int) -> Column:
    """How many combinations a set of n shares with any partner's smallest ones, at least: as many as
    the smallest partner it can have is filtered by, or has unbroken."""
    least = F.ceil(n * percent / 100)
    return F.greatest(F.lit(0), F.least(1 + F.floor(least / 8), F.ceil(least * (2 * percent - 100) / 100) - 1))
