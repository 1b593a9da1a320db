"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

Spark cuts each text into pieces at the tokenizer's split pattern. A task then encodes each
distinct piece once: a recursive query starts from the piece's bytes, joins neighbouring
tokens with the merge table, contracts the leftmost pair of least rank and repeats until
nothing merges. An ordered aggregation over token positions decodes.

Only whole pieces reach a task's query, a bounded number at a time, so memory does not grow
with the corpus. Nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorlake.llm.common import release_memory

#: The split pattern of the rank files, with white space spelled out for Java.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)

#: Pieces per query, distinct pieces remembered per task, and the length in bytes above
#: which a piece is merged by a heap: the query would need one step per merged byte.
QUERY_PIECES, REMEMBERED, LONG_PIECE = 8_000, 100_000, 200

ENCODE_SQL = """
WITH RECURSIVE state AS (
    SELECT piece, any_value(tokens) AS tokens, min(merged * 4294967296 + position) AS best
    FROM (SELECT piece, tokens, unnest(range(1, len(tokens))) AS position FROM pieces)
    LEFT JOIN merges ON pair = tokens[position]::BIGINT * 4294967296 + tokens[position + 1]
    GROUP BY piece
    UNION ALL
    SELECT piece, any_value(tokens), min(merged * 4294967296 + position)
    FROM (
        SELECT piece, tokens, unnest(range(1, greatest(len(tokens), 2))) AS position
        FROM (
            SELECT piece,
                tokens[:(best & 4294967295) - 1] || [(best >> 32)::INTEGER]
                    || tokens[(best & 4294967295) + 2:] AS tokens
            FROM state WHERE best IS NOT NULL
        )
    )
    LEFT JOIN merges ON pair = tokens[position]::BIGINT * 4294967296 + tokens[position + 1]
    GROUP BY piece
)
SELECT tokens FROM state WHERE best IS NULL ORDER BY piece
"""

DECODE_SQL = """
SELECT list(bytes ORDER BY position) AS bytes
FROM (SELECT piece, unnest(tokens) AS token, unnest(range(len(tokens))) AS position FROM encoded)
JOIN vocabulary USING (token)
GROUP BY piece ORDER BY piece
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids, from a `.tiktoken` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PieceCodec:
    """Encodes and decodes pieces by one vocabulary; remembers pieces it has encoded."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.seen: dict[str, bytes] = {}
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        halves = (
            (ranks[token[:cut]] * 4294967296 + ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        )
        pairs = np.fromiter(halves, [("pair", np.int64), ("merged", np.int64)])
        merges = pa.table({"pair": pairs["pair"].copy(), "merged": pairs["merged"].copy()})
        vocabulary = pa.table({"token": pa.array(ranks.values(), pa.int32()), "bytes": pa.array(ranks.keys(), pa.binary())})
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "150MB"})
        self.db.execute("CREATE TABLE merges AS SELECT * FROM merges")
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM vocabulary")

    def close(self) -> None:
        """Gives its memory back."""
        self.db.close()
        self.seen.clear()
        release_memory()

    def _contract_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece: a heap yields the leftmost pair of least rank."""
        end = len(piece)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and (middle := after[left]) < end:
                rank = self.ranks.get(piece[left : after[middle]])
                if rank is not None:
                    heapq.heappush(heap, (rank, left, after[middle]))

        for left in range(end):
            offer(left)
        while heap:
            _, left, stop = heapq.heappop(heap)
            middle = after[left]
            if middle < 0 or middle >= end or after[middle] != stop:
                continue
            after[left], after[middle] = stop, -1
            if stop < end:
                before[stop] = left
            offer(before[left])
            offer(left)
        tokens, left = [], 0
        while left < end:
            tokens.append(self.ranks[piece[left : after[left]]])
            left = after[left]
        return tokens

    def _contract(self, pieces: list[bytes]) -> list[bytes]:
        found = []
        for start in range(0, len(pieces), QUERY_PIECES):
            part = pieces[start : start + QUERY_PIECES]
            flat = np.array(self.byte_ids, np.int32)[np.frombuffer(b"".join(part), np.uint8)]
            ends = np.cumsum([0, *map(len, part)]).astype(np.int32)
            table = pa.table({"piece": np.arange(len(part)), "tokens": pa.ListArray.from_arrays(ends, flat)})
            self.db.register("pieces", table)
            lists = self.db.sql(ENCODE_SQL).to_arrow_table()["tokens"].combine_chunks()
            ids, cuts = lists.flatten().to_numpy().astype("<u4").tobytes(), lists.offsets.to_numpy() * 4
            cuts = cuts - cuts[0]
            found += [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            self.db.unregister("pieces")
        return found

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        found, rest = dict.fromkeys(pieces), []
        for piece in found:
            if (ids := self.seen.get(piece)) is None:
                raw = piece.encode()
                if (whole := self.ranks.get(raw)) is not None:
                    ids = whole.to_bytes(4, "little")
                elif len(raw) > LONG_PIECE:
                    ids = np.array(self._contract_long(raw), "<u4").tobytes()
                else:
                    rest.append(piece)
                    continue
            found[piece] = ids
        for piece, ids in zip(rest, self._contract([piece.encode() for piece in rest])):
            found[piece] = self.seen[piece] = ids
        return [found[piece] for piece in pieces]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each list of ids stands for; every list holds an id at least."""
        decoded: list[bytes] = []
        for start in range(0, len(encoded), QUERY_PIECES):
            part = encoded[start : start + QUERY_PIECES]
            flat = np.frombuffer(b"".join(part), "<u4").astype(np.int32)
            ends = np.cumsum([0, *(len(ids) // 4 for ids in part)]).astype(np.int32)
            self.db.register("encoded", pa.table({"piece": np.arange(len(part)), "tokens": pa.ListArray.from_arrays(ends, flat)}))
            lists = self.db.sql(DECODE_SQL).to_arrow_table()["bytes"].combine_chunks()
            joined = pa.compute.binary_join(lists, b"")
            decoded += joined.to_pylist()
            self.db.unregister("encoded")
        return decoded


def encode_and_decode(documents: DataFrame, rank_file: str) -> DataFrame:
    """Per row of `documents`: doc_id, n_tokens, ids and decoded.

    `ids` holds the token ids as little-endian unsigned 32-bit integers, `decoded` the bytes
    that decoding these ids gives, which are the text's UTF-8 bytes. A null text counts as
    empty: no ids and no bytes. Repeated rows are encoded each; other columns are ignored.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_file))  # one vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(ranks.value)
        try:
            yield from encoded_batches(codec, batches)
        finally:  # the worker process serves later tasks of any kind
            codec.close()

    def encoded_batches(codec: PieceCodec, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                lists = batch.column("pieces")
                pieces = lists.flatten().dictionary_encode()
                encoded = codec.encode(pieces.dictionary.to_pylist())
                decoded = codec.decode(encoded)
                order = pieces.indices.to_pylist()
                cuts = (lists.offsets.to_numpy() - lists.offsets[0].as_py()).tolist()
                spans = list(zip(cuts[:-1], cuts[1:]))
                ids = [b"".join([encoded[i] for i in order[a:b]]) for a, b in spans]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([b"".join([decoded[i] for i in order[a:b]]) for a, b in spans], pa.binary()),
                    ],
                    names=["doc_id", "n_tokens", "ids", "decoded"],
                )

    text = F.coalesce(F.col("text"), F.lit(""))
    pieces = documents.select(F.col("doc_id").cast("long"), F.regexp_extract_all(text, F.lit(SPLIT), F.lit(0)).alias("pieces"))
    return pieces.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")
