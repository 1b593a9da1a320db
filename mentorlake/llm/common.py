"""Helpers that several corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentorlake.session import new_run_dir, shuffles_removed

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def use_small_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Hand texts to Python `rows` at a time; the usual 10,000 whole documents and what is made of
    them take hundreds of MB in every worker, which the next stage's workers still hold."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet in the cluster's shared folder and read back.

    Cuts the lineage: a lost executor costs a task of the reader, not the work before it. The write's
    shuffle files go with its end; Spark would keep them until the driver happens to collect garbage.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and nothing else."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def fold_of(doc_id: Column, folds: int) -> Column:
    """The hold-out fold of a document: CRC-32 of its id written as text, modulo `folds`."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def bounded_sample(rows: DataFrame, limit: int, total: int | None = None) -> DataFrame:
    """About `limit` distinct rows at most, chosen by a hash of all columns; all rows if there are fewer.

    Only for fitting models. The choice does not depend on partitions or run. `total` is the number
    of rows, where it is known.
    """
    share = limit / max(rows.count() if total is None else total, 1)
    if share >= 1:
        return rows
    return rows.where(F.xxhash64(F.lit("sample"), *rows.columns) < int(share * 2**64) - 2**63).distinct()


def release_memory() -> None:
    """Gives freed memory back to the system. Python workers outlive their tasks, and what they keep is
    missing to the executor, whichever stage comes next."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # not every C library has it
        trim(0)


def text_slices(frame: pd.DataFrame, column: str, chars: int = 500_000) -> Iterator[pd.DataFrame]:
    """Consecutive pieces of `frame` of about `chars` characters each, so that what a task
    derives from texts stays small; a longer text is a piece of its own."""
    sizes = frame[column].str.len().fillna(0).cumsum()
    for _, piece in frame.groupby((sizes // chars).to_numpy(), sort=True):
        yield piece
    release_memory()


def broadcast_if_small(rows: DataFrame, limit: int = 2_000_000) -> DataFrame:
    """`rows` (a few short columns), marked for broadcast only if there are at most `limit`.

    Saves shuffling whole texts to meet a short list; a longer list is joined by shuffling.
    """
    return F.broadcast(rows) if rows.count() <= limit else rows
