"""Append-only tables whose rows are replaced per key, written once per micro-batch.

A micro-batch writes the complete current rows of every key it touched into partition
`batch_id=<n>`; the current table keeps, for each key, the rows of the latest batch that
wrote it.  Writing a batch again (after a restart) replaces its own partition, so
re-execution never duplicates rows, and keys a batch did not touch are never rewritten.
Keys compare null-safely, so rows with a null key part form their own key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Store one batch's rows under `batch_id`, replacing an earlier attempt of that batch.

    `partition_by` adds leading partition columns (such as a key bucket) for pruning. The
    columns are kept beside the table, so it can be read before any row has arrived.
    """
    rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if not table_exists(df.sparkSession, f"{path}_columns/_SUCCESS"):
        rows.where("false").write.mode("overwrite").parquet(f"{path}_columns")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def key_bucket(keys: Sequence[str], buckets: int) -> F.Column:
    """A stable bucket number of a key (null parts hash consistently)."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read(spark: SparkSession, path: str) -> DataFrame:
    """All stored versions; no rows if every batch so far was empty."""
    return spark.read.schema(spark.read.parquet(f"{path}_columns").schema).parquet(path)


def current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest version of every key's rows."""
    df = read(spark, path)
    latest = df.groupBy(*keys).agg(F.max("batch_id").alias("_latest"))
    cond = [df[k].eqNullSafe(latest[k]) for k in keys] + [df["batch_id"] == latest["_latest"]]
    return df.join(latest, cond, "left_semi").drop("batch_id")


def summed(spark: SparkSession, path: str, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Per key, the sum of every batch's deltas (for tables of additive counts)."""
    return read(spark, path).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
