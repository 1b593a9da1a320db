"""The raw event log archived as a folder partitioned by UTC event day.

Rows without an event time go to the partition with a null day.  Rewrites replace the
partitions they touch whole (dynamic partition overwrite), so a rerun never doubles rows
and leaves untouched days alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentorlake.plans.model import Model
from mentorlake.session import new_run_dir


def write_archive(raw_events: DataFrame, path: str) -> None:
    """Write `raw_events` under `path/day=<yyyy-MM-dd>/`, replacing those days whole.

    Rows are clustered by day before the write so each task writes few day folders; large days
    are split over several tasks.
    """
    by_day = raw_events.withColumn("day", F.to_date("event_timestamp"))
    (
        by_day.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def partition_sizes(spark: SparkSession, path: str) -> DataFrame:
    """(day, rows) per stored partition, read back from the archive."""
    return (
        read_archive(spark, path)
        .groupBy("day")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.col("day").cast("date").alias("day"), "rows")
    )


def archive_events_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Archive the raw event log by day."""
    path = f"{new_run_dir(spark, 'archive_events_by_day')}/raw_booking_events"
    raw = Model(spark, input_dir).raw_events
    write_archive(raw, path)
    return partition_sizes(spark, path)
