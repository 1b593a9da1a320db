"""The event log as a stream: Parquet files landing in a folder, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

EVENT_LOG_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("user_id", StringType()),
        StructField("mentor_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("event_type", StringType()),
        StructField("platform", StringType()),
        StructField("properties", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)


def event_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the landing folder with the fixed event-log schema."""
    reader = spark.readStream.schema(EVENT_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)
