"""The three raw inputs as Parquet tables in one folder.

`booking_events` is the client event log, `user_export` the users export of the product
database and `mentor_tiers` the tier sheet kept by Operations.  Columns are selected by
name, so the Parquet scan reads only what a job uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

EVENT_LOG_COLUMNS = [
    "event_id",
    "user_id",
    "mentor_id",
    "timestamp",
    "event_type",
    "platform",
    "properties",
    "ingested_at",
]
USER_EXPORT_COLUMNS = ["user_id", "company_id", "signup_date", "status"]
MENTOR_SHEET_COLUMNS = [
    "mentor_id",
    "tier",
    "hourly_rate",
    "expertise",
    "display_name",
    "active_since",
    "notes",
]


@dataclass(frozen=True)
class InputTables:
    """Lazy readers over a folder holding `<name>.parquet` for each raw input."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def booking_events(self) -> DataFrame:
        return self.table("booking_events").select(*EVENT_LOG_COLUMNS)

    def user_export(self) -> DataFrame:
        return self.table("user_export").select(*USER_EXPORT_COLUMNS)

    def mentor_tiers(self) -> DataFrame:
        return self.table("mentor_tiers").select(*MENTOR_SHEET_COLUMNS)
