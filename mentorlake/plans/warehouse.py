"""The warehouse refresh: ingest, model, validate and analyse, with stored tables.

Stages mirror how the warehouse is operated: `ingest` types the three inputs into raw
tables and checks mentor ids, `transform` builds the star schema from the stored raw
tables (dimensions before facts), `validate` runs the quality gate and `analyze` answers
whether top-tier mentors retain users better.  Every stored table is replaced whole.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentorlake.operators.ingest import clean_events, clean_users, load_mentors
from mentorlake.operators.models import booking_facts, dim_mentors, dim_users
from mentorlake.operators.quality import FAIL, WARNING, quality_report, unknown_event_mentor_count
from mentorlake.operators.rebooking import rebooking_by_variant
from mentorlake.operators.sessions import build_sessions
from mentorlake.session import new_run_dir
from mentorlake.sources.files import InputFiles
from mentorlake.sources.store import TableStore
from mentorlake.sources.tables import InputTables

log = logging.getLogger(__name__)

RAW_TABLES = ["raw_users", "raw_booking_events", "raw_mentors"]
MODEL_TABLES = ["dim_users", "dim_mentors", "fct_sessions", "fct_booking_events"]
ALL_TABLES = RAW_TABLES + MODEL_TABLES


def row_counts(store: TableStore, names: list[str]) -> DataFrame:
    """(table_name, row_count) of stored tables, counted from storage."""
    parts = [
        store.read(n).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def users_input_count(inputs: InputTables) -> DataFrame:
    return inputs.user_export().agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit("users_input").alias("table_name"), "row_count"
    )


def ingest(spark: SparkSession, source: str | InputFiles, store: TableStore, tables: list[str] | None = None) -> DataFrame:
    """Store the raw tables and run the mentor-id check; returns the check's one-row summary.

    `source` is a folder of Parquet tables or names the three input files.

    A bad date or timestamp fails the write (strict typing), stopping the stage.
    """
    inputs = InputTables(spark, source) if isinstance(source, str) else source
    wanted = tables or RAW_TABLES
    if "raw_users" in wanted:
        store.write("raw_users", clean_users(inputs.user_export()))
    if "raw_booking_events" in wanted:
        store.write("raw_booking_events", clean_events(inputs.booking_events()))
    if "raw_mentors" in wanted:
        store.write("raw_mentors", load_mentors(inputs.mentor_tiers()))
    check = None
    if {"raw_booking_events", "raw_mentors"} <= set(wanted):
        check = unknown_event_mentor_count(store.read("raw_booking_events"), store.read("raw_mentors"))
        row = check.first()
        if row["status"] == WARNING:
            log.warning("%d events name a mentor that the tier sheet lacks", row["unknown_mentor_events"])
        else:
            log.info("the tier sheet lists every mentor named in the events")
    for name in wanted:
        log.info("%s: %d rows", name, store.read(name).count())
    return check


def transform(store: TableStore) -> None:
    """Build the star schema from the stored raw tables, dimensions before facts."""
    store.write("dim_users", dim_users(store.read("raw_users")))
    store.write("dim_mentors", dim_mentors(store.read("raw_mentors")))
    raw_events = store.read("raw_booking_events")
    store.write("fct_sessions", build_sessions(raw_events))
    store.write("fct_booking_events", booking_facts(raw_events))
    for name in MODEL_TABLES:
        log.info("%s: %d rows", name, store.read(name).count())


def validate(store: TableStore) -> list:
    """Run all three checks, log each status and return the report rows."""
    report = quality_report(
        store.read("fct_sessions"),
        store.read("fct_booking_events"),
        store.read("dim_users"),
        store.read("dim_mentors"),
    ).collect()
    for r in report:
        level = logging.ERROR if r["status"] == FAIL else logging.WARNING if r["status"] == WARNING else logging.INFO
        log.log(level, "%s: %s (%d)", r["check_name"], r["status"], r["violations"])
    return report


def analyze(store: TableStore) -> DataFrame:
    """Both rebooking analyses from the stored sessions and mentor dimension."""
    return rebooking_by_variant(store.read("fct_sessions"), store.read("dim_mentors"))


def refresh(spark: SparkSession, source: str | InputFiles, out_dir: str) -> TableStore:
    """Full refresh of all seven tables into `out_dir`, replacing partial leftovers.

    Tables left without a commit marker by a stopped run are reported and rewritten like
    every other table, so the result equals a clean run.
    """
    store = TableStore(spark, out_dir)
    for name in ALL_TABLES:
        state = store.state(name)
        if state == "partial":
            log.warning("replacing partial table %s left by a stopped run", name)
    ingest(spark, source, store)
    transform(store)
    return store


def run(spark: SparkSession, source: str | InputFiles, out_dir: str) -> tuple[list, DataFrame]:
    """End-to-end: refresh, validate, analyse.  Returns (check rows, rebooking table)."""
    store = refresh(spark, source, out_dir)
    report = validate(store)
    return report, analyze(store)


# Query functions: (spark, input folder) -> DataFrame.  Stored tables go to a fresh folder
# under the cluster's shared checkpoint folder.


def ingest_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw users table: typed export lines with exact repeats removed, stored and read back."""
    store = TableStore(spark, new_run_dir(spark, "ingest_users"))
    ingest(spark, input_dir, store, ["raw_users"])
    log.info("users: %d lines before removing repeats", InputTables(spark, input_dir).user_export().count())
    return store.read("raw_users")


def ingest_booking_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw booking events table: plain-text user ids and parsed UTC event times."""
    store = TableStore(spark, new_run_dir(spark, "ingest_booking_events"))
    ingest(spark, input_dir, store, ["raw_booking_events"])
    return store.read("raw_booking_events")


def ingest_mentors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw mentors table: every sheet column as given."""
    store = TableStore(spark, new_run_dir(spark, "ingest_mentors"))
    ingest(spark, input_dir, store, ["raw_mentors"])
    return store.read("raw_mentors")


def ingest_stage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the ingest stage into a fresh folder; (table_name, row_count) per raw table."""
    store = TableStore(spark, new_run_dir(spark, "ingest_stage"))
    ingest(spark, input_dir, store)
    return users_input_count(InputTables(spark, input_dir)).unionByName(row_counts(store, RAW_TABLES))


def build_warehouse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full refresh of the star schema; (table_name, row_count) of the four modelled tables."""
    store = refresh(spark, input_dir, new_run_dir(spark, "build_warehouse"))
    return row_counts(store, MODEL_TABLES)


def load_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Row counts of every raw and modelled table, and of the users export before dedup."""
    store = refresh(spark, input_dir, new_run_dir(spark, "load_audit"))
    return users_input_count(InputTables(spark, input_dir)).unionByName(row_counts(store, ALL_TABLES))


def retention_report_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """End-to-end run; the two rebooking analyses as (variant, tier, ...) rows.

    A failed orphan gate is reported but does not stop the analysis here; the command
    line entry point turns it into a failure exit status.
    """
    _, analysis = run(spark, input_dir, new_run_dir(spark, "retention_report_run"))
    return analysis
