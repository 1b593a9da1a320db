"""Sessions kept current by the event stream and folded once a day.

Every batch stores a new version of the sessions of each (user, mentor) pair that it touches. Once an
arrival day is over, all versions are folded into one table that holds each pair's newest, so readers never
meet an outdated version. Versions and history change together with each batch's commit, a fold with
its own, and a batch that runs again after a stop finds itself committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentorlake.functions import floor_div
from mentorlake.operators.ingest import clean_events
from mentorlake.operators.sessions import build_sessions
from mentorlake.plans.incremental import PAIR, fold_versions, touched_events
from mentorlake.sources.commits import Commit, CommittedTables
from mentorlake.streaming.jobs import StreamPaths, batch_stream

MICROS_PER_DAY = 86_400_000_000


def _day(instant: F.Column) -> F.Column:
    """The UTC day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(instant), MICROS_PER_DAY).cast("int"))


def _dated_sessions(events: DataFrame) -> DataFrame:
    """The pairs' sessions with the day on which the latest of their events arrived."""
    sessions = build_sessions(events)
    days = events.groupBy(*(F.col(k).alias(f"_{k}") for k in PAIR)).agg(_day(F.max("ingested_at")).alias("version_day"))
    return sessions.join(days, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in PAIR]).select(*sessions.columns, "version_day")


def fold_day(tables: CommittedTables, state: Commit) -> dict[str, list[str]]:
    """The folders of a commit after folding; nothing is written if there is one version of each pair."""
    parts = {name: list(held) for name, held in state.tables.items()}
    fold_versions(tables, parts, "session_versions", state.number + 1)
    return parts | {"current_sessions": parts["session_versions"]}


def _commit_fold(tables: CommittedTables) -> Commit:
    """Folds and commits on its own: versions stored later need a higher run number than the folded ones."""
    state = tables.last()
    if (parts := fold_day(tables, state)) != state.tables:
        state = Commit(state.number + 1, parts, state.notes)
        tables.commit(state)
    return state


def current_sessions(tables: CommittedTables) -> DataFrame:
    """The table of the last fold: one version of each pair, with its `version_day`."""
    return tables.read("session_versions", tables.last().tables["current_sessions"]).drop("run")


def run_daily_sessions(spark: SparkSession, landing_dir: str, paths: StreamPaths, max_files: int | None = None) -> DataFrame:
    """Takes in everything that has landed, folding after each arrival day; returns the current table.

    Files must land in the order of arrival. A batch that spans several days is folded once, after its
    last day. A fold in the middle of a day, when the landed files end there, does no harm: the day's further
    events make new versions, folded later.
    """
    tables = CommittedTables(spark, paths.daily_sessions)

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = tables.last()
        if state.notes.get("batch", -1) >= batch_id:
            return
        first, last = (str(day) for day in batch.agg(_day(F.min("ingested_at")), _day(F.max("ingested_at"))).first())
        if state.number and first > state.notes["day"]:
            state = _commit_fold(tables)
        parts = {name: list(state.tables.get(name, [])) for name in ("session_events", "session_versions", "current_sessions")}
        arrived = clean_events(batch, keep=("ingested_at",))
        if (touched := touched_events(tables, parts, arrived, state.number + 1)) is not None:
            parts["session_versions"].append(tables.write("session_versions", _dated_sessions(touched), state.number + 1))
        tables.commit(Commit(state.number + 1, parts, {"batch": batch_id, "day": last}))

    batch_stream(spark, landing_dir, max_files, handle, paths.checkpoint_daily_sessions)
    _commit_fold(tables)
    return current_sessions(tables)
