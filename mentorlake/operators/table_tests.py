"""Declared tests of the modelled tables: missing, repeated, unexpected and dangling values.

Tests are data. All tests of a table are compiled into one pass over it: every row gives one entry for each
value that has to be looked up or compared with other rows, and one for all tests that the row decides alone.
Entries are counted per value before the shuffle, so a value on many rows costs one row from each task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentorlake.operators.quality import orphan_bookings, status_column


@dataclass(frozen=True)
class TableTest:
    """`kind` is not_null, unique, accepted_values, relationships or not_negative. `values` are those
    accepted; `parent` names the table whose column of the same name must hold the value."""

    table: str
    column: str
    kind: str
    values: tuple[str, ...] = ()
    parent: str = ""

    def fails(self) -> Column:
        """Whether a row fails a test that it decides alone."""
        value = F.col(self.column)
        return {"not_null": value.isNull(), "accepted_values": ~value.isin(*self.values), "not_negative": value < 0}[self.kind]

    @property
    def compares(self) -> bool:
        return self.kind in ("unique", "relationships")


COLUMNS = {
    "dim_users": ["user_id", "company_id", "signup_date", "status"],
    "dim_mentors": ["mentor_id", "tier", "hourly_rate"],
    "fct_sessions": ["session_id", "user_id", "mentor_id", "started_at", "duration_minutes"],  # an open session has no end
    "fct_booking_events": ["event_id", "user_id", "mentor_id", "event_timestamp", "event_type"],
}
TESTS = [
    *(TableTest(table, column, "not_null") for table, columns in COLUMNS.items() for column in columns),
    *(TableTest(table, columns[0], "unique") for table, columns in COLUMNS.items()),
    TableTest("dim_users", "status", "accepted_values", values=("active", "churned")),
    TableTest("dim_mentors", "tier", "accepted_values", values=("Gold", "Silver", "Bronze")),
    *(TableTest(t, c, "relationships", parent=p) for t in ("fct_sessions", "fct_booking_events") for c, p in (("user_id", "dim_users"), ("mentor_id", "dim_mentors"))),
    TableTest("fct_sessions", "duration_minutes", "not_negative"),
]


def _failures(table: DataFrame, tests: list[TableTest], parents: dict[str, DataFrame]) -> DataFrame:
    """(column_name, test, failures) of one table's tests, as far as it has rows."""
    alone, compared = [t for t in tests if not t.compares], [t for t in tests if t.compares]
    none = F.array(*(F.lit(0) for _ in alone))
    own = F.array(*(F.coalesce(t.fails(), F.lit(False)).cast("int") for t in alone))
    entry = lambda place, value, failed: F.struct(F.lit(place).alias("place"), value.cast("string").alias("value"), failed.alias("failed"))
    entries = [entry(-1, F.lit(None), own), *(entry(i, F.col(t.column), none) for i, t in enumerate(compared))]
    rows = table.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    counted = rows.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"), *(F.sum(F.col("failed")[i]).alias(f"f{i}") for i in range(len(alone))))
    keys = [parents[t.parent].select(F.lit(i).alias("place"), F.col(t.column).cast("string").alias("value")).distinct() for i, t in enumerate(compared) if t.parent]
    if keys:
        counted = counted.join(reduce(DataFrame.union, keys).withColumn("listed", F.lit(True)), ["place", "value"], "left")
    lacking = lambda t: F.col("listed").isNull() if t.parent else F.col("n") > 1
    failed = [(t, F.sum(F.when((F.col("place") == i) & F.col("value").isNotNull() & lacking(t), F.col("n")))) for i, t in enumerate(compared)]
    failed += [(t, F.sum(f"f{i}")) for i, t in enumerate(alone)]
    one = counted.agg(F.array(*(F.struct(F.lit(t.column).alias("column_name"), F.lit(t.kind).alias("test"), n.alias("failures")) for t, n in failed)).alias("r"))
    return one.select(F.explode("r").alias("r")).select("r.*")


def run_tests(tables: dict[str, DataFrame], tests: list[TableTest] = TESTS) -> DataFrame:
    """One row for each test: table_name, column_name, test, failures and status.

    A test with failing rows is a WARNING. Only bookings of unknown users can FAIL the suite, by the same
    limit as the orphan check. An empty table passes.
    """
    names = dict.fromkeys(t.table for t in tests)
    parts = [_failures(tables[name], [t for t in tests if t.table == name], tables).withColumn("table_name", F.lit(name)) for name in names]
    rows = reduce(DataFrame.union, parts).select("table_name", "column_name", "test", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"))
    gate = orphan_bookings(tables["fct_booking_events"], tables["dim_users"]).select(
        F.lit("fct_booking_events").alias("table_name"), F.lit("user_id").alias("column_name"), F.lit("relationships").alias("test"), F.col("status").alias("gate")
    )
    judged = rows.join(F.broadcast(gate), ["table_name", "column_name", "test"], "left")  # one row
    return judged.select(*rows.columns, F.coalesce("gate", status_column(F.col("failures"))).alias("status"))
