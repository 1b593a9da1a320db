"""Positions of pattern matches, in plain column functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH = "array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>"


#: Array elements folded at a time; every fold copies what it has gathered so far.
BLOCK = 64


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is evaluated a single time, however often `use` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def blocks(values: Column) -> Column:
    """A non-empty array cut into arrays of BLOCK elements; `values` is read once for each."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")), lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK)))


def running(values: Column, plus: Callable[[Column, Column], Column], levels: int = 2) -> Column:
    """For each element of a non-empty array of longs, all elements before it combined by `plus`,
    from 0 on. Folds in blocks of blocks, so that long arrays take about linear time."""

    def fold(some: Column, first: Column) -> Column:
        begin = F.struct(first.alias("at"), F.array().cast("array<bigint>").alias("seen"))
        step = lambda state, x: F.struct(plus(state["at"], x).alias("at"), F.concat(state["seen"], F.array(state["at"])).alias("seen"))
        return F.aggregate(some, begin, step, lambda state: state["seen"])

    zero = F.lit(0).cast("bigint")
    if not levels:
        return fold(values, zero)

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, zero, plus))
        return F.flatten(F.zip_with(parts, running(totals, plus, levels - 1), fold))

    return once(once(values, blocks), joined)


def matches(text: Column, pattern: str, context: int = 24) -> Column:
    """The leftmost non-overlapping matches of a Java pattern as an array of structs.

    `start` and `end` count code points, the end exclusive. `before` and `after` hold up to
    `context` characters between the match and its neighbours. A text without a match, or a
    null text, gives an empty array.
    """

    def match(row: Column) -> Column:
        begin = row["at"] + F.length(row["gap"])
        return F.struct(
            begin.alias("start"),
            (begin + F.length(row["value"])).alias("end"),
            row["value"].alias("value"),
            F.right(row["gap"], F.lit(context)).alias("before"),
            F.left(row["next"], F.lit(context)).alias("after"),
        )

    def placed(values: Column, gaps: Column) -> Column:
        sizes = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda gap, value: (F.length(gap) + F.length(value)).cast("bigint"))
        starts = running(sizes, lambda a, b: a + b)
        rows = F.arrays_zip(starts.alias("at"), F.slice(gaps, 1, F.size(values)).alias("gap"), values.alias("value"), F.slice(gaps, 2, F.size(values)).alias("next"))
        return F.transform(rows, match)

    def found(values: Column) -> Column:
        some = once(F.split(text, pattern, -1), lambda gaps: placed(values, gaps))
        return F.when(F.size(values) > 0, some).otherwise(F.array().cast(MATCH))

    return once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), found)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check: from the right, every second digit is
    doubled (and 9 taken off from 10 on), and the sum is a multiple of ten."""
    figures = F.transform(F.split(F.reverse(number), ""), lambda c: F.instr(F.lit("0123456789"), c) - 1)
    doubled = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).when(d < 5, d * 2).otherwise(d * 2 - 9))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def clear_of(spans: Column, others: Column) -> Column:
    """Those of `spans` that overlap none of `others`, by start. Both are arrays of structs with
    start and end, and neither holds empty spans."""
    far = 1 << 40  # beyond any text
    most = lambda values: running(values, lambda a, b: F.greatest(a, b))
    # spans carry their place in the array, the others 0
    row = lambda s, own: F.struct(s["start"].alias("start"), s["end"].alias("end"), own.cast("int").alias("own"))

    def free(own: Column, rows: Column) -> Column:
        ends = F.transform(rows, lambda r: F.when(r["own"] == 0, r["end"]).otherwise(0))
        starts = F.transform(F.reverse(rows), lambda r: F.when(r["own"] == 0, far - r["start"]).otherwise(0))
        near = F.arrays_zip(rows.alias("row"), most(ends).alias("before"), F.reverse(most(starts)).alias("after"))
        clear = lambda n: (n["row"]["own"] > 0) & (n["before"] <= n["row"]["start"]) & (far - n["after"] >= n["row"]["end"])
        return F.transform(F.filter(near, clear), lambda n: F.get(own, n["row"]["own"] - 1))

    def mixed(own: Column) -> Column:
        rows = F.concat(F.transform(own, lambda s, i: row(s, i + 1)), F.transform(others, lambda s: row(s, F.lit(0))))
        return F.when((F.size(own) > 0) & (F.size(others) > 0), once(F.array_sort(rows), lambda sorted_: free(own, sorted_))).otherwise(own)

    return once(spans, mixed)
