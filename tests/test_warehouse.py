"""A full refresh is repeatable: running it twice into one folder gives the same tables."""

from __future__ import annotations

import tempfile

from mentorlake.plans.warehouse import ALL_TABLES, refresh
from tests.compare import multiset
from tests.conftest import data_dir


def test_refresh_twice_gives_same_tables(spark):
    out = tempfile.mkdtemp(prefix="warehouse-")
    first = refresh(spark, data_dir("odd"), out)
    before = {name: multiset(first.read(name).collect()) for name in ALL_TABLES}
    second = refresh(spark, data_dir("odd"), out)
    for name in ALL_TABLES:
        assert multiset(second.read(name).collect()) == before[name], name
    assert sum(before["raw_booking_events"].values()) == spark.read.parquet(f"{data_dir('odd')}/booking_events.parquet").count()
