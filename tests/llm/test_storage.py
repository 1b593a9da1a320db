"""Stored intermediate results leave no shuffle files behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from mentorlake.llm.common import stored
from mentorlake.llm.components import connected_components


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def _left_by(spark, work) -> set[str]:
    before = _shuffle_files(spark)
    kept = work()  # what refers to the shuffles stays alive, so no garbage collection removes them
    for _ in range(50):  # Spark removes them in the background
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert kept.count() > 0
    return left


def test_a_stored_result_leaves_no_shuffle_files(spark):
    rows = spark.range(1000).repartition(4, "id")
    assert not _left_by(spark, lambda: stored(rows, "test_storage"))


def test_components_leave_no_shuffle_files(spark):
    chain = spark.range(50).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert not _left_by(spark, lambda: connected_components(chain))
