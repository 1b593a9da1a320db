"""The model fitting path learns a planted signal and scores every row."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from mentorlake.operators.models_ml import fit_and_score


def test_learns_planted_signal(spark):
    rnd = random.Random(3)  # made-up rows with a planted signal
    rows = []
    for i in range(2000):
        x = rnd.gauss(0, 1)
        noise = rnd.gauss(0, 1)
        label = 1 if x + 0.3 * rnd.gauss(0, 1) > 0 else 0
        rows.append((f"u{i}", x, noise, label if i % 10 else None))
    df = spark.createDataFrame(rows, "_key string, x double, noise double, y int")
    scored, auc = fit_and_score(df, ["x", "noise"], "y")
    assert scored.count() == 2000
    assert auc is not None and auc > 0.9
    unlabelled = scored.where(F.col("y").isNull())
    assert unlabelled.where(F.col("probability").isNull()).count() == 0
    assert scored.where(F.col("in_training") & F.col("y").isNull()).count() == 0
