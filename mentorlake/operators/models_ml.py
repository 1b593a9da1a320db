"""Predictive models over the warehouse: churn risk per user, rebooking propensity per
first session.

Features are aggregates Spark computes per user (partial aggregation absorbs hot users);
the classifier is Spark ML logistic regression on standardised features, trained on a
deterministic hash split of users so reruns give the same model, and every row is scored.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorlake.functions import epoch_micros
from mentorlake.operators.models import BOOKING_CANCELLED, BOOKING_CONFIRMED, BOOKING_REQUESTED
from mentorlake.operators.rebooking import any_mentor_users
from mentorlake.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

MICROS_PER_DAY = 86_400_000_000


def holdout(key: F.Column, test_pct: int = 20) -> F.Column:
    """True for the deterministic test share of keys (by hash)."""
    return F.pmod(F.xxhash64(key), F.lit(100)) < test_pct


def fit_and_score(rows: DataFrame, features: list[str], label: str, test_pct: int = 20) -> tuple[DataFrame, float | None]:
    """Train on labelled non-holdout rows, report held-out AUC, score every row.

    Adds `probability` (of label 1) and `in_training` to `rows`.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # One row per user or session: cut the lineage once so optimiser passes read stored rows.
    prepared = rows.withColumn("_test", holdout(F.col("_key"), test_pct)).fillna(0.0, subset=features).checkpoint()
    assembler = VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01, maxIter=50)
    train = prepared.where(F.col(label).isNotNull() & ~F.col("_test")).withColumn("_label", F.col(label).cast("double"))
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(prepared).withColumn("probability", vector_to_array("probability")[1])
    test = scored.where(F.col(label).isNotNull() & F.col("_test")).withColumn("_label", F.col(label).cast("double"))
    auc = None
    if test.select(F.count_distinct("_label")).first()[0] == 2:
        auc = BinaryClassificationEvaluator(labelCol="_label", rawPredictionCol="rawPrediction").evaluate(test)
        log.info("held-out AUC of %s: %.3f", label, auc)
    out = scored.withColumn("in_training", F.col(label).isNotNull() & ~F.col("_test"))
    return out.drop("_raw", "_features", "rawPrediction", "prediction", "_test"), auc


def user_features(raw_events: DataFrame, sessions: DataFrame, mentors: DataFrame) -> DataFrame:
    """Per user: activity, booking and session history aggregates."""
    end_of_log = raw_events.agg(F.max("event_timestamp")).scalar()
    events = raw_events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("events"),
        F.count_if(F.col("event_type") == BOOKING_REQUESTED).cast("double").alias("requested"),
        F.count_if(F.col("event_type") == BOOKING_CONFIRMED).cast("double").alias("confirmed"),
        F.count_if(F.col("event_type") == BOOKING_CANCELLED).cast("double").alias("cancelled"),
        F.count_distinct(F.to_date("event_timestamp")).cast("double").alias("active_days"),
        F.max("event_timestamp").alias("_last"),
    ).withColumn(
        "days_since_last", ((epoch_micros(F.lit(end_of_log)) - epoch_micros("_last")) / MICROS_PER_DAY).cast("double")
    ).drop("_last")
    tiers = mentors.groupBy("mentor_id").agg(F.max(F.when(F.col("tier") == "Gold", 1).otherwise(0)).alias("gold"))
    per_session = sessions.where(F.col("user_id").isNotNull()).join(tiers, "mentor_id", "left")
    sess = per_session.groupBy("user_id").agg(
        F.count_distinct("session_id").cast("double").alias("sessions"),
        F.sum("duration_minutes").cast("double").alias("minutes"),
        F.count_distinct("mentor_id").cast("double").alias("mentors"),
        F.avg(F.coalesce(F.col("gold"), F.lit(0))).cast("double").alias("gold_share"),
    )
    return events.join(sess, "user_id", "full")


CHURN_FEATURES = [
    "events", "requested", "confirmed", "cancelled", "active_days", "days_since_last",
    "sessions", "minutes", "mentors", "gold_share",
]


def churn_risk(users: DataFrame, raw_events: DataFrame, sessions: DataFrame, mentors: DataFrame) -> DataFrame:
    """Every listed user scored for churn: (user_id, churned, churn_probability, in_training).

    `churned` is 1 or 0 from the export status (trimmed, lower-cased); users whose lines
    disagree or lack a status are scored but not trained on.
    """
    clean = F.lower(F.regexp_replace(F.col("status"), r"^\s+|\s+$", ""))
    labels = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(clean).alias("_s"))
    labelled = labels.select(
        "user_id",
        F.when(F.size("_s") == 1, F.when(F.col("_s")[0] == "churned", 1).when(F.col("_s")[0] == "active", 0)).alias("churned"),
    )
    rows = labelled.join(user_features(raw_events, sessions, mentors), "user_id", "left").withColumn("_key", F.col("user_id"))
    # a user without events has been away for the whole log, not since today
    length = raw_events.agg((F.max(epoch_micros("event_timestamp")) - F.min(epoch_micros("event_timestamp"))) / MICROS_PER_DAY).scalar()
    rows = rows.withColumn("days_since_last", F.coalesce("days_since_last", length))
    scored, _ = fit_and_score(rows, CHURN_FEATURES, "churned")
    return scored.select(
        "user_id", F.col("churned").cast("int").alias("churned"),
        F.col("probability").alias("churn_probability"), "in_training",
    )


PROPENSITY_FEATURES = [
    "duration_minutes", "measured", "gold", "silver", "bronze", "hourly_rate",
    "company_users", "prior_bookings", "start_hour",
]


def rebooking_propensity(
    sessions: DataFrame, mentors: DataFrame, users: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Every user's first session scored for a second session within 30 days.

    `sessions` holds each session once. `rebooked` is null, and not trained on, while the 30 days
    after a first session reach past the last one logged. A mentor listed twice counts once.

    Output: (user_id, session_id, tier, rebooked, rebook_probability, in_training).
    """
    mentors = mentors.groupBy("mentor_id").agg(F.min("tier").alias("tier"), F.min("hourly_rate").alias("hourly_rate"))
    last_start = sessions.agg(F.max(epoch_micros("started_at"))).scalar()
    closed = epoch_micros(F.col("first.started_at")) + 30 * MICROS_PER_DAY <= last_start
    firsts = any_mentor_users(sessions, mentors)
    first_rows = firsts.select(
        "user_id", F.col("first.session_id").alias("session_id"), "tier",
        F.col("first.mentor_id").alias("mentor_id"), F.col("first.started_at").alias("started_at"),
        F.when(F.col("rebooked"), 1).when(closed, 0).alias("rebooked"),
    )
    detail = sessions.groupBy("session_id").agg(
        F.min("duration_minutes").cast("double").alias("duration_minutes"),
        F.max(F.col("ended_at").isNotNull().cast("double")).alias("measured"),
    )
    rates = mentors.groupBy("mentor_id").agg(F.max("hourly_rate").cast("double").alias("hourly_rate"))
    companies = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("company_id").alias("company_id"))
    company_size = companies.groupBy("company_id").agg(F.count(F.lit(1)).cast("double").alias("company_users"))
    prior = (
        bookings.where(F.col("user_id").isNotNull())
        .join(first_rows.select("user_id", F.col("started_at").alias("_first")), "user_id")
        .where(F.col("event_timestamp") < F.col("_first"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).cast("double").alias("prior_bookings"))
    )
    rows = (
        first_rows.join(detail, "session_id", "left")
        .join(rates, "mentor_id", "left")
        .join(companies, "user_id", "left")
        .join(company_size, "company_id", "left")
        .join(prior, "user_id", "left")
        .withColumn("gold", (F.col("tier") == "Gold").cast("double"))
        .withColumn("silver", (F.col("tier") == "Silver").cast("double"))
        .withColumn("bronze", (F.col("tier") == "Bronze").cast("double"))
        .withColumn("start_hour", F.hour("started_at").cast("double"))
        .withColumn("_key", F.col("user_id"))
    )
    scored, _ = fit_and_score(rows, PROPENSITY_FEATURES, "rebooked")
    return scored.select(
        "user_id", "session_id", "tier", "rebooked",
        F.col("probability").alias("rebook_probability"), "in_training",
    )
