"""Mentor communities: connected components of the user–mentor session graph.

Labels propagate as minima over the bipartite edge list, alternating between sides:
each user takes the smallest label of its mentors, then each mentor the smallest label
of its users (or its own id).  Every round is two joins and two aggregates, so a user
linked to every mentor (a shared demo login) is just a large partial aggregate.  Each label is
then replaced by its own label, so long chains shorten quickly.  Labels converge to the
smallest mentor id of each component.  The label table (one row per mentor) is checkpointed reliably into the shared
checkpoint folder every round, so the plan never grows with the number of rounds and a
lost executor only costs the current round.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentorlake.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def mentor_components(spark: SparkSession, sessions: DataFrame) -> DataFrame:
    """(mentor_id, community, community_mentors, community_users) for every session mentor."""
    ensure_checkpoint_dir(spark)
    edges = (
        sessions.where(F.col("user_id").isNotNull() & F.col("mentor_id").isNotNull())
        .select("user_id", "mentor_id")
        .distinct()
        .checkpoint()
    )
    labels = sessions.where(F.col("mentor_id").isNotNull()).select("mentor_id").distinct().select(
        "mentor_id", F.col("mentor_id").alias("label")
    )
    for step in itertools.count(1):
        user_labels = edges.join(labels, "mentor_id").groupBy("user_id").agg(F.min("label").alias("ulabel"))
        pulled = edges.join(user_labels, "user_id").groupBy("mentor_id").agg(F.min("ulabel").alias("pulled"))
        updated = labels.join(pulled, "mentor_id", "left").select(
            "mentor_id",
            F.least(F.col("label"), F.coalesce(F.col("pulled"), F.col("label"))).alias("label"),
            (F.col("pulled") < F.col("label")).alias("changed"),
        )
        # a label is a mentor too: taking its label as well halves the rounds on long chains
        onward = labels.select(F.col("mentor_id").alias("label"), F.col("label").alias("next"))
        updated = updated.join(onward, "label").select(
            "mentor_id", F.least("label", "next").alias("label"), (F.col("changed") | (F.col("next") < F.col("label"))).alias("changed")
        )
        updated = updated.checkpoint()
        changed = updated.where(F.col("changed")).count()
        labels = updated.select("mentor_id", "label")
        log.info("community round %d: %d labels changed", step, changed)
        if changed == 0:
            break
    users = (
        edges.join(labels, "mentor_id")
        .groupBy("label")
        .agg(F.count_distinct("user_id").alias("community_users"))
    )
    mentors = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_mentors"))
    return (
        labels.join(mentors, "label")
        .join(users, "label", "left")
        .select(
            "mentor_id",
            F.col("label").alias("community"),
            F.col("community_mentors").cast("bigint").alias("community_mentors"),
            F.coalesce(F.col("community_users"), F.lit(0)).cast("bigint").alias("community_users"),
        )
    )
