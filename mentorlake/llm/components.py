"""Connected components by alternating stars.

Every round points nodes at the least neighbour they know, first from the larger side of
each link and then from the smaller one. The number of rounds grows with the logarithm of
the longest chain. A node's neighbours are only ever reduced to their minimum, which Spark
combines before the shuffle, so a hub that touches a third of all nodes is no hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentorlake.session import ensure_checkpoint_dir, shuffles_removed


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (columns a and b, any ordered type).

    `component` is the least node reachable. Links with a null end, and links from a node to
    itself, count as no link; nodes without any link are not returned.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    with shuffles_removed(edges.sparkSession):
        links = _stars(edges)
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(roots)


def _stars(edges: DataFrame) -> DataFrame:
    """(child, parent) with the least node of its component as every child's parent, checkpointed."""
    links = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
        .distinct()
        .checkpoint()
    )
    state = _state(links)
    while state[0]:
        both = links.select(F.col("child").alias("u"), F.col("parent").alias("v")).union(
            links.select(F.col("parent").alias("u"), F.col("child").alias("v"))
        )
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = (
            both.where(F.col("v") > F.col("u"))
            .join(least, "u")
            .select(F.col("v").alias("child"), F.col("m").alias("parent"))
            .distinct()
        )
        lowest = large.groupBy("child").agg(F.min("parent").alias("m"))
        small = large.join(lowest, "child")
        links = (
            small.select(
                F.explode(
                    F.array(
                        F.struct(F.col("child"), F.col("m").alias("parent")),
                        F.struct(F.col("parent").alias("child"), F.col("m").alias("parent")),
                    )
                ).alias("link")
            )
            .select("link.*")
            .where(F.col("child") != F.col("parent"))
            .distinct()
            .checkpoint()
        )
        before, state = state, _state(links)
        if state == before:
            break
    return links
