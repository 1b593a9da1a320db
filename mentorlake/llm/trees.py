"""Tree ensembles, trained by Spark and applied as plain column expressions.

As an expression a model scores array elements inside a row, so candidates need not be
exploded, shuffled and gathered again, and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Score = Callable[[dict[str, Column]], Column]


def _expression(node, names: list[str], features: dict[str, Column], leaf: Callable) -> Column:
    if node.subtreeDepth() == 0:
        return F.lit(float(leaf(node)))
    split = node.split()
    left, right = (_expression(child, names, features, leaf) for child in (node.leftChild(), node.rightChild()))
    return F.when(features[names[split.featureIndex()]] <= F.lit(float(split.threshold())), left).otherwise(right)


def _positive_share(node) -> float:
    counts = list(node.impurityStats().stats())
    return counts[1] / (sum(counts) or 1.0) if len(counts) > 1 else 0.0


def _training_rows(rows: DataFrame, names: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("features", F.col("label").cast("double"))


def random_forest(rows: DataFrame, names: list[str], trees: int = 20, depth: int = 5) -> Score:
    """Fits on `rows` (numeric features `names`, and label 0 or 1); the score is the mean share
    of positives in the leaves that a candidate reaches. Without rows of both labels the score
    is constant: the share of positives, 0.5 for no rows."""
    if (constant := _constant(rows)) is not None:
        return lambda features: F.lit(constant)
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11).fit(_training_rows(rows, names))
    roots = [tree._java_obj.rootNode() for tree in model.trees]
    return lambda features: sum((_expression(r, names, features, _positive_share) for r in roots), F.lit(0.0)) / len(roots)


def boosted_trees(rows: DataFrame, names: list[str], trees: int = 10, depth: int = 3) -> Score:
    """As `random_forest`, with gradient-boosted trees; the score is the model's probability."""
    if (constant := _constant(rows)) is not None:
        return lambda features: F.lit(constant)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=11).fit(_training_rows(rows, names))
    parts = [(tree._java_obj.rootNode(), weight) for tree, weight in zip(model.trees, model.treeWeights)]

    def score(features: dict[str, Column]) -> Column:
        margin = sum((_expression(r, names, features, lambda n: n.prediction()) * w for r, w in parts), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    return score


def _constant(rows: DataFrame) -> float | None:
    count, positive = rows.agg(F.count("label"), F.sum("label")).first()
    return None if count and 0 < positive < count else (positive / count if count else 0.5)
