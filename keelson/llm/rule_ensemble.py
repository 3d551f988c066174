"""A quality classifier made of readable rules.

Shallow trees are grown on text statistics; every path from a root to a node becomes a rule, a conjunction of
comparisons. A logistic regression with an L1 penalty gives most rules the weight 0. What remains is compiled into one
Spark column expression, so that scoring a corpus needs no model server and no Python on the executors.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.text_statistics import add_text_statistics, ratios

#: Labelled documents that the model is fitted on at most; beyond some thousands the rules no longer change.
TRAINING_ROWS = 20_000


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


class RuleModel(NamedTuple):
    """``weights`` of the rules and the ``intercept`` of their logistic score."""

    weights: dict[tuple[Condition, ...], float]
    intercept: float

    def score(self) -> Column:
        """Probability of a good document, over columns named in ``features()``."""
        total = reduce(lambda sum_, rule: sum_ + F.when(holds(rule[0]), rule[1]).otherwise(0.0), self.weights.items(), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def features() -> dict[str, Column]:
    """Statistics by name: shares, and the length of texts and words."""
    return ratios() | {
        "words": F.col("n_words").cast("double"),
        "word_length": F.coalesce(F.try_divide(F.col("word_chars").cast("double"), F.col("n_words")), F.lit(0.0)),
        "distinct": F.coalesce(F.try_divide(F.col("n_distinct_words").cast("double"), F.col("n_words")), F.lit(0.0)),
    }


def holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(lambda a, b: a & b, (F.col(c.feature) > c.threshold if c.above else F.col(c.feature) <= c.threshold for c in rule))


def tree_rules(node, names: list[str], path: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """The path to every node below ``node`` of a fitted tree."""
    if node.getClass().getSimpleName() != "InternalNode":
        return [path] if path else []
    name, threshold = names[node.split().featureIndex()], node.split().threshold()
    return ([path] if path else []) + tree_rules(node.leftChild(), names, (*path, Condition(name, False, threshold))) \
        + tree_rules(node.rightChild(), names, (*path, Condition(name, True, threshold)))


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit on rows with ``label`` (0.0 or 1.0) and text statistics. Where labels are of one kind only, or missing, or no
    statistic tells them apart, every text gets the smoothed share of good labels."""
    names = list(features())
    rows = labelled.select("label", *(value.alias(name) for name, value in features().items())).checkpoint()
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    share = RuleModel({}, math.log((counts.get(1.0, 0) + 1) / (counts.get(0.0, 0) + 1)))
    if len(counts) < 2:
        return share
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featuresCol="x").fit(
        VectorAssembler(inputCols=names, outputCol="x").transform(rows))
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree._call_java("rootNode"), names)))
    if not rules:
        return share
    applied = rows.select("label", array_to_vector(F.array(*(holds(rule).cast("double") for rule in rules))).alias("x"))
    lasso = LogisticRegression(featuresCol="x", elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(applied)
    weights = {rule: float(weight) for rule, weight in zip(rules, lasso.coefficients) if weight}
    return RuleModel(weights, float(lasso.intercept))


def training_documents(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = TRAINING_ROWS) -> DataFrame:
    """The statistics of at most ``rows`` labelled documents for which ``usable`` holds, chosen by a hash of the id."""
    known = labels.where(usable).groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", F.col("low").cast("double").alias("label"))
    return add_text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))  # bounded by rows


def score_documents(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Add ``score`` (0 to 1) to every document; null texts are scored as empty ones."""
    names = features()
    columns = [F.col(f"`{name}`") for name in docs.columns if name.lower() != "score"]
    counted = add_text_statistics(docs.select("text", F.struct(*columns).alias("_row")))
    rated = counted.select("_row", *(value.alias(name) for name, value in names.items()))
    # as a generator's output, so that a filter on the score isn't rewritten as one on the text, with every step repeated
    return rated.select("_row", F.explode(F.array(model.score())).alias("score")).select("_row.*", "score")
