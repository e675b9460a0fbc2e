"""Gradient-boosted trees, trained and calibrated with Spark ML and evaluated as a native column expression.

As an expression, the model can score array elements in place. `Model.transform` would require
exploding them into rows and then a shuffle to regroup them.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TypedDict

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import nested_literal, let

# Fallback decision threshold for any `kind` that cannot be tuned on the validation data.
DEFAULT_THRESHOLD = 0.5


class Node(TypedDict, total=False):
    """A node in a flattened decision tree. A leaf has only a `value`. A split routes rows whose `feature`
    value is <= `at_most` to the next node in the list, and all other rows to the node at index `otherwise`.
    """

    feature: int
    at_most: float
    otherwise: int
    value: float


@dataclass(frozen=True)
class CalibratedTrees:
    """A tree ensemble with a calibration curve (`margins` to `probabilities`) and a decision threshold per `kind`."""

    trees: Sequence[Sequence[Node]]
    depth: int
    margins: Sequence[float]
    probabilities: Sequence[float]
    thresholds: Mapping[str, float]

    def probability(self, features: Column) -> Column:
        """Return the calibrated probability for an array of features."""
        margins = nested_literal(self.margins, "array<double>")
        probs = nested_literal(self.probabilities, "array<double>")

        def interpolate(margin: Column) -> Column:
            upper_index = F.size(F.filter(margins, lambda boundary: boundary <= margin))
            low = F.get(margins, upper_index - 1)
            high = F.get(margins, upper_index)
            p_low = F.get(probs, upper_index - 1)
            p_high = F.get(probs, upper_index)
            return F.coalesce(
                p_low + (p_high - p_low) * F.try_divide(margin - low, high - low),
                p_low,
                p_high,
            )

        return let(_margin(self.trees, self.depth, features), interpolate)

    def threshold(self, kind: Column) -> Column:
        return F.coalesce(
            F.try_element_at(
                nested_literal(self.thresholds, "map<string, double>"), kind
            ),
            F.lit(DEFAULT_THRESHOLD),
        )


def fit(
    train_df: DataFrame,
    validation_df: DataFrame,
    n_trees: int = 20,
    depth: int = 5,
    recall_weight: float = 2.0,
) -> CalibratedTrees:
    """Fit the trees on `train_df`, then calibrate them and tune the thresholds on `validation_df`.

    Both inputs have a `kind`, a `features` array and a `label` of 0 or 1, and both must be samples of
    bounded size. The threshold for each `kind` maximises the F-beta score, with `recall_weight`
    as beta.
    """
    if train_df.isEmpty() or validation_df.isEmpty():
        raise ValueError("too few labelled rows to fit and calibrate a model")
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=5, seed=0
    )
    model = classifier.fit(train_df.withColumn("features", array_to_vector("features")))
    weighted_trees = zip(model.trees, model.treeWeights, strict=True)
    trees = [_parse_tree(tree.toDebugString, weight) for tree, weight in weighted_trees]
    scored_df = validation_df.select(
        "kind", "label", _margin(trees, depth, F.col("features")).alias("margin")
    )
    calibrator = IsotonicRegression(featuresCol="margin").fit(scored_df)
    bins = (
        calibrator.transform(scored_df)
        .groupBy("kind", "prediction")
        .agg(F.sum("label"), F.count("*"))
        .collect()
    )
    thresholds = {
        kind: _best_threshold(
            [row[1:] for row in bins if row.kind == kind], recall_weight
        )
        for kind in {row.kind for row in bins}
    }
    return CalibratedTrees(
        trees,
        depth,
        calibrator.boundaries.tolist(),
        calibrator.predictions.tolist(),
        thresholds,
    )


def _best_threshold(
    bins: list[tuple[float, float, int]], recall_weight: float
) -> float:
    """Return the threshold that maximises F-beta, given (probability, positive count, row count) bins.

    The threshold is the midpoint between the lowest accepted probability and the next lower one.
    """
    bins = sorted(bins, reverse=True)
    n_positive = sum(positives for _, positives, _ in bins)
    best = (0.0, DEFAULT_THRESHOLD)
    true_positives = 0
    predicted_positives = 0
    for (probability, positives, n_rows), (next_probability, _, _) in zip(
        bins, [*bins[1:], (0.0, 0, 0)], strict=True
    ):
        true_positives = true_positives + positives
        predicted_positives = predicted_positives + n_rows
        if (
            score := true_positives
            / (recall_weight**2 * n_positive + predicted_positives)
        ) > best[0]:
            best = score, (probability + next_probability) / 2
    return best[1]


def _parse_tree(debug_string: str, weight: float) -> list[Node]:
    """Parse a tree's `toDebugString`, which lists `If`, the left subtree, `Else` and the right subtree in order."""
    nodes, pending_splits = [], []
    for line in debug_string.splitlines()[1:]:
        if split := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
            nodes.append(Node(feature=int(split[1]), at_most=float(split[2])))
            pending_splits.append(nodes[-1])
        elif leaf := re.search(r"Predict: (\S+)", line):
            nodes.append(Node(value=weight * float(leaf[1])))
        else:
            pending_splits.pop()["otherwise"] = len(nodes)
    return nodes


def _margin(trees: Sequence[Sequence[Node]], depth: int, features: Column) -> Column:
    """Sum the leaf predictions of all trees. The trees are encoded as a literal to keep the expression small."""

    def predict_tree(nodes: Column, values: Column) -> Column:
        def descend(node_index: Column, _: Column) -> Column:
            node = F.get(nodes, node_index)
            go_left = F.get(values, node["feature"]) <= node["at_most"]
            return F.when(go_left, node_index + 1).otherwise(
                F.coalesce(node["otherwise"], node_index)
            )

        return F.get(
            nodes, F.aggregate(F.array_repeat(F.lit(0), depth), F.lit(0), descend)
        )["value"]

    ensemble = nested_literal(
        trees,
        "array<array<struct<feature: int, at_most: double, otherwise: int, value: double>>>",
    )
    leaf_values = let(
        features,
        lambda values: F.transform(ensemble, lambda nodes: predict_tree(nodes, values)),
    )
    return F.aggregate(leaf_values, F.lit(0.0), lambda acc, x: acc + x)
