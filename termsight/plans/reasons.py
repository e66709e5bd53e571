"""Why a student's withdrawal risk is high or low: what each feature adds to the log-odds of the boosted trees.

A feature's contribution is the change in the expected log-odds when its value
becomes known, averaged over all orders in which the features can become known
(its Shapley value). While a feature is unknown, a row goes down both branches
of a split, in the proportion of the training rows. Under this rule the trees'
leaves add up independently, and a leaf depends only on the few features on its
path, so its part of every contribution can be tabulated before rows are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from math import factorial, prod

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.plans.model_prep import FEATURE_COLUMNS
from termsight.plans.modeling import Encoder, score
from termsight.session import run_folder

# A boosted model's log-odds are twice the weighted sum of its trees.
LOG_ODDS = 2.0

REASONS = "array<struct<feature:string,contribution:double>>"


@dataclass(frozen=True)
class LeafEffect:
    """One leaf: the features on its path, the splits (vector index, threshold, left, place in ``features``), and the contributions.

    ``table`` has a row for each combination of features that agree with the
    path (the first feature is the lowest bit), and a column for each feature.
    """

    features: tuple[int, ...]
    splits: tuple[tuple[int, float, bool, int], ...]
    table: np.ndarray
    expected: float


def shapley_table(value: float, shares: list[float]) -> np.ndarray:
    """Contributions to a leaf of ``value`` that a row reaches by the product of one factor a feature.

    A known feature's factor is 1 if it agrees with the path and 0 if not; an unknown one's is its share of the rows.
    """
    n = len(shares)
    table = np.zeros((1 << n, n))
    for agrees in range(1 << n):
        for feature in range(n):
            others = [i for i in range(n) if i != feature]
            total = 0.0
            for known in product((False, True), repeat=n - 1):
                weight = factorial(sum(known)) * factorial(n - 1 - sum(known)) / factorial(n)
                total += weight * prod(float(agrees >> i & 1) if k else shares[i] for i, k in zip(others, known))
            table[agrees, feature] = value * total * ((agrees >> feature & 1) - shares[feature])
    return table


def leaf_effects(model: GBTClassificationModel, feature_of: list[int], spark) -> list[LeafEffect]:
    """All leaves of the model; ``feature_of`` gives the reported feature of each entry of the model's vector."""
    path = run_folder(spark, "boosted-trees")
    model.save(path)
    # As many rows as the model has nodes: it is in the driver's memory already.
    stored = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    trees: dict[int, dict] = {}
    for node in stored:
        trees.setdefault(node["treeID"], {})[node["id"]] = node
    leaves = []
    for tree, weight in enumerate(model.treeWeights):
        nodes = trees[tree]
        open_paths: list[tuple[int, tuple]] = [(0, ())]
        while open_paths:
            at, steps = open_paths.pop()
            node = nodes[at]
            if node["leftChild"] >= 0:
                index, threshold = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
                for child, left in ((node["leftChild"], True), (node["rightChild"], False)):
                    share = nodes[child]["rawCount"] / node["rawCount"]
                    open_paths.append((child, (*steps, (index, threshold, left, share))))
                continue
            features = tuple(dict.fromkeys(feature_of[index] for index, *_ in steps))
            shares = [prod(s for index, _, _, s in steps if feature_of[index] == f) for f in features]
            value = LOG_ODDS * weight * node["prediction"]
            splits = tuple((index, threshold, left, features.index(feature_of[index])) for index, threshold, left, _ in steps)
            leaves.append(LeafEffect(features, splits, shapley_table(value, shares), value * prod(shares)))
    return leaves


def contributions(leaves: list[LeafEffect], vectors: np.ndarray, n_features: int) -> np.ndarray:
    """One row for each vector, one column for each reported feature."""
    out = np.zeros((len(vectors), n_features))
    for leaf in leaves:
        agrees = np.full(len(vectors), (1 << len(leaf.features)) - 1)
        for index, threshold, left, place in leaf.splits:
            agrees[(vectors[:, index] <= threshold) != left] &= ~(1 << place)
        for place, feature in enumerate(leaf.features):
            out[:, feature] += leaf.table[agrees, place]
    return out


def prediction_reasons(model: GBTClassificationModel, encoder: Encoder, rows: DataFrame) -> DataFrame:
    """student_id, term_code, probability, baseline and reasons of each encoded row; repeated rows stay.

    ``reasons`` has every feature in model-matrix order with what it adds to
    the log-odds; with ``baseline``, equal in all rows, they sum to the row's
    log-odds. The missing-GPA flag counts towards the GPA.
    """
    names = [*FEATURE_COLUMNS, *(f"{c}_{v}" for c, v in encoder.entries)]
    n = len(FEATURE_COLUMNS)
    feature_of = [*range(n), FEATURE_COLUMNS.index("last_cum_gpa"), *range(n, len(names))]
    leaves = leaf_effects(model, feature_of, rows.sparkSession)
    baseline = float(sum(leaf.expected for leaf in leaves))

    @F.pandas_udf("array<double>")
    def added(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            given = np.stack(vectors.to_list()) if len(vectors) else np.empty((0, len(feature_of)))
            yield pd.Series(list(contributions(leaves, given, len(names))))

    scored = score(model, rows).select("student_id", "term_code", "probability", added(vector_to_array("model_features")).alias("added"))
    labelled = F.arrays_zip(F.array(*map(F.lit, names)).alias("feature"), F.col("added").alias("contribution"))
    return scored.select("student_id", "term_code", "probability", F.lit(baseline).alias("baseline"), labelled.cast(REASONS).alias("reasons"))
