"""Classification metrics as DataFrame aggregates.

Inputs are scored rows with a 0/1 ``label``, a 0/1 ``prediction`` and a
numeric ``score``. Counting metrics are one conditional aggregate. The exact
ROC AUC ranks scores with a distributed prefix sum: scores are grouped to
distinct values first (so a heavily repeated score is one row), split into
ordered buckets by approximate quantiles, and bucket offsets are added to
running sums within each bucket, so no window ever spans all scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsight.operators import sums_before
from termsight.plans.params import DEFAULT_PARAMS, RunParams

# Number of ordered buckets the exact AUC's prefix sums are split into.
AUC_BUCKETS = 256


def scored_by_absence(snapshot: DataFrame, params: RunParams = DEFAULT_PARAMS, threshold: float = 0.25) -> DataFrame:
    """Validation-term rows scored by their absence rate: label, score and a thresholded prediction."""
    rows = snapshot.where(F.col("term_code") == F.lit(params.valid_term))
    return rows.select(
        F.col("target").cast("int").alias("label"),
        F.col("absence_rate").cast("double").alias("score"),
        (F.col("absence_rate") > F.lit(threshold)).cast("int").alias("prediction"),
    )


def _share(num, den):
    return F.when(den > 0, num / den)


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts of each (label, predicted) pair in {0, 1}², empty cells included, and shares per true label."""
    spark = scored.sparkSession
    counts = scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    grid = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, predicted int")
    cells = F.broadcast(grid).join(counts, ["label", "predicted"], "left").select(
        "label", "predicted", F.coalesce("_n", F.lit(0)).cast("long").alias("row_count")
    )
    # Four rows only: the per-label total is a window over a tiny frame.
    total = F.sum("row_count").over(Window.partitionBy("label"))
    return cells.select("label", "predicted", "row_count", _share(F.col("row_count"), total).alias("share")).orderBy(
        "label", "predicted"
    )


def _counts(scored: DataFrame, label: str, prediction: str, groups: Sequence[str] = ()) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def binary_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Row count, accuracy, and precision and recall of class 1; a zero denominator gives 0."""
    return _counts(scored, label, prediction).select(F.col("n").alias("row_count"), *_ratios())


def _ratios() -> list[Column]:
    """Accuracy, precision and recall from the four counts; a zero denominator gives 0."""
    n, tp = F.col("n"), F.col("tp")
    shares = {"accuracy": (tp + F.col("tn"), n), "precision": (tp, tp + F.col("fp")), "recall": (tp, tp + F.col("fn"))}
    return [F.coalesce(_share(num, den), F.lit(0.0)).alias(name) for name, (num, den) in shares.items()]


def metrics_by_group(
    scored: DataFrame, groups: Sequence[str], label: str = "label", prediction: str = "prediction", score: str = "score"
) -> DataFrame:
    """The counts, binary metrics and exact ROC AUC of every group, all groups in one pass.

    One row per value of the ``groups`` columns, which must not be null:
    row_count, positives, predicted_positives, accuracy, precision, recall and
    roc_auc, each equal to what ``binary_metrics`` and ``roc_auc`` give on the
    group's own rows. A large group's scores are ranked by several tasks.
    """
    groups = list(groups)
    counts = _counts(scored, label, prediction, groups).select(
        *groups, F.col("n").alias("row_count"), (F.col("tp") + F.col("fn")).alias("positives"),
        (F.col("tp") + F.col("fp")).alias("predicted_positives"), *_ratios(),
    )
    ranked = sums_before(_per_score(scored, label, score, groups), groups, "score", ["neg"])
    wins = F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0))
    area = ranked.groupBy(*groups).agg(
        F.try_divide(wins, F.sum("pos").cast("double") * F.sum("neg")).alias("roc_auc")
    )
    return counts.join(area, groups, "left")


def hard_label_auc(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """AUC of 0/1 predictions: the mean of the true positive and true negative rates."""
    c = _counts(scored, label, prediction)
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    return c.select(
        F.when((pos > 0) & (neg > 0), (F.col("tp") / pos + F.col("tn") / neg) / 2).alias("hard_label_auc")
    )


def _per_score(scored: DataFrame, label: str, score: str, groups: Sequence[str] = ()) -> DataFrame:
    return (
        scored.where(F.col(score).isNotNull() & ~F.isnan(score))
        .groupBy(*groups, F.col(score).cast("double").alias("score"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    )


def _bucket_splits(values: DataFrame, column: str, buckets: int, relative_error: float) -> list[float]:
    """Strictly increasing bucket edges at approximate quantiles of ``column``.

    Every quantile value v is isolated in its own bucket [v, next float
    above v), so a heavily repeated value never shares a bucket with others.
    At most about 2 × ``buckets`` edges reach the driver.
    """
    probs = [i / buckets for i in range(1, buckets)]
    edges = values.approxQuantile(column, probs, relative_error) if probs else []
    points = sorted({v for v in edges if v is not None and math.isfinite(v)})
    splits = [-math.inf]
    for v in points:
        for edge in (v, math.nextafter(v, math.inf)):
            if edge > splits[-1]:
                splits.append(edge)
    if splits[-1] != math.inf:
        splits.append(math.inf)
    return splits


def _bucketed(values: DataFrame, column: str, splits: list[float]) -> DataFrame:
    if len(splits) < 3:
        return values.withColumn("_bucket", F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=column, outputCol="_bucket").transform(values)


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact area under the ROC curve: the share of positive-negative pairs ranked correctly, ties half.

    AUC = Σ over distinct scores of pos × (negatives scored lower + neg / 2),
    divided by positives × negatives; null when a class is absent.
    """
    per_score = _per_score(scored, label, score)
    splits = _bucket_splits(per_score, "score", buckets, 1.0 / (10 * buckets))
    bucketed = _bucketed(per_score, "score", splits)
    # One row per bucket: negatives in all lower buckets.
    offsets = bucketed.groupBy("_bucket").agg(F.sum("neg").alias("_bneg"))
    offsets = offsets.withColumn(
        "_offset",
        F.coalesce(F.sum("_bneg").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    within = Window.partitionBy("_bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    lower = (
        bucketed.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket")
        .withColumn("_lower", F.col("_offset") + F.coalesce(F.sum("neg").over(within), F.lit(0)))
    )
    totals = lower.agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("_lower") + F.col("neg") / 2.0)).alias("_wins"),
    )
    return totals.select(
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("roc_auc"),
    )


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """The full ROC curve: one point per distinct score, which flags all rows with that score or a higher one.

    Straight lines through the points enclose the exact area that ``roc_auc``
    gives. Rows below a score are summed up in ranges, so no task sorts all
    scores. A rate is null when no row has its class.
    """
    points = sums_before(_per_score(scored, label, score), [], "score", ["pos", "neg"])
    total = points.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("pos"), F.coalesce(F.sum("neg"), F.lit(0)).alias("neg")).first()
    caught, false = (F.lit(total[c]) - F.col(f"{c}_before") for c in ("pos", "neg"))
    return points.select(
        F.col("score").alias("threshold"),
        (caught + false).alias("flagged"),
        caught.alias("caught"),
        F.try_divide(caught, caught + false).alias("precision"),
        F.try_divide(caught, F.lit(total["pos"])).alias("true_positive_rate"),
        F.try_divide(false, F.lit(total["neg"])).alias("false_positive_rate"),
    )


def binned_roc_auc(
    scored: DataFrame, label: str = "label", score: str = "score", bins: int = 400, relative_error: float = 1e-4
) -> DataFrame:
    """Approximate ROC AUC from binned scores, without ranking all scores.

    Bin edges are approximate quantiles of the positives' scores, with each
    edge value in a bin of its own; pairs inside one bin count one half. A
    bin holds at most about (1/bins + 2·relative_error) of the positives apart
    from exact ties, so the error is at most half of that: 0.0014 by default.
    Positives and negatives are exact; null when a class is absent.
    """
    valid = scored.where(F.col(score).isNotNull() & ~F.isnan(score)).select(
        F.col(label).alias("_y"), F.col(score).cast("double").alias("_s")
    )
    splits = _bucket_splits(valid.where(F.col("_y") == 1), "_s", bins, relative_error)
    per_bin = _bucketed(valid, "_s", splits).groupBy("_bucket").agg(
        F.count_if(F.col("_y") == 1).alias("pos"), F.count_if(F.col("_y") == 0).alias("neg")
    )
    # At most about 2 × bins rows: a single ordered window is cheap here.
    lower = F.coalesce(F.sum("neg").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = per_bin.withColumn("_lower", lower).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("_lower") + F.col("neg") / 2.0)).alias("_wins"),
    )
    return totals.select(
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("roc_auc"),
    )
