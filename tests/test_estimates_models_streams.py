"""Jobs without an exact SQL statement: approximate estimators against brute force, the
boosted-tree step on held-out terms, and the label stream against the batch labels."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import D, sources
from termsight.plans import extracts as X
from termsight.plans import metrics as MT
from termsight.plans import profile as PR
from termsight.plans import queries as Q
from termsight.streaming.labels import current_labels, read_enrollment_stream, start_label_stream


def _brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _scored(spark, rows):
    return spark.createDataFrame(rows, "label int, score double")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_auc_equals_pair_count(spark, seed):
    rng = random.Random(seed)
    # Scores rounded to one decimal give many ties; a few null and NaN scores are skipped.
    rows = [(rng.randint(0, 1), round(rng.random(), 1)) for _ in range(300)]
    rows += [(1, None), (0, float("nan"))]
    got = MT.roc_auc(_scored(spark, rows), buckets=4).first()
    kept = [(y, s) for y, s in rows if s is not None and not math.isnan(s)]
    assert got["roc_auc"] == pytest.approx(_brute_auc(*zip(*kept)), abs=1e-12)
    assert got["positives"] + got["negatives"] == len(kept)


def test_auc_is_null_with_one_class(spark):
    rows = [(1, 0.2), (1, 0.9)]
    assert MT.roc_auc(_scored(spark, rows)).first()["roc_auc"] is None
    assert MT.binned_roc_auc(_scored(spark, rows)).first()["roc_auc"] is None


@pytest.mark.parametrize("seed", [4, 5])
def test_binned_auc_within_its_bound(spark, seed):
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 2, 5000)
    scores = rng.normal(labels * 0.8, 1.0)
    # A heavily repeated score, which must not widen any bin.
    scores[:700] = 0.25
    rows = [(int(y), float(s)) for y, s in zip(labels, scores)]
    exact = MT.roc_auc(_scored(spark, rows)).first()["roc_auc"]
    binned = MT.binned_roc_auc(_scored(spark, rows), bins=400).first()["roc_auc"]
    assert abs(binned - exact) <= 0.0014


def test_approx_quantiles_hit_their_rank(spark):
    rng = np.random.default_rng(9)
    values = np.concatenate([rng.exponential(3.0, 4000), np.full(500, 1.0)])
    rows = [(float(v), int(v) % 5) for v in values] + [(None, None), (float("nan"), 2)]
    df = spark.createDataFrame(rows, "x double, y int")
    got = {r["column_name"]: r for r in PR.approx_quantiles(df, ("x", "y"), accuracy=10000).collect()}
    for column, data in (("x", values), ("y", np.array([int(v) % 5 for v in values] + [2]))):
        ordered = np.sort(data)
        n = len(ordered)
        for q, name in zip(PR.QUANTILES, PR.QUANTILE_NAMES):
            value = got[column][name]
            low = np.searchsorted(ordered, value, side="left")
            high = np.searchsorted(ordered, value, side="right")
            target = q * n
            # The returned value occupies ranks [low, high); the wanted rank is within n/accuracy of them.
            assert low - n / 10000 - 1 <= target <= high + n / 10000 + 1


def test_label_stream_equals_batch_labels_after_restart(spark, scratch):
    # Made-up students: uids 1 and 4 share student id 10; uid 3 only has a summer term.
    src = sources(
        spark,
        student=[(1, 10, D(2000, 1, 1)), (2, 20, D(2001, 1, 1)), (3, 30, D(2002, 1, 1)), (4, 10, D(2000, 1, 1))],
        enrollment=[
            (1, 106, 5, "A"), (1, 106, 6, "W"), (2, 107, 7, None), (2, 105, 8, "w"),
            (3, 104, 9, "W"), (4, 105, 9, "W"), (4, 201, 9, "W"), (2, 105, 10, "WF"),
        ],
    )
    rows = src.enrollment.collect()
    folder, changelog, checkpoint = f"{scratch}/in", f"{scratch}/changelog", f"{scratch}/checkpoint"
    schema = src.enrollment.schema
    for part in (rows[:3], rows[3:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
        start_label_stream(read_enrollment_stream(spark, folder), src, changelog, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in current_labels(spark, changelog, src).collect())
    want = sorted(tuple(r) for r in X.withdrawal_labels(src).select("student_id", "term_code", "target").collect())
    assert got == want
    assert (10, "B22Q", 1) in got and (20, "B22Q", 1) in got and (20, "B23Q", 0) in got


@pytest.fixture(scope="module")
def validation_scores(spark, tables):
    return Q.fit_default_model(spark, tables["sf0.01"]).cache()


def test_default_model_beats_chance_on_the_held_out_term(validation_scores):
    scored = validation_scores.select(F.col("target").alias("label"), F.col("probability").alias("score"))
    auc = MT.roc_auc(scored).first()["roc_auc"]
    assert validation_scores.where(F.col("term_code") != "B23C").count() == 0
    assert auc > 0.6


def test_default_model_is_reproducible(spark, tables, validation_scores):
    again = Q.fit_default_model(spark, tables["sf0.01"])
    keys = ["student_id", "term_code", "target"]
    a = sorted(tuple(r) for r in validation_scores.select(*keys, "probability").collect())
    b = sorted(tuple(r) for r in again.select(*keys, "probability").collect())
    assert a == b


def test_interpolated_quantiles_equal_sorting(spark):
    rng = np.random.default_rng(11)
    # Continuous values, a value repeated a third of the time, and a tiny column.
    big = np.concatenate([rng.normal(0, 5, 4000), np.full(2000, 2.5)])
    rows = [("big", float(v)) for v in big] + [("tiny", 7.0), ("pair", 1.0), ("pair", 4.0)]
    long = spark.createDataFrame(rows, "column_name string, value double")
    got = {r["column_name"]: r["_q"] for r in PR.interpolated_quantiles(long).collect()}
    for name, data in (("big", big), ("tiny", np.array([7.0])), ("pair", np.array([1.0, 4.0]))):
        want = np.quantile(data, PR.QUANTILES, method="linear")
        assert got[name] == pytest.approx(list(want), abs=1e-9)


def test_prediction_csv_round_trip(spark, scratch):
    from termsight.plans import modeling as ML
    from termsight.sources.files import read_csv

    # A made-up prediction table with two indicators and a missing feature value.
    predictions = spark.createDataFrame(
        [(10, "B23Q", 1, 0.1234567890123, [1, 0], 0.71, 1), (11, "B23Q", 0, None, [0, 1], 0.2, 0)],
        "student_id long, term_code string, target int, repeat_rate double, indicators array<int>, "
        "probability double, prediction int",
    )
    entries = [("gender", "M"), ("ethnicity", "Asian")]
    written = ML.write_predictions_csv(predictions, entries, f"{scratch}/p")
    assert written.columns == ["student_id", "term_code", "target", "repeat_rate", "gender_M", "ethnicity_Asian",
                               "probability", "prediction"]
    back = read_csv(spark, f"{scratch}/p", written.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in written.collect())
