"""Reruns that find no rows, and statistics of columns without spread."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termsight.plans.metrics import roc_auc
from termsight.plans.profile import correlations, numeric_histograms
from termsight.sources.files import read_snapshot_store, write_snapshot


def test_a_week_rewritten_without_rows_is_empty_and_others_stay(spark, scratch):
    store = f"{scratch}/store"
    rows = spark.createDataFrame([(w, 10 * w) for w in (2, 3, 4)], "week_number int, value long")
    write_snapshot(rows, store)
    nothing = rows.where("value < 0")
    schema = rows.drop("week_number").schema
    write_snapshot(nothing.drop("week_number"), store, 3)
    assert {r.week_number for r in read_snapshot_store(spark, store, schema).collect()} == {2, 4}
    write_snapshot(rows.where("week_number = 2").withColumn("value", F.lit(5).cast("long")), store, weeks=[2, 4])
    assert [tuple(r) for r in read_snapshot_store(spark, store, schema).collect()] == [(2, 5)]


def test_correlations_with_ties_and_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 2.0, 7.0), (3.0, 9.0, 7.0), (None, 1.0, 7.0)], "a double, b double, c double")
    found = {(r.method, r.column_a, r.column_b): r.correlation for r in correlations(df, ["a", "b", "c"]).collect()}
    assert found["pearson", "a", "b"] == pytest.approx(0.8660254)
    assert found["spearman", "a", "b"] == pytest.approx(0.8660254)
    assert found["pearson", "a", "c"] is None and found["spearman", "b", "c"] is None
    single = correlations(df.limit(1), ["a", "b"]).collect()
    assert all(r.correlation is None for r in single)


def test_histogram_counts_every_value(spark):
    low, high = 0.1, 0.1 + 50 * 2.0**-56
    df = spark.createDataFrame([(low,), (high,), (high - 2.0**-56,), (0.7,), (0.7 - 2.0**-53,)], "credits double")
    assert numeric_histograms(df, ["credits"]).agg(F.sum("row_count")).first()[0] == 5


def test_auc_of_two_rows(spark):
    df = spark.createDataFrame([(0, 0.2), (1, 0.9)], "label int, score double")
    assert roc_auc(df).first()["roc_auc"] == 1.0
