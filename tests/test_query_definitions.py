"""Every job with an exact result equals its plain-SQL definition, on the edge-case tables and a small scale."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from termsight.plans import queries as Q
from termsight.plans.sql_definitions import QUERY_SQL

# Moment statistics and correlations are computed with different algorithms
# by the two engines; they agree to about ten significant digits.
DIGITS = {"column_profile": 8, "correlations": 8}

FAST = [
    "eligible_terms",
    "term_code_parts",
    "withdrawal_labels",
    "student_cohort",
    "current_term_weeks",
    "course_history",
    "major_history",
    "attendance_marks",
    "attendance_history",
    "attendance_as_known",
    "planned_course_features",
    "course_drop_rate_features",
    "gpa_history",
    "cohort_join_losses",
    "label_rate_by_term",
    "course_history_flags",
    "feature_terms",
    "term_load",
    "prior_drop_rate",
    "prior_attempts",
    "repeat_rate",
    "plain_repeat_share",
    "major_term_features",
    "absence_at_week",
    "demographics_unknown",
    "feature_snapshot",
    "weekly_features_keep_all",
    "feature_join_losses",
]

SNAPSHOT_BASED = [
    "null_counts",
    "snapshot_overview",
    "column_profile",
    "numeric_histograms",
    "top_values",
    "correlations",
    "feature_shift",
    "snapshot_preview",
    "snapshot_duplicate_keys",
    "demographic_vocabulary",
    "train_only_vocabulary",
    "model_matrix",
    "temporal_split",
    "class_balance",
    "class_weight",
    "gpa_imputation",
    "confusion_matrix",
    "binary_metrics",
    "roc_auc",
    "hard_label_auc",
]

WRITTEN = ["ingest_source_tables", "extract_all", "weekly_feature_snapshot", "feature_snapshot_backfill",
           "extract_csv_round_trip"]


def test_every_definition_is_tested():
    assert set(QUERY_SQL) == set(FAST) | set(SNAPSHOT_BASED) | set(WRITTEN)


@pytest.mark.parametrize("name", FAST)
def test_extracts_and_features_on_edge_cases(spark, tables, duck, name):
    assert_same_rows(getattr(Q, name)(spark, tables["odd"]), duck("odd"), QUERY_SQL[name], DIGITS.get(name, 10))


@pytest.mark.parametrize("name", FAST)
def test_extracts_and_features_at_small_scale(spark, tables, duck, name):
    assert_same_rows(getattr(Q, name)(spark, tables["sf0.001"]), duck("sf0.001"), QUERY_SQL[name], DIGITS.get(name, 10))


@pytest.mark.parametrize("name", SNAPSHOT_BASED)
def test_snapshot_jobs_on_edge_cases(spark, tables, duck, name):
    assert_same_rows(getattr(Q, name)(spark, tables["odd"]), duck("odd"), QUERY_SQL[name], DIGITS.get(name, 10))


@pytest.mark.parametrize("name", WRITTEN)
def test_written_tables_on_edge_cases(spark, tables, duck, name):
    assert_same_rows(getattr(Q, name)(spark, tables["odd"]), duck("odd"), QUERY_SQL[name], DIGITS.get(name, 10))
