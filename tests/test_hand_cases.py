"""Hand-worked cases: small made-up tables whose expected values are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import sources
from termsight.functions import (
    age_in_term,
    code_year,
    course_key,
    is_absent,
    is_developmental,
    is_fall_or_spring_code,
    is_online,
    is_regular_term,
    is_withdrawn,
    season,
    term_prefix,
    week_number,
)
from termsight.plans import extracts as X
from termsight.plans import features as FT
from termsight.plans import metrics as MT
from termsight.plans import model_prep as MP

D = dt.date
HISTORY_COLUMNS = "term_name string, term_code string, student_id long, department string, course_number string, " \
    "section string, credits double, grade string, age int, is_full_time int"


def course_history(spark, rows):
    return spark.createDataFrame(rows, HISTORY_COLUMNS)


def row(term, dept, number, grade, credits=3.0, student=1, section="001"):
    return (f"Term {term}", term, student, dept, number, section, credits, grade, 20, 1)


def as_dict(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_drop_and_repeat_rates_pool_earlier_rows(spark):
    rows = FT.course_rows(course_history(spark, [
        row("B22C", "MATH", "0301", "W"), row("B22C", "ENGL", "1301", "A"),
        row("B22Q", "MATH", "0301", "W"),
        row("B23C", "MATH", "0301", "B"), row("B23C", "HIST", "1301", "A"),
    ]))
    feats = FT.course_features(rows)
    drop = as_dict(feats, ["term_code"], "prior_drop_rate")
    assert drop[("B22C",)] is None
    assert drop[("B22Q",)] == pytest.approx(1 / 2)
    assert drop[("B23C",)] == pytest.approx(2 / 3)
    repeat = as_dict(feats, ["term_code"], "repeat_rate")
    assert repeat[("B22Q",)] == pytest.approx(1.0)
    assert repeat[("B23C",)] == pytest.approx(2 / 3)
    assert as_dict(feats, ["term_code"], "plain_repeat_share")[("B23C",)] == pytest.approx(1 / 2)
    assert {r["term_code"] for r in FT.prior_drop_rate(rows).collect()} == {"B22Q", "B23C"}


def test_history_before_the_first_feature_year_counts(spark):
    rows = FT.course_rows(course_history(spark, [row("B16Q", "MATH", "1314", "W"), row("B17C", "MATH", "1324", "A")]))
    out = FT.prior_drop_rate(rows).collect()
    assert [(r["term_code"], r["prior_drop_rate"]) for r in out] == [("B17C", 1.0)]


def test_null_courses_match_each_other(spark):
    rows = FT.course_rows(course_history(spark, [row("B22C", None, "1301", "A"), row("B22Q", "ENGL", None, "A")]))
    attempts = FT.prior_attempts(rows).collect()
    assert [(r["term_code"], r["course"], r["prior_attempts"]) for r in sorted(attempts, key=lambda r: r["term_code"])] \
        == [("B22C", None, 0), ("B22Q", None, 1)]


def test_all_null_credits_sum_to_zero(spark):
    rows = FT.course_rows(course_history(spark, [row("B22C", "MATH", "1314", "A", credits=None)] * 2))
    assert FT.term_load(rows).first()["credits_attempted"] == 0.0


def test_major_change_and_counts(spark):
    src = sources(
        spark,
        student=[(1, 10, D(2000, 1, 1))],
        student_status=[(11, 1, 103, 3301), (12, 1, 105, 3301), (13, 1, 106, 3301)],
        student_program=[(11, 1), (12, 1), (13, 1), (13, 2)],
        major_minor=[(1, "Art", None), (2, "Biology", None)],
    )
    cohort = spark.createDataFrame([(10,)], "student_id long")
    history = X.major_history(src, cohort=cohort)
    terms = spark.createDataFrame([("B22C",), ("B22Q",), ("B23C",)], "term_code string")
    got = sorted(
        (r["term_code"], r["major_changed"], r["major_records"], r["distinct_majors"])
        for r in FT.major_term_features(history, terms).collect()
    )
    assert got == [("B22C", 0, 1, 1), ("B22Q", 0, 2, 1), ("B23C", 0, 4, 2), ("B23C", 1, 4, 2)]


def test_blank_major_names_are_dropped(spark):
    src = sources(
        spark,
        student=[(1, 10, D(2000, 1, 1))],
        student_status=[(11, 1, 103, 3301)],
        student_program=[(11, 1), (11, 2), (11, 3), (11, 4)],
        major_minor=[(1, "", None), (2, "   ", None), (3, None, None), (4, "Art", None)],
    )
    cohort = spark.createDataFrame([(10,)], "student_id long")
    assert [r["major"] for r in X.major_history(src, cohort=cohort).collect()] == ["Art"]


def test_previous_gpa(spark):
    src = sources(
        spark,
        student=[(1, 10, D(2000, 1, 1))],
        cumulative_gpa=[(1, 103, 3.5, 3.0), (1, 105, None, None), (1, 106, 2.0, 2.5)],
    )
    cohort = spark.createDataFrame([(10,)], "student_id long")
    got = [(r["term_code"], r["last_cum_gpa"]) for r in X.gpa_history(src, cohort=cohort).collect()]
    assert got == [("B22C", 0.0), ("B22Q", 3.0), ("B23C", None)]


def test_week_numbers_cross_sundays(spark):
    df = spark.createDataFrame([(D(2023, 8, 26), d) for d in (D(2023, 8, 26), D(2023, 8, 27), D(2023, 9, 2))],
                               "s date, d date")
    assert [r[0] for r in df.select(week_number("s", "d")).collect()] == [1, 2, 2]


def test_running_absence_and_in_session_marks(spark):
    start, end = D(2023, 8, 26), D(2023, 12, 15)
    src = sources(
        spark,
        student=[(1, 10, D(2000, 1, 1))],
        course_offering=[(5, 107, "MATH", "1314", "001", 3.0, start, end)],
        student_attendance=[
            (1, 5, 107, D(2023, 8, 25), "Absent", dt.datetime(2023, 8, 25)),
            (1, 5, 107, D(2023, 8, 26), "Absent", dt.datetime(2023, 8, 26)),
            (1, 5, 107, D(2023, 8, 26), None, dt.datetime(2023, 8, 26)),
            (1, 5, 107, D(2023, 8, 28), "Present", dt.datetime(2023, 8, 28)),
            (1, 5, 107, D(2023, 9, 12), "ABS-excused", dt.datetime(2023, 9, 12)),
            (1, 5, 107, D(2023, 12, 15), "Present", dt.datetime(2023, 12, 15)),
            (1, 5, 107, D(2023, 12, 16), "Absent", dt.datetime(2023, 12, 16)),
        ],
    )
    cohort = spark.createDataFrame([(10,)], "student_id long")
    marks = X.attendance_marks(src, cohort=cohort).collect()
    assert sorted(r["attendance_date"] for r in marks)[0] == start
    assert max(r["attendance_date"] for r in marks) == end
    rates = {r["week_number"]: r["absence_rate"] for r in X.attendance_history(src, cohort=cohort).collect()}
    assert rates[1] == pytest.approx(1 / 2)
    assert rates[2] == pytest.approx(1 / 3)
    assert 3 not in rates
    assert rates[4] == pytest.approx(1 / 2)
    assert {r["absence_rate"] for r in FT.absence_at_week(X.attendance_history(src, cohort=cohort), 3).collect()} == set()


def test_eligible_terms_exclude_odd_names_and_old_years(spark):
    src = sources(spark)
    codes = {r["term_code"] for r in X.eligible_terms(src).collect()}
    assert codes == {"B17C", "B22C", "B22Q", "B23C", "B23Q"}


def test_minimum_age(spark):
    src = sources(
        spark,
        student=[(1, 10, D(2009, 5, 1)), (2, 20, D(2008, 5, 1)), (3, 30, None)],
        student_demographics=[(u, "F", "N", 2101) for u in (1, 2, 3)],
        course_offering=[(5, 106, "MATH", "1314", "001", 3.0, D(2023, 1, 16), D(2023, 5, 5))],
        enrollment=[(u, 106, 5, "A") for u in (1, 2, 3)],
        student_status=[(u * 100, u, 106, 3301) for u in (1, 2, 3)],
    )
    got = sorted((r["student_id"], r["age"]) for r in X.course_history(src).collect())
    assert got == [(10, 14), (20, 15)]


def test_flags_are_exact(spark):
    df = spark.createDataFrame(
        [("0120", "NT1", "W"), ("1342", "nt1", "w"), (None, None, None), ("0305", "HY1", "W ")],
        "n string, s string, g string",
    )
    got = df.select(is_developmental("n"), is_online("s"), is_withdrawn("g")).collect()
    assert [tuple(r) for r in got] == [(1, 1, 1), (0, 0, 0), (0, 0, 0), (1, 0, 0)]
    assert df.select(course_key(F.lit("MATH"), "n")).collect()[2][0] is None


def test_lowercase_withdrawal_counts_for_the_label_only(spark):
    src = sources(
        spark,
        student=[(1, 10, D(2000, 1, 1))],
        enrollment=[(1, 106, 5, "w"), (1, 105, 6, "WF"), (1, 103, 7, " W")],
    )
    labels = {r["term_code"]: r["target"] for r in X.withdrawal_labels(src).collect()}
    assert labels == {"B23C": 1, "B22Q": 0, "B22C": 0}


def test_absence_comment_matching(spark):
    df = spark.createDataFrame([("Absent",), ("ABS",), ("Excused absence",), ("Present",), (None,), ("",)], "c string")
    assert [r[0] for r in df.select(is_absent("c")).collect()] == [1, 1, 1, 0, 0, 0]


def test_term_code_parts(spark):
    df = spark.createDataFrame(
        [("B23Q", "Fall 2023"), ("B23R", "Fall 8WK 2023"), ("B2XQ", "Odd"), ("B23Q  ", "Fall 2023"), (None, None)],
        "c string, n string",
    )
    got = df.select(term_prefix("c"), code_year("c"), season("c"), is_regular_term("c", "n"),
                    is_fall_or_spring_code("c")).collect()
    assert [tuple(r) for r in got] == [
        ("B", 23, "Q", True, True),
        ("B", 23, "R", False, False),
        ("B", None, "Q", True, True),
        ("B", 23, "Q", True, True),
        (None, None, None, False, False),
    ]


def test_age_ignores_birthdays(spark):
    df = spark.createDataFrame([("Fall 2023", D(2005, 12, 31)), ("No Term", D(2005, 1, 1))], "n string, b date")
    assert [r[0] for r in df.select(age_in_term("n", "b")).collect()] == [18, None]


def test_vocabulary_drops_the_first_category(spark):
    cohort = spark.createDataFrame([(1, "White", "F", "N"), (2, "White", "M", "N"), (3, "White", None, "N")],
                                   "student_id long, ethnicity string, gender string, is_hispanic string")
    vocab = MP.vocabulary(FT.demographics_unknown(cohort))
    kept = [r["indicator"] for r in vocab.where("kept").collect()]
    assert kept == ["gender_M", "gender_unknown"]


def test_metrics_on_a_worked_example(spark):
    scored = spark.createDataFrame(
        [(1, 0.9), (1, 0.6), (1, 0.3), (0, 0.6), (0, 0.1)], "label int, score double"
    ).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    cells = {(r["label"], r["predicted"]): r["row_count"] for r in MT.confusion_matrix(scored).collect()}
    assert cells == {(1, 1): 2, (1, 0): 1, (0, 1): 1, (0, 0): 1}
    m = MT.binary_metrics(scored).first()
    assert (m["accuracy"], m["precision"], m["recall"]) == pytest.approx((0.6, 2 / 3, 2 / 3))
    assert MT.roc_auc(scored).first()["roc_auc"] == pytest.approx(0.75)
    assert MT.binned_roc_auc(scored).first()["roc_auc"] == pytest.approx(0.75, abs=0.005)
    assert MT.hard_label_auc(scored).first()["hard_label_auc"] == pytest.approx(7 / 12)
    split = scored.select(F.col("label").alias("target"), F.lit("train").alias("split"))
    balance = MP.class_balance(split).first()
    assert balance["baseline_accuracy"] == pytest.approx(0.4)
    assert MP.class_weight(split).first()["weight"] == pytest.approx(2 / 3)


def test_metrics_with_one_class(spark):
    scored = spark.createDataFrame([(1, 0.9, 1), (1, 0.2, 0)], "label int, score double, prediction int")
    assert MT.roc_auc(scored).first()["roc_auc"] is None
    assert MT.binned_roc_auc(scored).first()["roc_auc"] is None
    assert MT.hard_label_auc(scored).first()["hard_label_auc"] is None
    shares = {(r["label"], r["predicted"]): r["share"] for r in MT.confusion_matrix(scored).collect()}
    assert shares[(0, 0)] is None and shares[(1, 1)] == pytest.approx(0.5)
