"""The feature step: the student-by-term feature table as of week N.

All history features are point-in-time: a term's value depends only on rows
of that term and earlier ones, never on later terms. Instead of rescanning
the history once per term, each feature is one aggregate and one window over
the whole history, with partitions of one row per period.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsight.functions import (
    code_year,
    course_key,
    is_developmental,
    is_feature_term,
    is_online,
    is_withdrawn,
    major_changed,
    season,
)
from termsight.operators import prior_ratio, restrict_to, running_record_counts
from termsight.plans.params import DEFAULT_PARAMS, RunParams
from termsight.sources.schemas import SNAPSHOT_COLUMNS

DEMOGRAPHIC_COLUMNS = ("ethnicity", "gender", "is_hispanic")


# ---------------------------------------------------------------------------
# Course features
# ---------------------------------------------------------------------------


def course_rows(course_history: DataFrame) -> DataFrame:
    """course_history with the course key and the exact developmental, online and withdrawn flags."""
    return course_history.select(
        "*",
        course_key("department", "course_number").alias("course"),
        is_developmental("course_number").alias("is_dev"),
        is_online("section").alias("is_online"),
        is_withdrawn("grade").alias("is_withdrawn"),
    )


def course_history_flags(course_history: DataFrame) -> DataFrame:
    """Per course_history row: the course key and the developmental, online and withdrawn flags."""
    return course_rows(course_history).select(
        "student_id", "term_code", "course", "grade", "is_dev", "is_online", "is_withdrawn"
    )


def feature_terms(course_history: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Sorted fall and spring codes from the first feature year on, numbered in code order.

    There is at most one row per calendar code, so numbering in one partition is cheap.
    """
    codes = course_history.select("term_code").distinct().where(is_feature_term("term_code", params.feature_first_year))
    return codes.select("term_code", F.row_number().over(Window.orderBy("term_code")).cast("int").alias("term_order"))


def _in_feature_terms(df: DataFrame, params: RunParams) -> DataFrame:
    return df.where(is_feature_term("term_code", params.feature_first_year))


def course_attempts(rows: DataFrame) -> DataFrame:
    """Per student, term and course: the rows ``n``, the strictly earlier attempts ``k``, and the
    course-load sums of those rows, over every term of the history.

    Rows are first reduced per (student, term, course), which spreads even a
    very active student over many tasks, and the reduced rows are then
    hash-partitioned by student once. Every later window and aggregate of the
    course features is keyed by student, so none of them shuffles again.
    """
    per_course = rows.groupBy("student_id", "term_code", "course").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_withdrawn").alias("w"),
        F.sum("credits").alias("credits"),
        F.max("is_full_time").alias("full"),
        F.max("age").alias("age"),
        F.sum("is_dev").alias("dev"),
        F.sum("is_online").alias("online"),
    ).repartition("student_id")
    # Window partitions group null courses together, so a null course matches the student's other null courses.
    earlier = Window.partitionBy("student_id", "course").orderBy("term_code").rowsBetween(Window.unboundedPreceding, -1)
    return per_course.withColumn("k", F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("long"))


def course_features(rows: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Per student and feature term: the course load, repeat rates and prior drop rate in one pass.

    * credits_attempted, is_full_time, age, developmental_courses, online_courses: the term's load.
    * repeat_rate = Σk / Σmax(k, 1) over the term's rows, k being earlier attempts of the same course.
    * plain_repeat_share: share of the term's rows with at least one earlier attempt.
    * prior_drop_rate: withdrawn share of all rows of strictly earlier terms (pre-2017 terms
      included); null for a student's first term.
    """
    attempts = course_attempts(rows)
    per_term = attempts.groupBy("student_id", "term_code").agg(
        F.sum("n").alias("_n"),
        F.sum("w").alias("_w"),
        F.coalesce(F.sum("credits"), F.lit(0.0)).alias("credits_attempted"),
        F.max("full").cast("int").alias("is_full_time"),
        F.max("age").cast("int").alias("age"),
        F.sum("dev").cast("long").alias("developmental_courses"),
        F.sum("online").cast("long").alias("online_courses"),
        (F.sum(F.col("n") * F.col("k")) / F.sum(F.col("n") * F.greatest(F.col("k"), F.lit(1)))).alias("repeat_rate"),
        (F.sum(F.when(F.col("k") >= 1, F.col("n")).otherwise(F.lit(0))) / F.sum("n")).alias("plain_repeat_share"),
    )
    rated = prior_ratio(per_term, "student_id", "term_code", "_w", "_n", "prior_drop_rate")
    return _in_feature_terms(rated, params).drop("_n", "_w")


TERM_LOAD_COLUMNS = (
    "student_id",
    "term_code",
    "credits_attempted",
    "is_full_time",
    "age",
    "developmental_courses",
    "online_courses",
)


def term_load(rows: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Per student and feature term: credits, full-time flag, age and developmental and online course counts."""
    return course_features(rows, params).select(*TERM_LOAD_COLUMNS)


def planned_course_features(course_history: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Per student and feature term: whether the student is new, developmental maths and English courses, and past withdrawals.

    ``withdrew_<k>_back`` looks at the k-th fall or spring semester before the
    term, whether or not the student was enrolled: 1 after a withdrawal, 0
    without one, null if the student has no course there. Semesters are
    numbered, so the look-back is a range of the student's own window; terms
    before the first feature year count.
    """
    rows = course_rows(course_history)
    department = {"math": "MATH", "english": "ENGL"}
    per_term = rows.groupBy("student_id", "term_code").agg(
        F.max("is_withdrawn").alias("_withdrew"),
        *(
            F.coalesce(F.sum(F.when(F.col("department") == code, F.col("is_dev"))), F.lit(0)).cast("long").alias(f"developmental_{name}_courses")
            for name, code in department.items()
        ),
    )
    semester = code_year("term_code") * 2 + (F.upper(season("term_code")) == "Q").cast("int")
    order = Window.partitionBy("student_id").orderBy("_semester")
    back = [F.max("_withdrew").over(order.rangeBetween(-k, -k)).cast("int").alias(f"withdrew_{k}_back") for k in (1, 2, 3)]
    first = F.min("term_code").over(Window.partitionBy("student_id"))
    looked_back = per_term.withColumn("_semester", semester).select(
        "student_id",
        "term_code",
        (F.col("term_code") == first).cast("int").alias("is_new_student"),
        *(f"developmental_{name}_courses" for name in department),
        *back,
    )
    return _in_feature_terms(looked_back, params)


def course_drop_rate_features(rows: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Per student and feature term: how often all students withdrew in earlier terms from the courses now taken.

    A course's rate is known per term from its own earlier terms, so rows are
    reduced to one per course and term before any is joined back.
    ``new_courses`` counts the rows of courses that no earlier term had, or
    without a course key; the mean and maximum leave them out.
    """
    taken = rows.groupBy("student_id", "term_code", "course").agg(F.count(F.lit(1)).alias("n"), F.sum("is_withdrawn").alias("w"))
    per_course = taken.where(F.col("course").isNotNull()).groupBy("course", "term_code").agg(F.sum("n").alias("_n"), F.sum("w").alias("_w"))
    rates = prior_ratio(per_course, "course", "term_code", "_w", "_n", "_rate").select("course", "term_code", "_rate")
    rated = _in_feature_terms(taken, params).join(rates, ["course", "term_code"], "left")
    known = F.when(F.col("_rate").isNotNull(), F.col("n"))
    return rated.groupBy("student_id", "term_code").agg(
        F.try_divide(F.sum(known * F.col("_rate")), F.sum(known)).alias("mean_course_drop_rate"),
        F.max("_rate").alias("max_course_drop_rate"),
        F.sum(F.when(F.col("_rate").isNull(), F.col("n")).otherwise(0)).alias("new_courses"),
    )


def prior_drop_rate(rows: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Share of withdrawn rows among all of the student's course rows in strictly earlier terms.

    Rows are pooled over the whole history, including terms before the first
    feature year. A student's first term has no earlier row and no output.
    """
    return (
        course_features(rows, params)
        .where(F.col("prior_drop_rate").isNotNull())
        .select("student_id", "term_code", "prior_drop_rate")
    )


def repeat_rate(rows: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Share of current courses repeating earlier attempts, each earlier attempt counted: Σk / Σmax(k, 1)."""
    return course_features(rows, params).select("student_id", "term_code", "repeat_rate")


def plain_repeat_share(rows: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Plain share of current course rows taken at least once before."""
    return course_features(rows, params).select("student_id", "term_code", "plain_repeat_share")


def prior_attempts(rows: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Per current course row of a feature term: earlier rows of the same student and course.

    One output row per input row: each (student, term, course) count is
    expanded back to its ``n`` rows.
    """
    attempts = _in_feature_terms(course_attempts(rows), params)
    return attempts.select(
        "student_id",
        "term_code",
        "course",
        F.col("k").alias("prior_attempts"),
        F.explode(F.array_repeat(F.lit(True), F.col("n").cast("int"))).alias("_row"),
    ).drop("_row")


# ---------------------------------------------------------------------------
# Major features
# ---------------------------------------------------------------------------


def major_term_features(
    major_history: DataFrame, terms: DataFrame | None = None, params: RunParams = DEFAULT_PARAMS
) -> DataFrame:
    """Per student and feature term: major change flag, and major records and distinct majors to date.

    ``major_records`` counts rows, so it grows every term even without a
    change; ``distinct_majors`` compares names exactly. A term with two
    majors can give two rows that differ only in the change flag. All steps
    are keyed by student, after one hash partitioning by student.

    ``terms`` lists the feature terms (those with course rows). Without it the
    rows are kept for every code that passes the feature-term rule, which is
    enough when the result is joined to the course features anyway, and
    spares a second pass over the course history.
    """
    flagged = major_history.repartition("student_id").withColumn(
        "major_changed", major_changed("major", "last_major")
    )
    counts = running_record_counts(
        flagged,
        "student_id",
        "term_code",
        "major",
        keys=["major_changed"],
        records="major_records",
        distinct="distinct_majors",
    )
    columns = ["student_id", "term_code", "major_changed", "major_records", "distinct_majors"]
    if terms is None:
        return _in_feature_terms(counts, params).select(*columns)
    # Feature terms are distinct calendar codes, so they are bounded by the (fixed) calendar.
    return restrict_to(counts, F.broadcast(terms.select("term_code")), "term_code").select(*columns)


# ---------------------------------------------------------------------------
# Attendance and demographics
# ---------------------------------------------------------------------------


def absence_at_week(attendance_history: DataFrame, week: int) -> DataFrame:
    """The running absence rate at exactly week ``week``; no mark that week means no row."""
    return attendance_history.where(F.col("week_number") == F.lit(week)).select(
        "student_id", "term_code", "absence_rate"
    )


def demographics_unknown(cohort: DataFrame) -> DataFrame:
    """The cohort with missing demographic values replaced by 'unknown'; odd values stay as stored."""
    return cohort.select(
        "student_id", *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in DEMOGRAPHIC_COLUMNS]
    )


# ---------------------------------------------------------------------------
# Assembly
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class FeatureParts:
    """The feature groups that the week-N table joins, each keyed by student and term.

    ``courses`` holds the course load, the repeat rates and the prior drop
    rate (null for a first term) of every student-term with courses.
    """

    courses: DataFrame
    major_term_features: DataFrame
    gpa_history: DataFrame
    absence_at_week: DataFrame
    withdrawal_labels: DataFrame
    demographics: DataFrame


def feature_parts(extracts: dict[str, DataFrame], params: RunParams = DEFAULT_PARAMS) -> FeatureParts:
    """Build every feature group from the six extracts (keyed by extract name)."""
    rows = course_rows(extracts["course_history"])
    # The major rows are joined to the course features, which hold only terms
    # with course rows, so the feature-term rule is the only restriction needed.
    return FeatureParts(
        courses=course_features(rows, params),
        major_term_features=major_term_features(extracts["major_history"], None, params),
        gpa_history=extracts["gpa_history"].select("student_id", "term_code", "last_cum_gpa"),
        absence_at_week=absence_at_week(extracts["attendance_history"], params.week),
        withdrawal_labels=extracts["withdrawal_labels"].select("student_id", "term_code", "target"),
        demographics=demographics_unknown(extracts["student_cohort"]),
    )


def feature_table(parts: FeatureParts, keep_all: bool = False) -> DataFrame:
    """The week-N feature table in snapshot column order.

    By default every part is inner-joined, so a student-term lacking any part
    is dropped (first terms, terms without a mark in week N). With
    ``keep_all`` the parts are left-joined to the course load instead and
    missing groups stay null. Several matching rows multiply; exact duplicate
    rows are then removed, so student and term is not a unique key.

    Parts are merge-joined: their files are so well compressed that Spark would broadcast millions of rows.
    """
    how = "left" if keep_all else "inner"
    keys = ["student_id", "term_code"]
    courses = parts.courses.drop("plain_repeat_share")
    joined = courses if keep_all else courses.where(F.col("prior_drop_rate").isNotNull())
    for part in (parts.major_term_features, parts.gpa_history, parts.absence_at_week, parts.withdrawal_labels):
        joined = joined.join(part.hint("merge"), keys, how)
    joined = joined.join(parts.demographics.hint("merge"), "student_id", how)
    return joined.select(*SNAPSHOT_COLUMNS).distinct()


def feature_join_losses(parts: FeatureParts, terms: DataFrame) -> DataFrame:
    """Per feature term, distinct students surviving each successive inner join of the feature table.

    Each part is reduced to its distinct (student, term) keys and flagged;
    one outer-join chain then counts survivors per step in one aggregate.
    """
    keys = ["student_id", "term_code"]
    steps = [
        ("with_prior", parts.courses.where(F.col("prior_drop_rate").isNotNull())),
        ("with_major", parts.major_term_features),
        ("with_gpa", parts.gpa_history),
        ("with_absence", parts.absence_at_week),
        ("with_label", parts.withdrawal_labels),
    ]
    flagged = parts.courses.select(*keys).distinct()
    for name, part in steps:
        flagged = flagged.join(part.select(*keys).distinct().withColumn(name, F.lit(True)), keys, "left")
    survive = F.lit(True)
    counts = []
    for name, _ in steps:
        survive = survive & F.coalesce(F.col(name), F.lit(False))
        counts.append(F.count_if(survive).alias(name))
    per_term = flagged.groupBy("term_code").agg(F.count(F.lit(1)).alias("with_courses"), *counts)
    names = ["with_courses", *[n for n, _ in steps]]
    return (
        F.broadcast(terms.select("term_code"))
        .join(per_term, "term_code", "left")
        .select("term_code", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names])
    )
