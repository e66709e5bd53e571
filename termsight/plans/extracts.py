"""The extract step: the six student-record extracts and the relations they share.

Every extract is a lazy DataFrame over the raw tables for one ``as_of`` date.
Fixed lookups (calendar, glossary, majors) are broadcast after a size check;
tables that grow with the number of students are merge-joined, since their
files compress so well that Spark would broadcast millions of rows. Rows are
aggregated before they are shuffled wherever the result allows, so a hot
offering or student collapses map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsight.functions import (
    age_in_term,
    code_length_is_4,
    code_year,
    eligible_term_name,
    is_absent,
    is_fall_or_spring_code,
    is_full_time,
    is_regular_term,
    season,
    sql_contains,
    sql_equals,
    term_prefix,
    two_digit_year_bounds,
    week_number,
)
from termsight.operators import previous_value, restrict_to, running_ratio
from termsight.plans.params import DEFAULT_PARAMS, RunParams
from termsight.sources.tables import SourceTables


# ---------------------------------------------------------------------------
# Calendar
# ---------------------------------------------------------------------------


def eligible_terms(src: SourceTables, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Calendar terms whose enrollments define the cohort and the labels.

    Flex, quarter, eight-week and summer terms and the placeholder id 0 are
    excluded, and the start year must lie between ``first_year`` and the year
    of ``as_of``. ``term_index`` numbers the kept terms from 1 in code order.
    The calendar is a fixed lookup, so numbering it in one partition is cheap.
    """
    cal = src.term_calendar
    kept = cal.where(
        eligible_term_name("term_name")
        & (F.col("term_id") != F.lit(0))
        & F.year("start_date").between(params.first_year, params.as_of.year)
    )
    order = Window.orderBy("term_code", "term_id")
    return kept.select(
        "term_id", "term_code", "term_name", F.row_number().over(order).cast("int").alias("term_index")
    )


def term_code_parts(src: SourceTables) -> DataFrame:
    """Each calendar code split into prefix, year and season, with the extracts' regular-term flags."""
    cal = src.term_calendar
    return cal.select(
        "term_id",
        term_prefix("term_code").alias("prefix"),
        code_year("term_code").alias("code_year"),
        season("term_code").alias("season"),
        is_regular_term("term_code", "term_name").alias("is_regular"),
        is_fall_or_spring_code("term_code").alias("is_fall_or_spring"),
    )


def eligible_term_ids(src: SourceTables, params: RunParams) -> DataFrame:
    return src.small_or_plain("term_calendar", eligible_terms(src, params).select("term_id", "term_code"))


def regular_terms(src: SourceTables, fall_spring_only: bool = False) -> DataFrame:
    cal = src.lookup("term_calendar")
    cond = is_regular_term("term_code", "term_name")
    if fall_spring_only:
        cond = code_length_is_4("term_code") & is_fall_or_spring_code("term_code")
    return cal.where(cond)


def _student_ids(src: SourceTables) -> DataFrame:
    return src.student.select("student_uid", "student_id").hint("merge")


# ---------------------------------------------------------------------------
# Labels and cohort
# ---------------------------------------------------------------------------


def withdrawal_labels(src: SourceTables, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Per student and eligible term: 1 if any course grade is a withdrawal, else 0.

    The grade match follows the record system's collation ('W', 'w' and 'W '
    count; 'WF' and null do not). Labels are pre-aggregated per uid and term
    before the join to students, then pooled per student id, since two uids
    can share one id. The current term's label is incomplete: its grades are
    not final.
    """
    per_uid = (
        src.enrollment.select("student_uid", "term_id", "grade")
        .join(eligible_term_ids(src, params), "term_id")
        .groupBy("student_uid", "term_code")
        .agg(F.max(sql_equals("grade", "W").cast("int")).alias("target"))
    )
    return (
        per_uid.join(_student_ids(src), "student_uid")
        .groupBy("student_id", "term_code")
        .agg(F.max("target").cast("int").alias("target"))
    )


def _cohort_uids(src: SourceTables, params: RunParams) -> DataFrame:
    return (
        src.enrollment.select("student_uid", "term_id")
        .join(eligible_term_ids(src, params).select("term_id"), "term_id", "left_semi")
        .select("student_uid")
        .distinct()
    )


def student_cohort(src: SourceTables, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Distinct students enrolled in an eligible term, with demographics as stored.

    Inner joins: a student without a demographics row, or whose ethnic origin
    is null or not in the glossary, is left out. Two differing demographics
    rows, or two uids of one id, can give a student several rows.
    """
    glossary = src.lookup("glossary").select(
        F.col("glossary_id").alias("ethnic_origin_id"), F.col("display_text").alias("ethnicity")
    )
    demo = src.student_demographics.select("student_uid", "gender", "is_hispanic", "ethnic_origin_id")
    return (
        _cohort_uids(src, params)
        .join(_student_ids(src), "student_uid")
        .join(demo.hint("merge"), "student_uid")
        .join(glossary, "ethnic_origin_id")
        .select("student_id", "ethnicity", "gender", "is_hispanic")
        .distinct()
    )


def cohort_ids(src: SourceTables, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """The distinct student ids of the cohort, used to restrict every other extract."""
    return student_cohort(src, params).select("student_id").distinct()


COHORT_LOSS_REASONS = ("no_student", "no_demographics", "no_ethnicity", "kept")


def cohort_join_losses(src: SourceTables, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Students enrolled in an eligible term whom the cohort loses, by the first reason that applies."""
    spark = src.enrollment.sparkSession
    uids = _cohort_uids(src, params)
    students = src.student.select("student_uid").distinct().withColumn("_student", F.lit(1))
    glossary_ids = src.lookup("glossary").select(F.col("glossary_id").alias("ethnic_origin_id"), F.lit(1).alias("_known"))
    demo = (
        src.student_demographics.select("student_uid", "ethnic_origin_id")
        .join(glossary_ids, "ethnic_origin_id", "left")
        .groupBy("student_uid")
        .agg(F.max(F.coalesce("_known", F.lit(0))).alias("_ethnicity"))
    )
    reason = (
        F.when(F.col("_student").isNull(), "no_student")
        .when(F.col("_ethnicity").isNull(), "no_demographics")
        .when(F.col("_ethnicity") == 0, "no_ethnicity")
        .otherwise("kept")
    )
    counts = (
        uids.join(students, "student_uid", "left")
        .join(demo, "student_uid", "left")
        .groupBy(reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("students"))
    )
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(COHORT_LOSS_REASONS)], "reason string, _order int")
    return (
        F.broadcast(reasons)
        .join(counts, "reason", "left")
        .select("reason", F.coalesce("students", F.lit(0)).cast("long").alias("students"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


def label_rate_by_term(labels: DataFrame) -> DataFrame:
    """Withdrawal rate per term over the label table."""
    return labels.groupBy("term_code").agg(
        F.count(F.lit(1)).alias("students"),
        F.sum("target").cast("long").alias("withdrawals"),
        (F.sum("target") / F.count(F.lit(1))).alias("rate"),
    )


# ---------------------------------------------------------------------------
# Current term
# ---------------------------------------------------------------------------


def current_term_weeks(src: SourceTables, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Distinct week types and current week numbers of the current term's unfinished offerings."""
    as_of = F.lit(params.as_of)
    terms = src.lookup("term_calendar").where(sql_equals("term_name", params.current_term_name)).select("term_id")
    return (
        src.course_offering.where(F.col("end_date") >= as_of)
        .join(terms, "term_id", "left_semi")
        .select(
            F.substring("section", 1, 1).alias("week_type"),
            week_number(F.col("start_date"), as_of).alias("week_number"),
        )
        .distinct()
    )


# ---------------------------------------------------------------------------
# Course history
# ---------------------------------------------------------------------------


def course_history(src: SourceTables, params: RunParams = DEFAULT_PARAMS, cohort: DataFrame | None = None) -> DataFrame:
    """Cohort enrollments in fall and spring terms of any year, with age and full-time flag.

    Offerings must have a section and have started by ``as_of``. Every
    matching status row of the student and term joins, so two status rows
    double an enrollment; repeated rows stay. Rows with an age under 14 or
    none are dropped.
    """
    cohort = cohort if cohort is not None else cohort_ids(src, params)
    offering = src.course_offering.where(
        F.col("start_date").isNotNull() & (F.col("start_date") <= F.lit(params.as_of)) & F.col("section").isNotNull()
    ).select("offer_id", "department", "course_number", "section", "credits")
    offering = src.small_or_plain("course_offering", offering)
    terms = regular_terms(src, fall_spring_only=True).select("term_id", "term_code", "term_name")
    status = src.student_status.select("student_uid", "term_id", "load_status_id")
    load = src.lookup("glossary").select(F.col("glossary_id").alias("load_status_id"), F.col("display_text").alias("load_text"))
    students = src.student.select("student_uid", "student_id", "birth_date")
    rows = (
        src.enrollment.select("student_uid", "term_id", "offer_id", "grade")
        .join(offering, "offer_id")
        .join(terms, "term_id")
        .join(status.join(load, "load_status_id").hint("merge"), ["student_uid", "term_id"])
        .join(students.hint("merge"), "student_uid")
    )
    rows = restrict_to(rows, cohort.hint("merge"), "student_id")
    return rows.select(
        "term_name",
        "term_code",
        "student_id",
        "department",
        "course_number",
        "section",
        "credits",
        "grade",
        age_in_term("term_name", "birth_date").alias("age"),
        is_full_time("load_text").alias("is_full_time"),
    ).where(F.col("age") >= 14)


# ---------------------------------------------------------------------------
# Major history
# ---------------------------------------------------------------------------


def major_history(src: SourceTables, params: RunParams = DEFAULT_PARAMS, cohort: DataFrame | None = None) -> DataFrame:
    """Declared major and previous major per cohort student and term over the last ten years.

    Summers are included. Within a student, rows are ordered by term code
    and then major name; the previous major of the first row is its own. The
    lag runs before the distinct, so a term with two majors yields a change
    between them.
    """
    cohort = cohort if cohort is not None else cohort_ids(src, params)
    low, high = two_digit_year_bounds(params.as_of, params.major_years)
    terms = (
        regular_terms(src)
        .where(code_year("term_code").between(low, high) if low <= high else F.lit(False))
        .select("term_id", "term_code")
    )
    majors = src.lookup("major_minor").where(
        F.col("major_name").isNotNull() & (F.rtrim("major_name") != F.lit(""))
    ).select("major_id", F.col("major_name").alias("major"))
    rows = (
        src.student_status.select("status_id", "student_uid", "term_id")
        .join(terms, "term_id")
        .join(src.student_program.select("status_id", "major_id").hint("merge"), "status_id")
        .join(majors, "major_id")
        .join(_student_ids(src), "student_uid")
    )
    rows = restrict_to(rows.select("student_id", "term_code", "major"), cohort.hint("merge"), "student_id")
    with_prev = previous_value(
        rows, "student_id", [F.col("term_code"), F.col("major")], "major", "last_major", default=F.col("major")
    )
    return with_prev.select("student_id", "term_code", "major", "last_major").distinct()


# ---------------------------------------------------------------------------
# Attendance
# ---------------------------------------------------------------------------


def attendance_marks(src: SourceTables, params: RunParams = DEFAULT_PARAMS, cohort: DataFrame | None = None) -> DataFrame:
    """In-session attendance marks of cohort students with week number and absence flag.

    A mark is kept when its date lies between its offering's start and end,
    both included; weeks count Sunday boundaries from the offering's start.
    """
    cohort = cohort if cohort is not None else cohort_ids(src, params)
    return _marks(src, src.student_attendance, cohort).select(
        "student_id", "term_code", "offer_id", "attendance_date", "week_number", "is_absent"
    )


def offering_dates(src: SourceTables) -> DataFrame:
    dates = src.course_offering.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).select(
        "offer_id", F.col("start_date").alias("_start"), F.col("end_date").alias("_end")
    )
    return src.small_or_plain("course_offering", dates)


def _marks(src: SourceTables, attendance: DataFrame, cohort: DataFrame) -> DataFrame:
    offering = offering_dates(src)
    terms = regular_terms(src).select("term_id", "term_code")
    students = restrict_to(_student_ids(src), cohort.hint("merge"), "student_id")
    return (
        attendance.select("student_uid", "offer_id", "term_id", "attendance_date", "comment")
        .join(offering, "offer_id")
        .where(F.col("attendance_date").between(F.col("_start"), F.col("_end")))
        .join(terms, "term_id")
        .join(students.hint("merge"), "student_uid")
        .withColumn("week_number", week_number(F.col("_start"), F.col("attendance_date")))
        .withColumn("is_absent", is_absent("comment"))
    )


def attendance_history(src: SourceTables, params: RunParams = DEFAULT_PARAMS, cohort: DataFrame | None = None) -> DataFrame:
    """Running absence rate per cohort student, term and week, across all of the term's courses.

    Marks are first reduced to absent and total counts per uid, term and
    week; the reduction runs map-side, so an offering that holds a large share
    of all marks never reaches one task. The running sums then cover one row
    per week.
    """
    cohort = cohort if cohort is not None else cohort_ids(src, params)
    weekly_uid = (
        _in_session_marks(src)
        .groupBy("student_uid", "term_code", week_number(F.col("_start"), F.col("attendance_date")).alias("week_number"))
        .agg(F.sum(is_absent("comment")).alias("absent"), F.count(F.lit(1)).alias("marks"))
    )
    return running_absence(weekly_uid, src, cohort)


def _in_session_marks(src: SourceTables) -> DataFrame:
    """Attendance marks of regular terms between their offering's start and end, with that start as ``_start``."""
    return (
        src.student_attendance.join(offering_dates(src), "offer_id")
        .where(F.col("attendance_date").between(F.col("_start"), F.col("_end")))
        .join(regular_terms(src).select("term_id", "term_code"), "term_id")
    )


def attendance_as_known(src: SourceTables, params: RunParams = DEFAULT_PARAMS, cohort: DataFrame | None = None) -> DataFrame:
    """The attendance history with the absence rate as it stood when each week ended.

    A mark runs on two time axes: the week it is for and the week it was
    entered. It is known from the later of the two. Each group of equal marks
    is counted once in the week it is for and once in the week it became
    known, so both rates are running sums over the same weeks and no mark is
    joined to the weeks it covers. ``known_rate`` is null while no mark is
    known; ``late_marks`` counts the marks up to the week that were entered
    after it. A mark without an entry time counts as known in its own week.
    """
    cohort = cohort if cohort is not None else cohort_ids(src, params)
    marked = week_number(F.col("_start"), F.col("attendance_date"))
    entered = week_number(F.col("_start"), F.to_date("entered_at"))
    counts = (
        _in_session_marks(src)
        .groupBy("student_uid", "term_code", marked.alias("marked"), F.greatest(marked, entered).alias("known"))
        .agg(F.sum(is_absent("comment")).alias("absent"), F.count(F.lit(1)).alias("marks"))
    )
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("marked").alias("week_number"), "absent", "marks", none.alias("known_absent"), none.alias("known_marks")),
        F.struct(F.col("known").alias("week_number"), none.alias("absent"), none.alias("marks"),
                 F.col("absent").alias("known_absent"), F.col("marks").alias("known_marks")),
    )
    counted = ("absent", "marks", "known_absent", "known_marks")
    weekly = counts.select("student_uid", "term_code", F.inline(sides)).join(_student_ids(src), "student_uid")
    weekly = restrict_to(weekly, cohort.hint("merge"), "student_id").groupBy("student_id", "term_code", "week_number").agg(
        *(F.sum(c).alias(c) for c in counted)
    )
    so_far = Window.partitionBy("student_id", "term_code").orderBy("week_number")
    total = {c: F.sum(c).over(so_far) for c in counted}
    return weekly.select(
        "student_id",
        "term_code",
        "week_number",
        F.try_divide(total["absent"], total["marks"]).alias("absence_rate"),
        F.try_divide(total["known_absent"], total["known_marks"]).alias("known_rate"),
        (total["marks"] - total["known_marks"]).alias("late_marks"),
        F.col("marks").alias("_marks"),
    ).where(F.col("_marks") > 0).drop("_marks")


def running_absence(weekly_uid: DataFrame, src: SourceTables, cohort: DataFrame) -> DataFrame:
    """Turn per-uid weekly counts (``absent``, ``marks``) into running absence rates per student id."""
    weekly = restrict_to(weekly_uid.join(_student_ids(src), "student_uid"), cohort.hint("merge"), "student_id")
    weekly = weekly.groupBy("student_id", "term_code", "week_number").agg(
        F.sum("absent").alias("absent"), F.sum("marks").alias("marks")
    )
    rates = running_ratio(weekly, ["student_id", "term_code"], "week_number", "absent", "marks", "absence_rate")
    return rates.select("student_id", "term_code", "week_number", "absence_rate")


# ---------------------------------------------------------------------------
# GPA history
# ---------------------------------------------------------------------------


def gpa_history(
    src: SourceTables, params: RunParams = DEFAULT_PARAMS, cohort: DataFrame | None = None, ordered: bool = True
) -> DataFrame:
    """Previous cumulative GPA per cohort student and term, summers included.

    Within a student, rows are ordered by term code, then GPA with nulls
    first. The first row gets 0 and a null predecessor stays null. Every
    joined row is kept, so a repeated GPA row gets its own value. With
    ``ordered`` the rows come sorted by student and term.
    """
    cohort = cohort if cohort is not None else cohort_ids(src, params)
    terms = regular_terms(src).select("term_id", "term_code")
    rows = (
        src.cumulative_gpa.select("student_uid", "term_id", "cum_gpa")
        .join(terms, "term_id")
        .join(_student_ids(src), "student_uid")
    )
    rows = restrict_to(rows.select("student_id", "term_code", "cum_gpa"), cohort.hint("merge"), "student_id")
    w = Window.partitionBy("student_id").orderBy(F.col("term_code"), F.col("cum_gpa").asc_nulls_first())
    out = rows.select("student_id", "term_code", F.lag("cum_gpa", 1, 0.0).over(w).alias("last_cum_gpa"))
    return out.orderBy("student_id", "term_code") if ordered else out
