"""Plain-SQL definitions of what the jobs return, for testing the Spark plans.

Each ``*_SQL`` constant is DuckDB SQL over the raw tables registered as views
under their own names, with the default run parameters written in (as_of
2023-10-01, first year 2017, week 3). They are written independently of the
Spark plans: running totals and earlier-term shares are inequality
self-joins, not windows, so a window-frame mistake in a plan shows up as a
difference.

Weeks are Sunday-to-Saturday: days since 1970-01-01 plus 4, divided by 7 and
floored, give the week; 1970-01-01 was a Thursday.
"""

from __future__ import annotations

_WEEK = "(floor((date_diff('day', DATE '1970-01-01', {d}) + 4) / 7.0))"


def _week_number(start: str, day: str) -> str:
    return f"CAST({_WEEK.format(d=day)} - {_WEEK.format(d=start)} + 1 AS INTEGER)"


# Shared relations -----------------------------------------------------------

TERMS_CTE = """
terms AS (
    SELECT term_id, term_code, term_name
    FROM term_calendar
    WHERE term_name IS NOT NULL
      AND term_name NOT ILIKE '%flx%'
      AND term_name NOT ILIKE '%qtr%'
      AND term_name NOT ILIKE '%wk%'
      AND term_name NOT ILIKE 'summer%'
      AND term_id <> 0
      AND year(start_date) BETWEEN 2017 AND 2023
)"""

SIDS_CTE = """
sids AS (
    SELECT DISTINCT s.student_id, g.display_text AS ethnicity, sd.gender, sd.is_hispanic
    FROM enrollment e
    JOIN student s ON e.student_uid = s.student_uid
    JOIN student_demographics sd ON s.student_uid = sd.student_uid
    JOIN glossary g ON sd.ethnic_origin_id = g.glossary_id
    WHERE e.term_id IN (SELECT term_id FROM terms)
)"""

LABELS_CTE = """
labels AS (
    SELECT s.student_id, tc.term_code,
           CAST(max(CASE WHEN upper(rtrim(e.grade)) = 'W' THEN 1 ELSE 0 END) AS INTEGER) AS target
    FROM enrollment e
    JOIN term_calendar tc ON e.term_id = tc.term_id
    JOIN student s ON e.student_uid = s.student_uid
    WHERE e.term_id IN (SELECT term_id FROM terms)
    GROUP BY s.student_id, tc.term_code
)"""

COURSE_HISTORY_CTE = """
ch AS (
    SELECT tc.term_name, tc.term_code, s.student_id, o.department, o.course_number, o.section, o.credits, e.grade,
           CAST(TRY_CAST(right(tc.term_name, 4) AS INTEGER) - year(s.birth_date) AS INTEGER) AS age,
           CASE WHEN g.display_text ILIKE '%full%' THEN 1 ELSE 0 END AS is_full_time
    FROM enrollment e
    JOIN course_offering o ON e.offer_id = o.offer_id
    JOIN term_calendar tc ON tc.term_id = e.term_id
    JOIN student s ON s.student_uid = e.student_uid
    JOIN student_status ss ON e.student_uid = ss.student_uid AND e.term_id = ss.term_id
    JOIN glossary g ON g.glossary_id = ss.load_status_id
    WHERE o.start_date IS NOT NULL
      AND o.section IS NOT NULL
      AND length(rtrim(tc.term_code)) = 4
      AND o.start_date <= DATE '2023-10-01'
      AND s.student_id IN (SELECT student_id FROM sids)
      AND upper(right(rtrim(tc.term_code), 1)) IN ('Q', 'C')
      AND TRY_CAST(right(tc.term_name, 4) AS INTEGER) - year(s.birth_date) >= 14
)"""

FLAGS_CTE = """
flags AS (
    SELECT student_id, term_code, department || course_number AS course, grade, credits, is_full_time, age,
           CASE WHEN course_number LIKE '0%' THEN 1 ELSE 0 END AS is_dev,
           CASE WHEN section LIKE '%NT%' THEN 1 ELSE 0 END AS is_online,
           CASE WHEN grade = 'W' THEN 1 ELSE 0 END AS is_withdrawn
    FROM ch
)"""

FEATURE_TERMS_CTE = """
ft AS (
    SELECT DISTINCT term_code
    FROM ch
    WHERE substring(term_code, 1, 1) = 'B'
      AND regexp_full_match(substring(term_code, 2, 2), '[0-9]{2}')
      AND CAST(substring(term_code, 2, 2) AS INTEGER) >= 17
      AND right(term_code, 1) IN ('Q', 'C')
)"""

MAJOR_HISTORY_CTE = """
mh_rows AS (
    SELECT s.student_id, tc.term_code, mm.major_name AS major
    FROM student_status ss
    JOIN student s ON s.student_uid = ss.student_uid
    JOIN term_calendar tc ON ss.term_id = tc.term_id
    JOIN student_program sp ON ss.status_id = sp.status_id
    JOIN major_minor mm ON sp.major_id = mm.major_id
    WHERE regexp_full_match(substring(tc.term_code, 2, 2), '[0-9]{2}')
      AND CAST(substring(tc.term_code, 2, 2) AS INTEGER) BETWEEN 13 AND 23
      AND length(rtrim(tc.term_code)) = 4
      AND tc.term_name NOT ILIKE '%wk%'
      AND mm.major_name IS NOT NULL
      AND rtrim(mm.major_name) <> ''
      AND s.student_id IN (SELECT student_id FROM sids)
),
mh AS (
    SELECT DISTINCT student_id, term_code, major,
           coalesce(lag(major) OVER (PARTITION BY student_id ORDER BY term_code, major), major) AS last_major
    FROM mh_rows
)"""

MARKS_CTE = f"""
marks AS (
    SELECT s.student_id, tc.term_code, a.offer_id, a.attendance_date,
           {_week_number('o.start_date', 'a.attendance_date')} AS week_number,
           CASE WHEN a.comment ILIKE '%abs%' THEN 1 ELSE 0 END AS is_absent
    FROM student_attendance a
    JOIN course_offering o ON a.offer_id = o.offer_id
    JOIN student s ON a.student_uid = s.student_uid
    JOIN term_calendar tc ON tc.term_id = a.term_id
    WHERE a.attendance_date >= o.start_date AND a.attendance_date <= o.end_date
      AND length(rtrim(tc.term_code)) = 4
      AND tc.term_name NOT ILIKE '%wk%'
      AND s.student_id IN (SELECT student_id FROM sids)
)"""

ATTENDANCE_CTE = """
weeks AS (
    SELECT student_id, term_code, week_number, sum(is_absent) AS absent, count(*) AS n
    FROM marks GROUP BY student_id, term_code, week_number
),
ah AS (
    SELECT w.student_id, w.term_code, w.week_number,
           CAST(sum(p.absent) AS DOUBLE) / sum(p.n) AS absence_rate
    FROM weeks w
    JOIN weeks p ON p.student_id = w.student_id AND p.term_code = w.term_code AND p.week_number <= w.week_number
    GROUP BY w.student_id, w.term_code, w.week_number
)"""

GPA_CTE = """
gpa AS (
    SELECT s.student_id, tc.term_code,
           lag(g.cum_gpa, 1, 0) OVER (PARTITION BY s.student_id ORDER BY tc.term_code, g.cum_gpa NULLS FIRST)
               AS last_cum_gpa
    FROM cumulative_gpa g
    JOIN student s ON g.student_uid = s.student_uid
    JOIN term_calendar tc ON g.term_id = tc.term_id
    WHERE s.student_id IN (SELECT student_id FROM sids)
      AND length(rtrim(tc.term_code)) = 4
      AND tc.term_name NOT ILIKE '%wk%'
)"""

TERM_LOAD_CTE = """
tl AS (
    SELECT student_id, term_code,
           CAST(coalesce(sum(credits), 0) AS DOUBLE) AS credits_attempted,
           CAST(max(is_full_time) AS INTEGER) AS is_full_time,
           CAST(max(age) AS INTEGER) AS age,
           CAST(sum(is_dev) AS BIGINT) AS developmental_courses,
           CAST(sum(is_online) AS BIGINT) AS online_courses
    FROM flags
    WHERE term_code IN (SELECT term_code FROM ft)
    GROUP BY student_id, term_code
)"""

PRIOR_DROP_CTE = """
pdr AS (
    SELECT c.student_id, c.term_code, CAST(sum(p.is_withdrawn) AS DOUBLE) / count(*) AS prior_drop_rate
    FROM tl c
    JOIN flags p ON p.student_id = c.student_id AND p.term_code < c.term_code
    GROUP BY c.student_id, c.term_code
)"""

PRIOR_ATTEMPTS_CTE = """
pa AS (
    SELECT c.student_id, c.term_code, c.course,
           (SELECT count(*) FROM flags p
            WHERE p.student_id = c.student_id
              AND p.course IS NOT DISTINCT FROM c.course
              AND p.term_code < c.term_code) AS prior_attempts
    FROM flags c
    WHERE c.term_code IN (SELECT term_code FROM ft)
)"""

REPEAT_CTE = """
rr AS (
    SELECT student_id, term_code,
           CAST(sum(prior_attempts) AS DOUBLE) / sum(greatest(prior_attempts, 1)) AS repeat_rate
    FROM pa GROUP BY student_id, term_code
)"""

MAJOR_FEATURES_CTE = """
mf_cur AS (
    SELECT DISTINCT student_id, term_code, CASE WHEN major = last_major THEN 0 ELSE 1 END AS major_changed
    FROM mh WHERE term_code IN (SELECT term_code FROM ft)
),
mf AS (
    SELECT c.student_id, c.term_code, c.major_changed,
           CAST(count(p.major) AS BIGINT) AS major_records,
           CAST(count(DISTINCT p.major) AS BIGINT) AS distinct_majors
    FROM mf_cur c
    JOIN mh p ON p.student_id = c.student_id AND p.term_code <= c.term_code
    GROUP BY c.student_id, c.term_code, c.major_changed
)"""

DEMO_CTE = """
demo AS (
    SELECT student_id, coalesce(ethnicity, 'unknown') AS ethnicity, coalesce(gender, 'unknown') AS gender,
           coalesce(is_hispanic, 'unknown') AS is_hispanic
    FROM sids
)"""

SNAPSHOT_COLUMNS_SQL = """
    tl.student_id, tl.credits_attempted, tl.is_full_time, tl.age, tl.developmental_courses, tl.online_courses,
    rr.repeat_rate, pdr.prior_drop_rate, tl.term_code, mf.major_changed, mf.major_records, mf.distinct_majors,
    gpa.last_cum_gpa, aw.absence_rate, demo.ethnicity, demo.gender, demo.is_hispanic, labels.target"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_FEATURE_CTES = (
    TERMS_CTE, SIDS_CTE, LABELS_CTE, COURSE_HISTORY_CTE, FLAGS_CTE, FEATURE_TERMS_CTE, MAJOR_HISTORY_CTE,
    MARKS_CTE, ATTENDANCE_CTE, GPA_CTE, TERM_LOAD_CTE, PRIOR_DROP_CTE, PRIOR_ATTEMPTS_CTE, REPEAT_CTE,
    MAJOR_FEATURES_CTE, DEMO_CTE,
)


def _feature_table(join: str, weeks: str = "= 3", week_column: bool = False) -> str:
    on = "ON {t}.student_id = tl.student_id AND {t}.term_code = tl.term_code"
    parts = ["rr", "pdr", "mf", "gpa"]
    lead = "aw.week_number, " if week_column else ""
    body = f"SELECT DISTINCT {lead}{SNAPSHOT_COLUMNS_SQL}\nFROM tl\n"
    for t in parts:
        body += f"{join} JOIN {t} {on.format(t=t)}\n"
    body += (
        f"{join} JOIN (SELECT student_id, term_code, week_number, absence_rate FROM ah WHERE week_number {weeks}) aw "
        f"{on.format(t='aw')}\n"
    )
    body += f"{join} JOIN labels {on.format(t='labels')}\n"
    body += f"{join} JOIN demo ON demo.student_id = tl.student_id\n"
    return body


FEATURE_SNAPSHOT_CTE = "\nsnapshot AS (\n" + _feature_table("INNER") + ")"

# Query definitions -----------------------------------------------------------

ELIGIBLE_TERMS_SQL = _with(TERMS_CTE) + """
SELECT term_id, term_code, term_name, CAST(row_number() OVER (ORDER BY term_code, term_id) AS INTEGER) AS term_index
FROM terms"""

TERM_CODE_PARTS_SQL = """
SELECT term_id,
       substring(term_code, 1, 1) AS prefix,
       CASE WHEN regexp_full_match(substring(term_code, 2, 2), '[0-9]{2}')
            THEN CAST(substring(term_code, 2, 2) AS INTEGER) END AS code_year,
       right(rtrim(term_code), 1) AS season,
       coalesce(length(rtrim(term_code)) = 4 AND term_name NOT ILIKE '%wk%', false) AS is_regular,
       coalesce(length(rtrim(term_code)) = 4 AND upper(right(rtrim(term_code), 1)) IN ('Q', 'C'), false)
           AS is_fall_or_spring
FROM term_calendar"""

WITHDRAWAL_LABELS_SQL = _with(TERMS_CTE, LABELS_CTE) + "SELECT * FROM labels"

STUDENT_COHORT_SQL = _with(TERMS_CTE, SIDS_CTE) + "SELECT * FROM sids"

CURRENT_TERM_WEEKS_SQL = f"""
SELECT DISTINCT substring(o.section, 1, 1) AS week_type,
       {_week_number('o.start_date', "DATE '2023-10-01'")} AS week_number
FROM course_offering o
JOIN term_calendar tc ON tc.term_id = o.term_id
WHERE upper(rtrim(tc.term_name)) = 'FALL 2023'
  AND o.end_date >= DATE '2023-10-01'"""

COURSE_HISTORY_SQL = _with(TERMS_CTE, SIDS_CTE, COURSE_HISTORY_CTE) + "SELECT * FROM ch"

MAJOR_HISTORY_SQL = _with(TERMS_CTE, SIDS_CTE, MAJOR_HISTORY_CTE) + "SELECT * FROM mh"

ATTENDANCE_MARKS_SQL = _with(TERMS_CTE, SIDS_CTE, MARKS_CTE) + """
SELECT student_id, term_code, offer_id, attendance_date, week_number, is_absent FROM marks"""

ATTENDANCE_HISTORY_SQL = _with(TERMS_CTE, SIDS_CTE, MARKS_CTE, ATTENDANCE_CTE) + "SELECT * FROM ah"

ATTENDANCE_AS_KNOWN_SQL = _with(TERMS_CTE, SIDS_CTE) + f""",
entered AS (
    SELECT s.student_id, tc.term_code,
           {_week_number('o.start_date', 'a.attendance_date')} AS week_number,
           {_week_number('o.start_date', 'CAST(a.entered_at AS DATE)')} AS entered_week,
           CASE WHEN a.comment ILIKE '%abs%' THEN 1 ELSE 0 END AS is_absent
    FROM student_attendance a
    JOIN course_offering o ON a.offer_id = o.offer_id
    JOIN student s ON a.student_uid = s.student_uid
    JOIN term_calendar tc ON tc.term_id = a.term_id
    WHERE a.attendance_date BETWEEN o.start_date AND o.end_date
      AND length(rtrim(tc.term_code)) = 4
      AND tc.term_name NOT ILIKE '%wk%'
      AND s.student_id IN (SELECT student_id FROM sids)
),
student_weeks AS (SELECT DISTINCT student_id, term_code, week_number FROM entered)
SELECT w.student_id, w.term_code, w.week_number,
       CAST(sum(m.is_absent) AS DOUBLE) / count(*) AS absence_rate,
       CAST(sum(m.is_absent) FILTER (m.entered_week <= w.week_number) AS DOUBLE)
           / nullif(count(*) FILTER (m.entered_week <= w.week_number), 0) AS known_rate,
       CAST(count(*) FILTER (m.entered_week > w.week_number) AS BIGINT) AS late_marks
FROM student_weeks w
JOIN entered m ON m.student_id = w.student_id AND m.term_code = w.term_code AND m.week_number <= w.week_number
GROUP BY w.student_id, w.term_code, w.week_number"""

GPA_HISTORY_SQL = _with(TERMS_CTE, SIDS_CTE, GPA_CTE) + "SELECT * FROM gpa ORDER BY student_id, term_code"

COHORT_JOIN_LOSSES_SQL = _with(TERMS_CTE) + """,
uids AS (SELECT DISTINCT student_uid FROM enrollment WHERE term_id IN (SELECT term_id FROM terms)),
r AS (
    SELECT u.student_uid,
           CASE WHEN NOT EXISTS (SELECT 1 FROM student s WHERE s.student_uid = u.student_uid) THEN 'no_student'
                WHEN NOT EXISTS (SELECT 1 FROM student_demographics d WHERE d.student_uid = u.student_uid)
                    THEN 'no_demographics'
                WHEN NOT EXISTS (SELECT 1 FROM student_demographics d JOIN glossary g
                                 ON d.ethnic_origin_id = g.glossary_id WHERE d.student_uid = u.student_uid)
                    THEN 'no_ethnicity'
                ELSE 'kept' END AS reason
    FROM uids u
),
reasons AS (SELECT * FROM (VALUES ('no_student'), ('no_demographics'), ('no_ethnicity'), ('kept')) t(reason))
SELECT reasons.reason, CAST(count(r.student_uid) AS BIGINT) AS students
FROM reasons LEFT JOIN r ON r.reason = reasons.reason
GROUP BY reasons.reason"""

LABEL_RATE_BY_TERM_SQL = _with(TERMS_CTE, LABELS_CTE) + """
SELECT term_code, CAST(count(*) AS BIGINT) AS students, CAST(sum(target) AS BIGINT) AS withdrawals,
       CAST(sum(target) AS DOUBLE) / count(*) AS rate
FROM labels GROUP BY term_code"""

COURSE_HISTORY_FLAGS_SQL = _with(TERMS_CTE, SIDS_CTE, COURSE_HISTORY_CTE, FLAGS_CTE) + """
SELECT student_id, term_code, course, grade, is_dev, is_online, is_withdrawn FROM flags"""

FEATURE_TERMS_SQL = _with(TERMS_CTE, SIDS_CTE, COURSE_HISTORY_CTE, FEATURE_TERMS_CTE) + """
SELECT term_code, CAST(row_number() OVER (ORDER BY term_code) AS INTEGER) AS term_order FROM ft"""

_COURSE_CTES = (TERMS_CTE, SIDS_CTE, COURSE_HISTORY_CTE, FLAGS_CTE, FEATURE_TERMS_CTE, TERM_LOAD_CTE)

TERM_LOAD_SQL = _with(*_COURSE_CTES) + "SELECT * FROM tl"

# The semester k before a term, as the number 2 * year + 1 in fall and 2 * year in spring.
_SEMESTER = "(2 * CAST(substring({t}.term_code, 2, 2) AS INTEGER) + CASE WHEN {t}.term_code LIKE '%Q' THEN 1 ELSE 0 END)"
_BACK = ", ".join(
    f"(SELECT CAST(max(CASE WHEN p.grade = 'W' THEN 1 ELSE 0 END) AS INTEGER) FROM ch p WHERE p.student_id = tl.student_id "
    f"AND {_SEMESTER.format(t='p')} = {_SEMESTER.format(t='tl')} - {k}) AS withdrew_{k}_back"
    for k in (1, 2, 3)
)

PLANNED_COURSE_FEATURES_SQL = _with(*_COURSE_CTES) + f"""
SELECT tl.student_id, tl.term_code,
       CASE WHEN EXISTS (SELECT 1 FROM ch p WHERE p.student_id = tl.student_id AND p.term_code < tl.term_code)
            THEN 0 ELSE 1 END AS is_new_student,
       (SELECT count(*) FROM ch p WHERE p.student_id = tl.student_id AND p.term_code = tl.term_code
            AND p.course_number LIKE '0%' AND p.department = 'MATH') AS developmental_math_courses,
       (SELECT count(*) FROM ch p WHERE p.student_id = tl.student_id AND p.term_code = tl.term_code
            AND p.course_number LIKE '0%' AND p.department = 'ENGL') AS developmental_english_courses,
       {_BACK}
FROM tl"""

COURSE_DROP_RATE_FEATURES_SQL = _with(*_COURSE_CTES) + """,
rated AS (
    SELECT f.student_id, f.term_code,
           (SELECT CAST(sum(p.is_withdrawn) AS DOUBLE) / count(*) FROM flags p
            WHERE p.course = f.course AND p.term_code < f.term_code) AS rate
    FROM flags f
    WHERE f.term_code IN (SELECT term_code FROM ft)
)
SELECT student_id, term_code, avg(rate) AS mean_course_drop_rate, max(rate) AS max_course_drop_rate,
       CAST(count(*) - count(rate) AS BIGINT) AS new_courses
FROM rated GROUP BY student_id, term_code"""

PRIOR_DROP_RATE_SQL = _with(*_COURSE_CTES, PRIOR_DROP_CTE) + "SELECT * FROM pdr"

PRIOR_ATTEMPTS_SQL = _with(*_COURSE_CTES, PRIOR_ATTEMPTS_CTE) + """
SELECT student_id, term_code, course, CAST(prior_attempts AS BIGINT) AS prior_attempts FROM pa"""

REPEAT_RATE_SQL = _with(*_COURSE_CTES, PRIOR_ATTEMPTS_CTE, REPEAT_CTE) + "SELECT * FROM rr"

PLAIN_REPEAT_SHARE_SQL = _with(*_COURSE_CTES, PRIOR_ATTEMPTS_CTE) + """
SELECT student_id, term_code,
       CAST(sum(CASE WHEN prior_attempts >= 1 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS plain_repeat_share
FROM pa GROUP BY student_id, term_code"""

MAJOR_TERM_FEATURES_SQL = _with(
    TERMS_CTE, SIDS_CTE, COURSE_HISTORY_CTE, FEATURE_TERMS_CTE, MAJOR_HISTORY_CTE, MAJOR_FEATURES_CTE
) + "SELECT * FROM mf"

ABSENCE_AT_WEEK_SQL = _with(TERMS_CTE, SIDS_CTE, MARKS_CTE, ATTENDANCE_CTE) + """
SELECT student_id, term_code, absence_rate FROM ah WHERE week_number = 3"""

DEMOGRAPHICS_UNKNOWN_SQL = _with(TERMS_CTE, SIDS_CTE, DEMO_CTE) + "SELECT * FROM demo"

FEATURE_SNAPSHOT_SQL = _with(*_FEATURE_CTES) + _feature_table("INNER")

WEEKLY_FEATURES_KEEP_ALL_SQL = _with(*_FEATURE_CTES) + _feature_table("LEFT")

FEATURE_JOIN_LOSSES_SQL = _with(*_FEATURE_CTES) + """,
s0 AS (SELECT DISTINCT student_id, term_code FROM tl),
s1 AS (SELECT * FROM s0 WHERE (student_id, term_code) IN (SELECT student_id, term_code FROM pdr)),
s2 AS (SELECT * FROM s1 WHERE (student_id, term_code) IN (SELECT student_id, term_code FROM mf)),
s3 AS (SELECT * FROM s2 WHERE (student_id, term_code) IN (SELECT student_id, term_code FROM gpa)),
s4 AS (SELECT * FROM s3 WHERE (student_id, term_code) IN
       (SELECT student_id, term_code FROM ah WHERE week_number = 3)),
s5 AS (SELECT * FROM s4 WHERE (student_id, term_code) IN (SELECT student_id, term_code FROM labels))
SELECT ft.term_code,
       (SELECT count(*) FROM s0 WHERE s0.term_code = ft.term_code) AS with_courses,
       (SELECT count(*) FROM s1 WHERE s1.term_code = ft.term_code) AS with_prior,
       (SELECT count(*) FROM s2 WHERE s2.term_code = ft.term_code) AS with_major,
       (SELECT count(*) FROM s3 WHERE s3.term_code = ft.term_code) AS with_gpa,
       (SELECT count(*) FROM s4 WHERE s4.term_code = ft.term_code) AS with_absence,
       (SELECT count(*) FROM s5 WHERE s5.term_code = ft.term_code) AS with_label
FROM ft"""

def feature_table_sql(join: str = "INNER", weeks: str = "= 3", week_column: bool = False) -> str:
    """The feature table for the weeks matching ``weeks`` (an SQL predicate on week_number)."""
    return _with(*_FEATURE_CTES) + _feature_table(join, weeks, week_column)


FEATURE_SNAPSHOT_BACKFILL_SQL = feature_table_sql("INNER", "BETWEEN 1 AND 16", week_column=True)

_SNAPSHOT_PREFIX = _with(*_FEATURE_CTES, FEATURE_SNAPSHOT_CTE)

# Profiling ------------------------------------------------------------------------

_SNAPSHOT_COLUMNS = (
    "student_id", "credits_attempted", "is_full_time", "age", "developmental_courses", "online_courses",
    "repeat_rate", "prior_drop_rate", "term_code", "major_changed", "major_records", "distinct_majors",
    "last_cum_gpa", "absence_rate", "ethnicity", "gender", "is_hispanic", "target",
)
_DOUBLE_COLUMNS = {"credits_attempted", "repeat_rate", "prior_drop_rate", "last_cum_gpa", "absence_rate"}
_PROFILE_COLUMNS = (
    "student_id", "credits_attempted", "is_full_time", "age", "developmental_courses", "online_courses",
    "repeat_rate", "prior_drop_rate", "major_changed", "major_records", "distinct_majors", "last_cum_gpa",
    "absence_rate", "target",
)
_DISCRETE_COLUMNS = (
    "term_code", "ethnicity", "gender", "is_hispanic", "is_full_time", "age", "developmental_courses",
    "online_courses", "major_changed", "major_records", "distinct_majors", "target",
)
_TEXT_COLUMNS = {"term_code", "ethnicity", "gender", "is_hispanic"}


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLE_COLUMNS else f"({c} IS NULL)"


NULL_COUNTS_SQL = _SNAPSHOT_PREFIX + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, CAST(count_if({_missing_sql(c)}) AS BIGINT) AS null_count "
    f"FROM snapshot"
    for i, c in enumerate(_SNAPSHOT_COLUMNS)
)

SNAPSHOT_OVERVIEW_SQL = _SNAPSHOT_PREFIX + f"""
SELECT CAST(count(*) AS BIGINT) AS row_count, 18 AS column_count,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM snapshot)) AS BIGINT) AS duplicate_rows,
       CAST({" + ".join(f"count_if({_missing_sql(c)})" for c in _SNAPSHOT_COLUMNS)} AS BIGINT) AS missing_cells,
       (SELECT count(*) FROM (SELECT DISTINCT student_id, term_code FROM snapshot)) AS student_terms
FROM snapshot"""

_LONG_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i} AS o, CAST({c} AS DOUBLE) AS v FROM snapshot" for i, c in enumerate(_PROFILE_COLUMNS)
)
_LONG_CTE = f""",
long_all AS ({_LONG_VALUES}),
long AS (SELECT * FROM long_all WHERE v IS NOT NULL AND NOT isnan(v))
"""

COLUMN_PROFILE_SQL = _SNAPSHOT_PREFIX + _LONG_CTE + """
SELECT column_name, CAST(count(v) AS BIGINT) AS value_count, CAST(count(DISTINCT v) AS BIGINT) AS distinct_count,
       CAST(count_if(v = 0) AS BIGINT) AS zero_count, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.95) AS p95,
       CASE WHEN count(v) >= 3 AND var_pop(v) > 0 THEN skewness(v) END AS skewness,
       CASE WHEN count(v) >= 4 AND var_pop(v) > 0 THEN kurtosis(v) END AS kurtosis
FROM long GROUP BY column_name, o ORDER BY o"""

NUMERIC_HISTOGRAMS_SQL = _SNAPSHOT_PREFIX + _LONG_CTE + """,
bounds AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM long GROUP BY column_name),
grid AS (
    SELECT b.column_name, b.lo, b.hi, g.bin
    FROM bounds b, (SELECT CAST(generate_series AS INTEGER) AS bin FROM generate_series(1, 50)) g
    WHERE b.hi > b.lo OR g.bin = 1
),
binned AS (
    SELECT l.column_name,
           CAST(CASE WHEN b.hi = b.lo THEN 1 WHEN l.v >= b.hi THEN 50
                     ELSE floor((l.v - b.lo) / (b.hi - b.lo) * 50) + 1 END AS INTEGER) AS bin
    FROM long l JOIN bounds b ON b.column_name = l.column_name
)
SELECT g.column_name, g.bin,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.hi - g.lo) * (g.bin - 1) / 50 END AS bin_low,
       CASE WHEN g.hi = g.lo THEN g.hi ELSE g.lo + (g.hi - g.lo) * g.bin / 50 END AS bin_high,
       CAST((SELECT count(*) FROM binned x WHERE x.column_name = g.column_name AND x.bin = g.bin) AS BIGINT)
           AS row_count
FROM grid g"""

_TOP_LONG = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value_text, "
    f"{'NULL' if c in _TEXT_COLUMNS else f'CAST({c} AS DOUBLE)'} AS num FROM snapshot WHERE {c} IS NOT NULL"
    for c in _DISCRETE_COLUMNS
)

TOP_VALUES_SQL = _SNAPSHOT_PREFIX + f""",
tv AS ({_TOP_LONG}),
counted AS (SELECT column_name, value_text, num, count(*) AS row_count FROM tv GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, num ASC NULLS FIRST,
                                 value_text ASC) AS rank_no
    FROM counted
)
SELECT column_name, CAST(rank_no AS INTEGER) AS rank_no, value_text, CAST(row_count AS BIGINT) AS row_count
FROM ranked WHERE rank_no <= 10"""

_CORR_COLUMNS = _PROFILE_COLUMNS[1:]
_CORR_PAIRS = [(a, b) for i, a in enumerate(_CORR_COLUMNS) for b in _CORR_COLUMNS[i + 1:]]
_PAIR_ROWS = "\nUNION ALL\n".join(
    f"SELECT {p} AS pair, '{a}' AS column_a, '{b}' AS column_b, CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y "
    f"FROM snapshot"
    for p, (a, b) in enumerate(_CORR_PAIRS)
)

CORRELATIONS_SQL = _SNAPSHOT_PREFIX + f""",
pr_all AS ({_PAIR_ROWS}),
pr AS (SELECT * FROM pr_all WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)),
ranked AS (
    SELECT pair, column_a, column_b,
           rank() OVER (PARTITION BY pair ORDER BY x) + (count(*) OVER (PARTITION BY pair, x) - 1) / 2.0 AS rx,
           rank() OVER (PARTITION BY pair ORDER BY y) + (count(*) OVER (PARTITION BY pair, y) - 1) / 2.0 AS ry
    FROM pr
),
grid AS (SELECT DISTINCT pair, column_a, column_b FROM pr_all),
pearson AS (
    SELECT pair, CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS c
    FROM pr GROUP BY pair
),
spearman AS (
    SELECT pair, CASE WHEN count(*) >= 2 AND stddev_pop(rx) > 0 AND stddev_pop(ry) > 0 THEN corr(rx, ry) END AS c
    FROM ranked GROUP BY pair
)
SELECT 'pearson' AS method, g.column_a, g.column_b, p.c AS correlation
FROM grid g LEFT JOIN pearson p ON p.pair = g.pair
UNION ALL
SELECT 'spearman' AS method, g.column_a, g.column_b, s.c AS correlation
FROM grid g LEFT JOIN spearman s ON s.pair = g.pair"""

SNAPSHOT_PREVIEW_SQL = _SNAPSHOT_PREFIX + f"""
SELECT * FROM snapshot
ORDER BY {", ".join(f"{c} ASC NULLS FIRST" for c in ("student_id", "term_code", *[c for c in _SNAPSHOT_COLUMNS if c not in ("student_id", "term_code")]))}
LIMIT 5"""

_OTHER_COLUMNS = [c for c in _SNAPSHOT_COLUMNS if c not in ("student_id", "term_code")]

SNAPSHOT_DUPLICATE_KEYS_SQL = _SNAPSHOT_PREFIX + f"""
SELECT student_id, term_code, CAST(count(*) AS BIGINT) AS row_count,
       CAST({" + ".join(f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN 1 ELSE 0 END" for c in _OTHER_COLUMNS)} AS INTEGER) AS differing_columns
FROM snapshot GROUP BY student_id, term_code HAVING count(*) >= 2"""

# Model preparation ------------------------------------------------------------------

_SPLIT_EXPR = (
    "CASE WHEN term_code < 'B23C' THEN 'train' WHEN term_code = 'B23C' THEN 'validation' "
    "WHEN term_code = 'B23Q' THEN 'test' END"
)


def _vocabulary_cte(source: str) -> str:
    return f""",
vocab_values AS (
    SELECT DISTINCT 'ethnicity' AS source_column, ethnicity AS category, 0 AS o FROM {source}
    UNION ALL SELECT DISTINCT 'gender', gender, 1 FROM {source}
    UNION ALL SELECT DISTINCT 'is_hispanic', is_hispanic, 2 FROM {source}
),
vocab AS (
    SELECT source_column, category, o,
           CAST(row_number() OVER (PARTITION BY source_column ORDER BY category) AS INTEGER) AS position
    FROM vocab_values WHERE category IS NOT NULL
)
"""


_VOCAB_SELECT = """
SELECT source_column, category, position, position > 1 AS kept, source_column || '_' || category AS indicator
FROM vocab ORDER BY o, position"""

DEMOGRAPHIC_VOCABULARY_SQL = _SNAPSHOT_PREFIX + _vocabulary_cte("snapshot") + _VOCAB_SELECT

TRAIN_ONLY_VOCABULARY_SQL = (
    _SNAPSHOT_PREFIX
    + f",\ntrain_rows AS (SELECT * FROM snapshot WHERE {_SPLIT_EXPR} = 'train')"
    + _vocabulary_cte("train_rows")
    + _VOCAB_SELECT
)

_FEATURES_LIST = ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), 'NaN'::DOUBLE)"
    for c in ("credits_attempted", "is_full_time", "age", "developmental_courses", "online_courses", "repeat_rate",
              "prior_drop_rate", "major_changed", "major_records", "distinct_majors", "last_cum_gpa", "absence_rate")
)

MODEL_MATRIX_SQL = _SNAPSHOT_PREFIX + _vocabulary_cte("snapshot") + f""",
kept AS (SELECT * FROM vocab WHERE position > 1),
with_ind AS (
    SELECT {", ".join(f"s.{c}" for c in _SNAPSHOT_COLUMNS)},
           list(CASE WHEN (CASE k.source_column WHEN 'ethnicity' THEN s.ethnicity WHEN 'gender' THEN s.gender
                                ELSE s.is_hispanic END) = k.category THEN 1.0 ELSE 0.0 END
                ORDER BY k.o, k.position) AS inds
    FROM snapshot s CROSS JOIN kept k
    GROUP BY {", ".join(f"s.{c}" for c in _SNAPSHOT_COLUMNS)}
)
SELECT student_id, term_code, target, list_concat([{_FEATURES_LIST}], inds) AS features FROM with_ind"""

TEMPORAL_SPLIT_SQL = _SNAPSHOT_PREFIX + f"""
SELECT student_id, term_code, target, {_SPLIT_EXPR} AS split FROM snapshot WHERE {_SPLIT_EXPR} IS NOT NULL"""

_SPLIT_CTE = f""",
split_rows AS (SELECT *, {_SPLIT_EXPR} AS split FROM snapshot WHERE {_SPLIT_EXPR} IS NOT NULL)
"""

_FEATURE_NAMES = _CORR_COLUMNS[:-1]

FEATURE_SHIFT_SQL = _SNAPSHOT_PREFIX + _SPLIT_CTE + """,
feature_values AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, split, CAST({c} AS DOUBLE) AS v FROM split_rows WHERE {c} IS NOT NULL AND split <> 'validation'"
    for c in _FEATURE_NAMES
) + """),
sizes AS (
    SELECT column_name, count_if(split = 'train') AS train_count, count_if(split = 'test') AS test_count
    FROM feature_values GROUP BY column_name
),
points AS (
    SELECT p.column_name, p.v,
           count_if(q.split = 'train') AS train_below, count_if(q.split = 'test') AS test_below
    FROM (SELECT DISTINCT column_name, v FROM feature_values) p
    JOIN feature_values q ON q.column_name = p.column_name AND q.v <= p.v
    GROUP BY p.column_name, p.v
)
SELECT s.column_name, CAST(s.train_count AS BIGINT) AS train_count, CAST(s.test_count AS BIGINT) AS test_count,
       max(abs(CAST(p.train_below AS DOUBLE) / nullif(s.train_count, 0) - CAST(p.test_below AS DOUBLE) / nullif(s.test_count, 0)))
           AS distance
FROM sizes s JOIN points p ON p.column_name = s.column_name
GROUP BY s.column_name, s.train_count, s.test_count"""

CLASS_BALANCE_SQL = _SNAPSHOT_PREFIX + _SPLIT_CTE + """
SELECT split, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(target) AS BIGINT) AS positives,
       1 - CAST(sum(target) AS DOUBLE) / count(*) AS baseline_accuracy
FROM split_rows GROUP BY split"""

CLASS_WEIGHT_SQL = _SNAPSHOT_PREFIX + _SPLIT_CTE + """
SELECT CAST(count_if(target = 0) AS BIGINT) AS negatives, CAST(count_if(target = 1) AS BIGINT) AS positives,
       CASE WHEN count_if(target = 1) > 0 THEN CAST(count_if(target = 0) AS DOUBLE) / count_if(target = 1) END
           AS weight
FROM split_rows WHERE split = 'train'"""

GPA_IMPUTATION_SQL = _SNAPSHOT_PREFIX + _SPLIT_CTE + """
SELECT student_id, term_code, split, CAST(last_cum_gpa IS NULL AS INTEGER) AS last_cum_gpa_missing,
       coalesce(last_cum_gpa, (SELECT avg(last_cum_gpa) FROM split_rows WHERE split = 'train')) AS last_cum_gpa_filled
FROM split_rows"""

# Metrics of the absence-rate score on the validation term ------------------------

_SCORED_CTE = """,
scored AS (
    SELECT target AS label, absence_rate AS score, CAST(absence_rate > 0.25 AS INTEGER) AS prediction
    FROM snapshot WHERE term_code = 'B23C'
)
"""

CONFUSION_MATRIX_SQL = _SNAPSHOT_PREFIX + _SCORED_CTE + """,
grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(label, predicted)),
cells AS (
    SELECT g.label, g.predicted,
           CAST((SELECT count(*) FROM scored s WHERE s.label = g.label AND s.prediction = g.predicted) AS BIGINT)
               AS row_count
    FROM grid g
)
SELECT label, predicted, row_count,
       CASE WHEN sum(row_count) OVER (PARTITION BY label) > 0
            THEN CAST(row_count AS DOUBLE) / sum(row_count) OVER (PARTITION BY label) END AS share
FROM cells"""

BINARY_METRICS_SQL = _SNAPSHOT_PREFIX + _SCORED_CTE + """,
c AS (
    SELECT count(*) AS n, count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 0 AND prediction = 0) AS tn,
           count_if(label = 0 AND prediction = 1) AS fp, count_if(label = 1 AND prediction = 0) AS fn
    FROM scored
)
SELECT CAST(n AS BIGINT) AS row_count,
       CASE WHEN n > 0 THEN CAST(tp + tn AS DOUBLE) / n ELSE 0.0 END AS accuracy,
       CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) ELSE 0.0 END AS "precision",
       CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) ELSE 0.0 END AS recall
FROM c"""

ROC_AUC_SQL = _SNAPSHOT_PREFIX + _SCORED_CTE + """,
pos AS (SELECT score FROM scored WHERE label = 1 AND score IS NOT NULL AND NOT isnan(score)),
neg AS (SELECT score FROM scored WHERE label = 0 AND score IS NOT NULL AND NOT isnan(score)),
pairs AS (
    SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
    FROM pos p CROSS JOIN neg n
)
SELECT CAST((SELECT count(*) FROM pos) AS BIGINT) AS positives, CAST((SELECT count(*) FROM neg) AS BIGINT) AS negatives,
       CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
            THEN wins / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS roc_auc
FROM pairs"""

HARD_LABEL_AUC_SQL = _SNAPSHOT_PREFIX + _SCORED_CTE + """,
c AS (
    SELECT count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 0 AND prediction = 0) AS tn,
           count_if(label = 1) AS p, count_if(label = 0) AS n
    FROM scored
)
SELECT CASE WHEN p > 0 AND n > 0 THEN (CAST(tp AS DOUBLE) / p + CAST(tn AS DOUBLE) / n) / 2 END AS hard_label_auc
FROM c"""

# Written tables ---------------------------------------------------------------------

_SOURCE_TABLES = (
    "term_calendar", "student", "student_demographics", "glossary", "course_offering", "enrollment",
    "student_status", "student_program", "major_minor", "student_attendance", "cumulative_gpa",
)

INGEST_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in _SOURCE_TABLES
)

EXTRACT_ALL_SQL = _with(
    TERMS_CTE, SIDS_CTE, LABELS_CTE, COURSE_HISTORY_CTE, MAJOR_HISTORY_CTE, MARKS_CTE, ATTENDANCE_CTE, GPA_CTE
) + """
SELECT 'withdrawal_labels' AS extract_name, CAST(count(*) AS BIGINT) AS row_count FROM labels
UNION ALL SELECT 'student_cohort', count(*) FROM sids
UNION ALL SELECT 'attendance_history', count(*) FROM ah
UNION ALL SELECT 'major_history', count(*) FROM mh
UNION ALL SELECT 'course_history', count(*) FROM ch
UNION ALL SELECT 'gpa_history', count(*) FROM gpa"""

# Every definition, keyed by the job it defines.
QUERY_SQL: dict[str, str] = {
    "eligible_terms": ELIGIBLE_TERMS_SQL,
    "term_code_parts": TERM_CODE_PARTS_SQL,
    "withdrawal_labels": WITHDRAWAL_LABELS_SQL,
    "student_cohort": STUDENT_COHORT_SQL,
    "current_term_weeks": CURRENT_TERM_WEEKS_SQL,
    "course_history": COURSE_HISTORY_SQL,
    "major_history": MAJOR_HISTORY_SQL,
    "attendance_marks": ATTENDANCE_MARKS_SQL,
    "attendance_history": ATTENDANCE_HISTORY_SQL,
    "attendance_as_known": ATTENDANCE_AS_KNOWN_SQL,
    "course_drop_rate_features": COURSE_DROP_RATE_FEATURES_SQL,
    "planned_course_features": PLANNED_COURSE_FEATURES_SQL,
    "feature_shift": FEATURE_SHIFT_SQL,
    "gpa_history": GPA_HISTORY_SQL,
    "cohort_join_losses": COHORT_JOIN_LOSSES_SQL,
    "label_rate_by_term": LABEL_RATE_BY_TERM_SQL,
    "course_history_flags": COURSE_HISTORY_FLAGS_SQL,
    "feature_terms": FEATURE_TERMS_SQL,
    "term_load": TERM_LOAD_SQL,
    "prior_drop_rate": PRIOR_DROP_RATE_SQL,
    "prior_attempts": PRIOR_ATTEMPTS_SQL,
    "repeat_rate": REPEAT_RATE_SQL,
    "plain_repeat_share": PLAIN_REPEAT_SHARE_SQL,
    "major_term_features": MAJOR_TERM_FEATURES_SQL,
    "absence_at_week": ABSENCE_AT_WEEK_SQL,
    "demographics_unknown": DEMOGRAPHICS_UNKNOWN_SQL,
    "feature_snapshot": FEATURE_SNAPSHOT_SQL,
    "weekly_features_keep_all": WEEKLY_FEATURES_KEEP_ALL_SQL,
    "feature_join_losses": FEATURE_JOIN_LOSSES_SQL,
    "weekly_feature_snapshot": FEATURE_SNAPSHOT_SQL,
    "feature_snapshot_backfill": FEATURE_SNAPSHOT_BACKFILL_SQL,
    "extract_csv_round_trip": COURSE_HISTORY_SQL,
    "ingest_source_tables": INGEST_SOURCE_TABLES_SQL,
    "extract_all": EXTRACT_ALL_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "snapshot_overview": SNAPSHOT_OVERVIEW_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "numeric_histograms": NUMERIC_HISTOGRAMS_SQL,
    "top_values": TOP_VALUES_SQL,
    "correlations": CORRELATIONS_SQL,
    "snapshot_preview": SNAPSHOT_PREVIEW_SQL,
    "snapshot_duplicate_keys": SNAPSHOT_DUPLICATE_KEYS_SQL,
    "demographic_vocabulary": DEMOGRAPHIC_VOCABULARY_SQL,
    "train_only_vocabulary": TRAIN_ONLY_VOCABULARY_SQL,
    "model_matrix": MODEL_MATRIX_SQL,
    "temporal_split": TEMPORAL_SPLIT_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "class_weight": CLASS_WEIGHT_SQL,
    "gpa_imputation": GPA_IMPUTATION_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "binary_metrics": BINARY_METRICS_SQL,
    "roc_auc": ROC_AUC_SQL,
    "hard_label_auc": HARD_LABEL_AUC_SQL,
}
