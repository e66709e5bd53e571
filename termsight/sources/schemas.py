"""Declared schemas of the raw student-record tables and of the derived extracts.

Schemas are declared rather than inferred, so that course numbers such as
``0305`` stay text and a stored column of the wrong type fails the read.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LONG, INT, DOUBLE, STRING, DATE = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.DateType()
TIMESTAMP_NTZ = T.TimestampNTZType()

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "term_calendar": _schema(
        ("term_id", LONG), ("term_code", STRING), ("term_name", STRING), ("start_date", DATE), ("end_date", DATE)
    ),
    "student": _schema(("student_uid", LONG), ("student_id", LONG), ("birth_date", DATE)),
    "student_demographics": _schema(
        ("student_uid", LONG), ("gender", STRING), ("is_hispanic", STRING), ("ethnic_origin_id", LONG)
    ),
    "glossary": _schema(("glossary_id", LONG), ("category", STRING), ("display_text", STRING)),
    "course_offering": _schema(
        ("offer_id", LONG),
        ("term_id", LONG),
        ("department", STRING),
        ("course_number", STRING),
        ("section", STRING),
        ("credits", DOUBLE),
        ("start_date", DATE),
        ("end_date", DATE),
    ),
    "enrollment": _schema(("student_uid", LONG), ("term_id", LONG), ("offer_id", LONG), ("grade", STRING)),
    "student_status": _schema(
        ("status_id", LONG), ("student_uid", LONG), ("term_id", LONG), ("load_status_id", LONG)
    ),
    "student_program": _schema(("status_id", LONG), ("major_id", LONG)),
    "major_minor": _schema(("major_id", LONG), ("major_name", STRING), ("program_level", STRING)),
    "student_attendance": _schema(
        ("student_uid", LONG),
        ("offer_id", LONG),
        ("term_id", LONG),
        ("attendance_date", DATE),
        ("comment", STRING),
        ("entered_at", TIMESTAMP_NTZ),
    ),
    "cumulative_gpa": _schema(("student_uid", LONG), ("term_id", LONG), ("term_gpa", DOUBLE), ("cum_gpa", DOUBLE)),
}

# The order in which the raw tables are listed and ingested.
SOURCE_TABLES: tuple[str, ...] = (
    "term_calendar",
    "student",
    "student_demographics",
    "glossary",
    "course_offering",
    "enrollment",
    "student_status",
    "student_program",
    "major_minor",
    "student_attendance",
    "cumulative_gpa",
)

COURSE_HISTORY_SCHEMA = _schema(
    ("term_name", STRING),
    ("term_code", STRING),
    ("student_id", LONG),
    ("department", STRING),
    ("course_number", STRING),
    ("section", STRING),
    ("credits", DOUBLE),
    ("grade", STRING),
    ("age", INT),
    ("is_full_time", INT),
)

LABEL_SCHEMA = _schema(("student_id", LONG), ("term_code", STRING), ("target", INT))
COHORT_SCHEMA = _schema(("student_id", LONG), ("ethnicity", STRING), ("gender", STRING), ("is_hispanic", STRING))
MAJOR_HISTORY_SCHEMA = _schema(("student_id", LONG), ("term_code", STRING), ("major", STRING), ("last_major", STRING))
ATTENDANCE_HISTORY_SCHEMA = _schema(
    ("student_id", LONG), ("term_code", STRING), ("week_number", INT), ("absence_rate", DOUBLE)
)
GPA_HISTORY_SCHEMA = _schema(("student_id", LONG), ("term_code", STRING), ("last_cum_gpa", DOUBLE))

# The six extracts and their declared schemas, in the order the extract step runs them.
EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "withdrawal_labels": LABEL_SCHEMA,
    "student_cohort": COHORT_SCHEMA,
    "attendance_history": ATTENDANCE_HISTORY_SCHEMA,
    "major_history": MAJOR_HISTORY_SCHEMA,
    "course_history": COURSE_HISTORY_SCHEMA,
    "gpa_history": GPA_HISTORY_SCHEMA,
}

# The weekly feature snapshot, in output column order.
SNAPSHOT_SCHEMA = _schema(
    ("student_id", LONG),
    ("credits_attempted", DOUBLE),
    ("is_full_time", INT),
    ("age", INT),
    ("developmental_courses", LONG),
    ("online_courses", LONG),
    ("repeat_rate", DOUBLE),
    ("prior_drop_rate", DOUBLE),
    ("term_code", STRING),
    ("major_changed", INT),
    ("major_records", LONG),
    ("distinct_majors", LONG),
    ("last_cum_gpa", DOUBLE),
    ("absence_rate", DOUBLE),
    ("ethnicity", STRING),
    ("gender", STRING),
    ("is_hispanic", STRING),
    ("target", INT),
)
SNAPSHOT_COLUMNS: tuple[str, ...] = tuple(SNAPSHOT_SCHEMA.fieldNames())
