"""Column expressions used by the extracts and the feature table.

Every function returns a native Spark ``Column``, so all of them stay inside
whole-stage code generation; none is a Python UDF.
"""

from termsight.functions.dates import age_in_term, week_number
from termsight.functions.flags import (
    course_key,
    is_absent,
    is_developmental,
    is_full_time,
    is_online,
    is_withdrawn,
    major_changed,
    sql_contains,
    sql_equals,
    sql_starts_with,
)
from termsight.functions.terms import (
    code_length_is_4,
    code_year,
    eligible_term_name,
    is_fall_or_spring_code,
    is_feature_term,
    is_regular_term,
    season,
    term_prefix,
    two_digit_year_bounds,
)

__all__ = [
    "age_in_term",
    "code_length_is_4",
    "code_year",
    "course_key",
    "eligible_term_name",
    "is_absent",
    "is_developmental",
    "is_fall_or_spring_code",
    "is_feature_term",
    "is_full_time",
    "is_online",
    "is_regular_term",
    "is_withdrawn",
    "major_changed",
    "season",
    "sql_contains",
    "sql_equals",
    "sql_starts_with",
    "term_prefix",
    "two_digit_year_bounds",
    "week_number",
]
