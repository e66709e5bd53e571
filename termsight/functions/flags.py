"""Row flags and text matching.

Two matching regimes exist on purpose. Matches inside the extracts follow the
record system's SQL collation: they ignore case and trailing spaces
(``sql_equals``, ``sql_contains``). The feature flags compare text exactly, so
``'w'`` is a withdrawal for the label but not for the drop rate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _escape_like(text: str) -> str:
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def sql_equals(c: Column | str, text: str) -> Column:
    """Equality ignoring case and trailing spaces; null never matches."""
    return F.coalesce(F.upper(F.rtrim(_col(c))) == F.lit(text.rstrip(" ").upper()), F.lit(False))


def sql_contains(c: Column | str, text: str) -> Column:
    """Substring match ignoring case; null never matches."""
    return F.coalesce(_col(c).ilike(f"%{_escape_like(text)}%"), F.lit(False))


def sql_starts_with(c: Column | str, text: str) -> Column:
    """Prefix match ignoring case; null never matches."""
    return F.coalesce(_col(c).ilike(f"{_escape_like(text)}%"), F.lit(False))


def is_full_time(load_text: Column | str) -> Column:
    """1 when the load status text contains 'full' in any case, else 0 (null gives 0)."""
    return sql_contains(load_text, "full").cast("int")


def is_absent(comment: Column | str) -> Column:
    """1 when an attendance comment contains 'abs' in any case, else 0 (null gives 0)."""
    return sql_contains(comment, "abs").cast("int")


def course_key(department: Column | str, number: Column | str) -> Column:
    """Department followed by course number with no separator; null if either is null."""
    return F.concat(_col(department), _col(number))


def is_developmental(course_number: Column | str) -> Column:
    """1 when the course number starts with '0' (developmental courses), else 0."""
    return F.coalesce(_col(course_number).startswith("0"), F.lit(False)).cast("int")


def is_online(section: Column | str) -> Column:
    """1 when the section contains 'NT' in exactly that case (online sections), else 0."""
    return F.coalesce(_col(section).contains("NT"), F.lit(False)).cast("int")


def is_withdrawn(grade: Column | str) -> Column:
    """1 when the grade is exactly 'W', else 0; 'w', 'W ' and null give 0."""
    return _col(grade).eqNullSafe(F.lit("W")).cast("int")


def major_changed(major: Column | str, previous: Column | str) -> Column:
    """0 when the major equals the previous one exactly, else 1 (a null on either side gives 1)."""
    return F.when(_col(major) == _col(previous), F.lit(0)).otherwise(F.lit(1))
