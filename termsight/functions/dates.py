"""Date arithmetic: calendar week numbers and age in a term."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sunday_week(day: Column) -> Column:
    # 1970-01-01 was a Thursday, so adding 4 days puts every Sunday on a multiple of 7.
    return F.floor((F.unix_date(day) + F.lit(4)) / F.lit(7))


def week_number(start: Column | str, day: Column | str) -> Column:
    """Week of ``day`` counted from ``start``: Sunday-to-Saturday weeks crossed, plus one.

    A day in the start's own week is week 1; a Saturday start makes the next
    day, a Sunday, week 2. Days before the start's week give 0 or less, and a
    null date gives null.
    """
    start_col = F.col(start) if isinstance(start, str) else start
    day_col = F.col(day) if isinstance(day, str) else day
    return (_sunday_week(day_col) - _sunday_week(start_col) + F.lit(1)).cast("int")


def age_in_term(term_name: Column | str, birth_date: Column | str) -> Column:
    """The year that ends a term's display name minus the birth year; birthdays are ignored.

    Null when the name does not end in four digits or the birth date is null.
    """
    name = F.col(term_name) if isinstance(term_name, str) else term_name
    born = F.col(birth_date) if isinstance(birth_date, str) else birth_date
    year_text = F.substring(name, -4, 4)
    year = F.when(year_text.rlike("^[0-9]{4}$"), year_text.cast("int"))
    return (year - F.year(born)).cast("int")
