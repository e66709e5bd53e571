"""Term codes and term names.

A term code is a prefix letter, a two-digit year and a season letter, such as
``B23Q`` (fall 2023) or ``B23C`` (spring 2023); for these codes binary string
order is time order. The display name, such as ``Fall 2023``, ends in the year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from termsight.functions.flags import sql_contains, sql_starts_with


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def term_prefix(code: Column | str) -> Column:
    """First character of the code."""
    return F.substring(_col(code), 1, 1)


def code_year(code: Column | str) -> Column:
    """Characters 2 and 3 as an integer; null unless both are digits."""
    text = F.substring(_col(code), 2, 2)
    return F.when(text.rlike("^[0-9]{2}$"), text.cast("int"))


def season(code: Column | str) -> Column:
    """Last character of the code once trailing spaces are removed."""
    return F.substring(F.rtrim(_col(code)), -1, 1)


def code_length_is_4(code: Column | str) -> Column:
    """The code has exactly four characters once trailing spaces are removed (null gives false)."""
    return F.coalesce(F.length(F.rtrim(_col(code))) == F.lit(4), F.lit(False))


def is_regular_term(code: Column | str, name: Column | str) -> Column:
    """A four-character code whose name lacks 'wk' in any case: the extracts' regular terms.

    Eight-week terms are excluded by name; summers are included.
    """
    return code_length_is_4(code) & F.coalesce(~_col(name).ilike("%wk%"), F.lit(False))


def is_fall_or_spring_code(code: Column | str) -> Column:
    """A four-character code ending in 'Q' (fall) or 'C' (spring), in any case."""
    return code_length_is_4(code) & F.coalesce(F.upper(season(code)).isin("Q", "C"), F.lit(False))


def is_feature_term(code: Column | str, first_year: int = 17) -> Column:
    """Codes for which feature rows are produced: prefix 'B', year >= first_year, season 'Q' or 'C'.

    These comparisons are exact: case matters and the last character is taken as stored.
    """
    c = _col(code)
    return F.coalesce(
        (term_prefix(c) == F.lit("B"))
        & (code_year(c) >= F.lit(first_year))
        & F.substring(c, -1, 1).isin("Q", "C"),
        F.lit(False),
    )


def eligible_term_name(name: Column | str) -> Column:
    """Names of terms that define the cohort and labels.

    Flex, quarter and eight-week terms and summers are excluded, ignoring case.
    A null name is excluded.
    """
    n = _col(name)
    return (
        n.isNotNull()
        & ~sql_contains(n, "Flx")
        & ~sql_contains(n, "Qtr")
        & ~sql_contains(n, "wk")
        & ~sql_starts_with(n, "Summer")
    )


def two_digit_year_bounds(as_of: dt.date, years: int) -> tuple[int, int]:
    """The two-digit years ``(year(as_of) - years) mod 100`` and ``year(as_of) mod 100``."""
    return (as_of.year - years) % 100, as_of.year % 100
