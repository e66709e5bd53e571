"""Run parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RunParams:
    """Parameters of one extract, feature and model run.

    ``as_of`` replaces the database clock, so a run is reproducible: terms
    start no later than its year, offerings must have started by it, and the
    current term's week is counted up to it.
    """

    as_of: dt.date = dt.date(2023, 10, 1)
    first_year: int = 2017
    current_term_name: str = "Fall 2023"
    major_years: int = 10
    week: int = 3
    feature_first_year: int = 17
    valid_term: str = "B23C"
    test_term: str = "B23Q"
    seed: int = 7

    def with_week(self, week: int) -> "RunParams":
        return replace(self, week=week)


DEFAULT_PARAMS = RunParams()
