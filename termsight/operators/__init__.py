"""Reusable DataFrame operators for entity-by-period data."""

from termsight.operators.history import previous_value, prior_ratio, running_ratio, running_record_counts
from termsight.operators.joins import restrict_to, spread_join
from termsight.operators.ranges import sums_before
from termsight.operators.sets import stack

__all__ = [
    "previous_value",
    "prior_ratio",
    "restrict_to",
    "running_ratio",
    "running_record_counts",
    "spread_join",
    "stack",
    "sums_before",
]
