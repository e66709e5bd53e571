"""Set operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def stack(*frames: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates; columns missing from a frame become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
