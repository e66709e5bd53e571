"""Join operators: semi-join restriction, and a lookup join that spreads hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restrict_to(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Keep the rows of ``df`` whose key occurs in ``keys`` (SQL ``IN (subquery)``), without duplicating them."""
    cols = [on] if isinstance(on, str) else list(on)
    return df.join(keys.select(*cols), on=cols, how="left_semi")


def spread_join(fact: DataFrame, lookup: DataFrame, key: str, by: str, parts: int = 16) -> DataFrame:
    """Inner join in which the rows of one ``key`` go to ``parts`` tasks, by the value of ``by``.

    ``lookup`` is copied that many times. For streaming joins, whose skewed
    partitions Spark does not split by itself. It is always a merge join: Spark's
    size estimate leaves the copies out, so it could broadcast far more than it expects.
    """
    copies = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    part = F.pmod(F.xxhash64(by), F.lit(parts)).cast("int")
    return fact.withColumn("_part", part).join(copies.hint("merge"), [key, "_part"]).drop("_part")
