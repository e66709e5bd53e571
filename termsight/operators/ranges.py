"""Running sums over groups that may be larger than one task can sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsight.session import materialize


def sums_before(df: DataFrame, groups: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """``df`` with ``<value>_before``: each value's sum over the group's rows with a smaller ``order``.

    ``df`` must hold one row per group and order value, without nulls there.
    Rows are cut into ranges of (group, order); sums run within each range and
    start from the totals of the group's lower ranges. So every task sorts one
    range, however many rows a group has. The totals are merge-joined: the rows need that shuffle anyway.
    """
    groups = list(groups)
    ranged = df.repartitionByRange(*groups, order).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged, "value-ranges")  # another run could cut the ranges elsewhere
    lower = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*groups, "_range").agg(*(F.sum(v).alias(f"_{v}") for v in values))
    starts = totals.select(*groups, "_range", *(F.coalesce(F.sum(f"_{v}").over(lower), F.lit(0)).alias(f"_{v}_start") for v in values))
    within = Window.partitionBy(*groups, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sums = [(F.col(f"_{v}_start") + F.coalesce(F.sum(v).over(within), F.lit(0))).alias(f"{v}_before") for v in values]
    return ranged.join(starts.hint("merge"), [*groups, "_range"]).select(*df.columns, *sums)
