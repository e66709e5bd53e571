"""Point-in-time aggregates over entity-by-period panels.

Each operator first collapses rows to one row per entity and period (or per
entity, item and period), so window partitions hold at most one row per
period. A window partition therefore never grows with the number of raw rows,
only with the number of periods, which keeps a very active entity from
becoming one huge task.

Periods are compared with the column's natural order; for term codes that is
binary string order, which is time order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def prior_ratio(
    per_period: DataFrame,
    entity: str | Sequence[str],
    period: str,
    numerator: str,
    denominator: str,
    out: str,
) -> DataFrame:
    """Ratio of pooled totals over the entity's strictly earlier periods.

    ``per_period`` must hold one row per entity and period. Rows without an
    earlier period get a null ratio. Later periods never change a value.
    """
    w = Window.partitionBy(*_cols(entity)).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    num = F.sum(numerator).over(w)
    den = F.sum(denominator).over(w)
    return per_period.withColumn(out, F.when(den > 0, num / den))


def running_ratio(
    per_period: DataFrame,
    entity: str | Sequence[str],
    period: str,
    numerator: str,
    denominator: str,
    out: str,
) -> DataFrame:
    """Ratio of pooled totals over the entity's periods up to and including this one.

    ``per_period`` must hold one row per entity and period.
    """
    w = Window.partitionBy(*_cols(entity)).orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    num = F.sum(numerator).over(w)
    den = F.sum(denominator).over(w)
    return per_period.withColumn(out, F.when(den > 0, num / den))


def running_record_counts(
    df: DataFrame,
    entity: str | Sequence[str],
    period: str,
    value: str,
    keys: Sequence[str] = (),
    records: str = "records",
    distinct: str = "distinct_values",
) -> DataFrame:
    """Per entity, period and ``keys``: rows and distinct non-null values of the entity up to and
    including the period.

    Distinct values are counted exactly without collecting them: each value
    is marked once, at its first row for the entity, and the rows and marks
    are summed over a running RANGE frame, so rows of one period count
    together. No join is needed, and every step is partitioned by the entity.
    """
    ent = _cols(entity)
    first = Window.partitionBy(*ent, value).orderBy(period)
    is_first = F.col(value).isNotNull() & (F.row_number().over(first) == F.lit(1))
    marked = df.withColumn("_first", is_first.cast("int"))
    per = marked.groupBy(*ent, period, *keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_first").alias("_new")
    )
    run = Window.partitionBy(*ent).orderBy(period).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select(
        *ent,
        period,
        *keys,
        F.sum("_rows").over(run).cast("long").alias(records),
        F.sum("_new").over(run).cast("long").alias(distinct),
    )


def previous_value(
    df: DataFrame,
    entity: str | Sequence[str],
    order: Sequence[Column | str],
    value: str,
    out: str,
    default: Column | None = None,
) -> DataFrame:
    """The previous row's ``value`` within each entity in the given order.

    The first row gets ``default`` (a column, so it may be the row's own
    value); a null predecessor stays null.
    """
    w = Window.partitionBy(*_cols(entity)).orderBy(*order)
    prev = F.lag(value, 1).over(w)
    if default is None:
        return df.withColumn(out, prev)
    is_first = F.row_number().over(w) == F.lit(1)
    return df.withColumn(out, F.when(is_first, default).otherwise(prev))
