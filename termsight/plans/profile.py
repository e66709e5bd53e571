"""Profiling of the feature snapshot: missing values, size, per-column statistics,
histograms, frequent values, correlations and a preview.

Column statistics run on a long (column, value) form grouped by column, so
the columns are profiled in parallel and every aggregate is partial
(map-side) except the exact quantiles. ``approx_quantiles`` is the variant
for tables too large for exact ones. Results are merge-joined, and a number per
column is looked up in a scalar subquery: a broadcast of even a few rows takes
a whole memory page (up to 64 MB) on Spark's driver and on every executor.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsight.operators import sums_before
from termsight.session import materialize

# Numeric snapshot columns that the statistics cover, in snapshot order.
PROFILE_COLUMNS = (
    "student_id",
    "credits_attempted",
    "is_full_time",
    "age",
    "developmental_courses",
    "online_courses",
    "repeat_rate",
    "prior_drop_rate",
    "major_changed",
    "major_records",
    "distinct_majors",
    "last_cum_gpa",
    "absence_rate",
    "target",
)

# The numeric feature columns whose pairwise correlations are reported (no key).
CORRELATION_COLUMNS = PROFILE_COLUMNS[1:]

# Discrete snapshot columns whose most frequent values are reported.
DISCRETE_COLUMNS = (
    "term_code",
    "ethnicity",
    "gender",
    "is_hispanic",
    "is_full_time",
    "age",
    "developmental_courses",
    "online_courses",
    "major_changed",
    "major_records",
    "distinct_majors",
    "target",
)

# Values are summed as shares of their column's power of ten: 20 places, and room for 10^17 rows.
MEAN_TYPE = T.DecimalType(38, 20)

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
QUANTILE_NAMES = ("p05", "p25", "p50", "p75", "p95")


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: its position (from 1) and the rows whose value is null, or NaN for doubles."""
    cols = list(df.columns)
    wide = df.agg(*[F.count_if(_missing(df, c)).alias(f"_{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', {i + 1}, `_{i}`" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, position, null_count)").select(
        "column_name", F.col("position").cast("int"), F.col("null_count").cast("long")
    )


def snapshot_overview(df: DataFrame, keys: Sequence[str] = ("student_id", "term_code")) -> DataFrame:
    """Rows, columns, rows repeating an earlier row, missing cells and distinct keys, in one row."""
    cols = list(df.columns)
    missing = reduce(lambda a, b: a + b, [F.count_if(_missing(df, c)) for c in cols])
    # Distinct counts of whole rows and of keys; grouping treats nulls (and NaN) as equal values.
    totals = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        missing.alias("missing_cells"),
        F.count_distinct(F.struct(*cols)).alias("_distinct"),
        F.count_distinct(F.struct(*keys)).alias("student_terms"),
    )
    return totals.select(
        "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"),
        (F.col("row_count") - F.col("_distinct")).alias("duplicate_rows"),
        F.col("missing_cells").cast("long"),
        "student_terms",
    )


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(column_name, value) rows for the present, non-NaN values of numeric columns, as doubles, beside the ``keep`` columns."""
    wide = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns])
    long = wide.unpivot(list(keep), list(columns), "column_name", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _of_column(rows: DataFrame, value: Column) -> Column:
    """The ``value`` that ``rows``, a table of one row per ``column_name``, holds for the current row's column."""
    by_name = F.map_from_entries(F.collect_list(F.struct("column_name", value.alias("value"))))
    return rows.agg(by_name).scalar()[F.col("column_name")]


def interpolated_quantiles(long: DataFrame, probs: Sequence[float] = QUANTILES) -> DataFrame:
    """Exact quantiles per ``column_name`` of a long (column_name, value) table, without sorting a column in one task.

    The quantile at q interpolates linearly between the values at ranks
    floor(h) and floor(h) + 1, h = q·(n − 1). Every distinct value is counted
    once and knows how many values lie below it, so it knows which of the
    wanted ranks it holds.
    """
    counted = sums_before(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")), ["column_name"], "value", ["n"])
    sizes = counted.groupBy("column_name").agg(F.sum("n").alias("_n"))
    ranked = counted.withColumn("_n", _of_column(sizes, F.col("_n")))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("n_before") <= rank) & (rank < F.col("n_before") + F.col("n")), F.col("value")))

    wanted, values = [F.lit(q) * (F.col("_n") - 1) for q in probs], []
    for i, h in enumerate(wanted):
        values += [at(F.floor(h)).alias(f"_low{i}"), at(F.least(F.floor(h) + 1, F.col("_n") - 1)).alias(f"_high{i}")]
    found = ranked.groupBy("column_name", "_n").agg(*values)
    between = [F.col(f"_low{i}") + (h - F.floor(h)) * (F.col(f"_high{i}") - F.col(f"_low{i}")) for i, h in enumerate(wanted)]
    return found.select("column_name", F.array(*between).alias("_q"))


def column_profile(df: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS, exact_quantiles: bool = True) -> DataFrame:
    """Per numeric column: counts, extremes, mean, sample deviation, quantiles, skewness and kurtosis.

    Nulls and NaN are ignored. Quantiles interpolate linearly at rank
    q·(n − 1) (see ``interpolated_quantiles``); with ``exact_quantiles`` off they
    come from sketches alone. Skewness and excess kurtosis carry the usual
    sample bias corrections; std is null below 2 values, skewness below 3
    and kurtosis below 4 values, and both are null for a constant column.
    """
    long = long_values(df, columns)
    most = long.groupBy("column_name").agg(F.max(F.abs("value")).alias("_most"))
    power = F.when(F.col("_most") > 0, F.pow(F.lit(10.0), F.floor(F.log10("_most")))).otherwise(1.0)
    scaled = long.withColumn("_power", _of_column(most, power))
    share = (F.col("value") / F.col("_power")).try_cast(MEAN_TYPE)
    n = F.count(F.lit(1))
    moments = [
        n.alias("value_count"),
        F.count_distinct("value").alias("distinct_count"),
        F.count_if(F.col("value") == 0).alias("zero_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        # Summed as decimals, so the mean does not depend on the order rows are added in.
        F.when(F.max("_power") == float("inf"), F.avg("value"))
        .otherwise(F.avg(share).cast("double") * F.max("_power")).alias("mean"),
        F.stddev_samp("value").alias("_std"),
        F.stddev_pop("value").alias("_std_pop"),
        F.skewness("value").alias("_g1"),
        F.kurtosis("value").alias("_g2"),
    ]
    if exact_quantiles:
        stats = scaled.groupBy("column_name").agg(*moments).join(interpolated_quantiles(long).hint("merge"), "column_name", "left")
    else:
        stats = scaled.groupBy("column_name").agg(
            *moments, F.percentile_approx("value", list(QUANTILES), 10000).alias("_q")
        )
    nn = F.col("value_count").cast("double")
    constant = F.col("_std_pop") == 0
    skew = F.when((F.col("value_count") >= 3) & ~constant, F.col("_g1") * F.sqrt(nn * (nn - 1)) / (nn - 2))
    kurt = F.when(
        (F.col("value_count") >= 4) & ~constant,
        ((nn + 1) * F.col("_g2") + 6) * (nn - 1) / ((nn - 2) * (nn - 3)),
    )
    order = {c: i for i, c in enumerate(columns)}
    names = df.sparkSession.createDataFrame(list(order.items()), "column_name string, _order int")
    return (
        names.join(stats.hint("merge"), "column_name", "left")
        .select(
            "column_name",
            F.coalesce("value_count", F.lit(0)).cast("long").alias("value_count"),
            F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
            F.coalesce("zero_count", F.lit(0)).cast("long").alias("zero_count"),
            "min_value",
            "max_value",
            "mean",
            F.when(F.col("value_count") >= 2, F.col("_std")).alias("std"),
            *[F.col("_q")[i].alias(name) for i, name in enumerate(QUANTILE_NAMES)],
            skew.alias("skewness"),
            kurt.alias("kurtosis"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


def approx_quantiles(df: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th to 95th percentiles per column, each an actual value within 1/accuracy of its rank.

    Uses mergeable quantile sketches, so no column is ever sorted; a column
    without values gives nulls.
    """
    long = long_values(df, columns)
    sketches = long.groupBy("column_name").agg(
        F.percentile_approx("value", list(QUANTILES), accuracy).alias("_q")
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _order int")
    return (
        names.join(sketches.hint("merge"), "column_name", "left")
        .select("column_name", *[F.col("_q")[i].alias(name) for i, name in enumerate(QUANTILE_NAMES)], "_order")
        .orderBy("_order")
        .drop("_order")
    )


def numeric_histograms(df: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS, bins: int = 50) -> DataFrame:
    """Equal-width histograms from each column's min to its max, empty bins included.

    A value v falls in bin floor((v − min) / (max − min) × bins) + 1 and the
    maximum in the last bin. A constant column has one bin with equal edges.
    Columns without values have no rows.
    """
    long = long_values(df, columns)
    bounds = long.groupBy("column_name").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    within = long.withColumn("_bounds", _of_column(bounds, F.struct("_lo", "_hi")))
    binned = within.select("column_name", "value", "_bounds.*").select(
        "column_name",
        F.when(width == 0, F.lit(1))
        .when(F.col("value") >= F.col("_hi"), F.lit(bins))
        .otherwise(F.least(F.floor((F.col("value") - F.col("_lo")) / width * F.lit(bins)) + 1, F.lit(bins)))
        .cast("int")
        .alias("bin"),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("row_count"))
    grid = bounds.select(
        "column_name",
        "_lo",
        "_hi",
        F.explode(F.when(width == 0, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    low = F.when(width == 0, F.col("_lo")).otherwise(F.col("_lo") + width * (F.col("bin") - 1) / F.lit(bins))
    high = F.when(width == 0, F.col("_hi")).otherwise(F.col("_lo") + width * F.col("bin") / F.lit(bins))
    return grid.join(counts.hint("merge"), ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        low.alias("bin_low"),
        high.alias("bin_high"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
    )


def top_values(df: DataFrame, columns: Sequence[str] = DISCRETE_COLUMNS, k: int = 10) -> DataFrame:
    """The k most frequent values per discrete column; ties go to the smaller value.

    Numbers are compared as numbers and text in binary order. Nulls are
    skipped. The ranking window holds one row per distinct value of a
    column, never one per row.
    """
    numeric = {c for c in columns if not isinstance(df.schema[c].dataType, T.StringType)}
    # One pass over the table: every row becomes one (column, text, number) entry per column.
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value_text"),
                (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("_num"),
            )
            for c in columns
        ]
    )
    long = df.select(F.explode(entries).alias("_e")).select("_e.*").where(F.col("value_text").isNotNull())
    counts = long.groupBy("column_name", "value_text", "_num").agg(F.count(F.lit(1)).alias("row_count"))
    w = Window.partitionBy("column_name").orderBy(F.desc("row_count"), F.asc("_num"), F.asc("value_text"))
    return (
        counts.withColumn("rank_no", F.row_number().over(w).cast("int"))
        .where(F.col("rank_no") <= k)
        .select("column_name", "rank_no", "value_text", "row_count")
    )


def _average_ranks(counted: DataFrame) -> DataFrame:
    """Average rank (ties share their mean rank) of both sides' values within each pair's counted rows."""
    sides = F.inline(F.array(*(F.struct(F.lit(s).alias("_side"), F.col(s).alias("_value")) for s in ("x", "y"))))
    counts = counted.select("_pair", "_n", sides).groupBy("_pair", "_side", "_value").agg(F.sum("_n").alias("_n"))
    return sums_before(counts, ["_pair", "_side"], "_value", ["_n"]).select(
        "_pair", "_side", "_value", (F.col("_n_before") + (F.col("_n") + 1) / 2.0).alias("_rank")
    )


def correlations(df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson and Spearman correlation of every column pair, over rows where both are present.

    Spearman is Pearson on average ranks, computed within each pair's rows.
    Ranks are found from value counts, summed up in ranges of values, so no task
    sorts a whole column. Null when a column is constant over the pair's rows
    or fewer than two rows remain.
    """
    cols = list(columns)
    pair_list = list(combinations(range(len(cols)), 2))
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    entries = F.array(
        *[
            F.struct(F.lit(p).alias("_pair"), F.col(cols[a]).alias("x"), F.col(cols[b]).alias("y"))
            for p, (a, b) in enumerate(pair_list)
        ]
    )
    pairs = (
        wide.select(F.explode(entries).alias("_e"))
        .select("_e.*")
        .where(F.col("x").isNotNull() & ~F.isnan("x") & F.col("y").isNotNull() & ~F.isnan("y"))
    )

    # Few distinct value pairs stand for many rows, so only their counts are shuffled.
    counted = pairs.groupBy("_pair", "x", "y").agg(F.count(F.lit(1)).alias("_n"))

    def corr_of(frame: DataFrame, x: str, y: str, method: str) -> DataFrame:
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        agg = frame.groupBy("_pair").agg(
            varies.alias("_varies"),
            F.covar_pop(x, y).alias("_xy"),
            (F.stddev_pop(x) * F.stddev_pop(y)).alias("_spread"),
        )
        return agg.select(
            "_pair", F.lit(method).alias("method"), F.when(F.col("_varies"), F.try_divide("_xy", "_spread")).alias("correlation")
        )

    pearson = corr_of(pairs, "x", "y", "pearson")
    ranks, ranked = _average_ranks(counted), counted
    for side in ("x", "y"):
        of_side = ranks.where(F.col("_side") == side).select("_pair", F.col("_value").alias(side), F.col("_rank").alias(f"_rank{side}"))
        ranked = ranked.join(of_side.hint("merge"), ["_pair", side])
    # Average ranks of n rows always have the mean (n + 1) / 2, so plain weighted sums give their correlation.
    n, x, y = F.col("_n"), F.col("_rankx"), F.col("_ranky")
    sums = ranked.groupBy("_pair").agg(
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("_varies"),
        F.sum(n).alias("_rows"), F.sum(n * x * x).alias("_xx"), F.sum(n * y * y).alias("_yy"), F.sum(n * x * y).alias("_xy"),
    )
    mean = F.col("_rows").cast("double") * F.pow((F.col("_rows") + 1) / 2.0, 2)
    spread = F.sqrt((F.col("_xx") - mean) * (F.col("_yy") - mean))
    spearman = sums.select(
        "_pair", F.lit("spearman").alias("method"), F.when(F.col("_varies"), F.try_divide(F.col("_xy") - mean, spread)).alias("correlation")
    )
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(m, p, cols[a], cols[b], mi) for mi, m in enumerate(("pearson", "spearman")) for p, (a, b) in enumerate(pair_list)],
        "method string, _pair int, column_a string, column_b string, _order int",
    )
    return (
        grid.join(pearson.unionByName(spearman).hint("merge"), ["method", "_pair"], "left")
        .orderBy("_order", "_pair")
        .select("method", "column_a", "column_b", "correlation")
    )


def distribution_shift(df: DataFrame, columns: Sequence[str], split: str = "split", before: str = "train", after: str = "test") -> DataFrame:
    """How far each column's distribution in one split lies from that in another.

    ``distance`` is the largest difference, over all values v, between the two
    shares of rows with a value of at most v (the Kolmogorov-Smirnov
    distance). It is exact: value counts are summed up in ranges, so no task
    sorts a whole column. Nulls and NaN don't count; without values on either
    side the distance is null. One row per column.
    """
    sides = {"n_before": before, "n_after": after}
    values = long_values(df.where(F.col(split).isin(before, after)), columns, keep=[split])
    counted = values.groupBy("column_name", "value").agg(*(F.count_if(F.col(split) == side).alias(n) for n, side in sides.items()))
    running = sums_before(counted, ["column_name"], "value", list(sides))
    totals = counted.groupBy("column_name").agg(*(F.sum(n).alias(f"{n}_total") for n in sides))
    shares = [F.try_divide(F.col(f"{n}_before") + F.col(n), F.col(f"{n}_total")) for n in sides]
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _order int")
    distances = running.join(totals, "column_name").groupBy("column_name").agg(
        F.max("n_before_total").alias("n_before"), F.max("n_after_total").alias("n_after"), F.max(F.abs(shares[0] - shares[1])).alias("distance")
    )
    return names.join(distances, "column_name", "left").orderBy("_order").select(
        "column_name", *(F.coalesce(n, F.lit(0)).alias(f"{side}_count") for n, side in sides.items()), "distance"
    )


def snapshot_preview(df: DataFrame, n: int = 5, keys: Sequence[str] = ("student_id", "term_code")) -> DataFrame:
    """The first n rows ordered by the keys and then every other column, ascending with nulls first."""
    rest = [c for c in df.columns if c not in keys]
    order = [F.col(c).asc_nulls_first() for c in [*keys, *rest]]
    return df.orderBy(*order).limit(n)


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("student_id", "term_code")) -> DataFrame:
    """Keys holding several rows: how many, and how many other columns take more than one value there.

    A null counts as a value. The test is min < max, or some but not all
    values null, so no distinct sets are built.
    """
    others = [c for c in df.columns if c not in keys]
    n = F.count(F.lit(1))
    differs = [
        (
            F.coalesce(F.min(c) < F.max(c), F.lit(False))
            | ((F.count(c) > 0) & (F.count(c) < n))
        ).cast("int")
        for c in others
    ]
    return (
        df.groupBy(*keys)
        .agg(n.alias("row_count"), reduce(lambda a, b: a + b, differs).cast("int").alias("differing_columns"))
        .where(F.col("row_count") >= 2)
    )


# The parts of the full report, by the name of their table.
REPORT_PARTS = {
    "snapshot_overview": snapshot_overview,
    "null_counts": null_counts,
    "column_profile": column_profile,
    "numeric_histograms": numeric_histograms,
    "top_values": top_values,
    "correlations": correlations,
    "snapshot_preview": snapshot_preview,
}


def write_report(snapshot: DataFrame, root: str) -> DataFrame:
    """Write every part of the profile of one snapshot under ``root/<part_name>``, replacing an earlier report whole.

    The snapshot is computed once, so all parts describe the same rows.
    Returns one row per part with the rows written.
    """
    spark = snapshot.sparkSession
    snapshot = materialize(snapshot, "profiled-snapshot")
    written = []
    for name, part in REPORT_PARTS.items():
        part(snapshot).write.mode("overwrite").parquet(f"{root}/{name}")
        written.append((name, spark.read.parquet(f"{root}/{name}").count()))
    return spark.createDataFrame(written, "part_name string, row_count long")
