"""The extract and feature jobs as written tables.

``run_extracts`` writes the six extracts for one ``as_of``;
``write_weekly_snapshot`` reads them back with their declared schemas and
writes week N's feature table into the snapshot store, replacing only that
week; ``backfill_snapshots`` writes many weeks in one job.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight.operators import stack
from termsight.plans import extracts as X
from termsight.plans import features as FT
from termsight.plans.params import DEFAULT_PARAMS, RunParams
from termsight.sources.files import WEEK_COLUMN, read_snapshot_store, read_snapshot_week, write_snapshot
from termsight.sources.schemas import EXTRACT_SCHEMAS, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from termsight.sources.tables import SourceTables


def run_extracts(src: SourceTables, out_root: str, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Write the six extracts for one ``as_of`` under ``out_root/<extract name>``.

    Each output is replaced whole. The cohort is written first and read back
    to restrict the other extracts, so it is computed once; the other five
    are then written as concurrent jobs. A rerun after a
    stop rewrites all six with the same ``as_of``. Returns one row per
    extract with the rows written.
    """
    spark = src.enrollment.sparkSession
    path = {name: f"{out_root}/{name}" for name in EXTRACT_SCHEMAS}

    def write(name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(path[name])

    write("student_cohort", X.student_cohort(src, params))
    cohort = read_extract(spark, out_root, "student_cohort").select("student_id").distinct()
    others = {
        "withdrawal_labels": X.withdrawal_labels(src, params),
        "attendance_history": X.attendance_history(src, params, cohort),
        "major_history": X.major_history(src, params, cohort),
        "course_history": X.course_history(src, params, cohort),
        "gpa_history": X.gpa_history(src, params, cohort, ordered=True),
    }
    # The five writes are independent jobs; submitted together, the scheduler
    # fills the executors that one job's last tasks leave idle.
    with ThreadPoolExecutor(max_workers=len(others)) as pool:
        for done in [pool.submit(write, name, df) for name, df in others.items()]:
            done.result()
    counts = [
        read_extract(spark, out_root, name)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("extract_name"), "row_count", F.lit(i).alias("_order"))
        for i, name in enumerate(EXTRACT_SCHEMAS)
    ]
    return stack(*counts).orderBy("_order").drop("_order")


def read_extract(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """One written extract, read with its declared schema."""
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(f"{out_root}/{name}")


def read_extracts(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    return {name: read_extract(spark, out_root, name) for name in EXTRACT_SCHEMAS}


def write_weekly_snapshot(
    spark: SparkSession, extracts_root: str, store_root: str, week: int, params: RunParams = DEFAULT_PARAMS
) -> DataFrame:
    """Write week ``week``'s feature table into the snapshot store and return its rows.

    Only that week's partition is replaced; other weeks stay as they are.
    """
    table = FT.feature_table(FT.feature_parts(read_extracts(spark, extracts_root), params.with_week(week)))
    write_snapshot(table, store_root, week)
    return read_snapshot_week(spark, store_root, SNAPSHOT_SCHEMA, week)


def weekly_feature_tables(extracts: dict[str, DataFrame], weeks: Iterable[int], params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """The feature tables of several weeks in one plan, with ``week_number`` first.

    Only the absence rate depends on the week, so every other part is
    computed once and joined to the absence rows of all requested weeks, by
    merge joins as in ``feature_table``.
    """
    weeks = sorted(set(weeks))
    parts = FT.feature_parts(extracts, params)
    absence = (
        extracts["attendance_history"]
        .where(F.col("week_number").isin(weeks))
        .select("student_id", "term_code", F.col("week_number").alias(WEEK_COLUMN), "absence_rate")
    )
    keys = ["student_id", "term_code"]
    joined = parts.courses.drop("plain_repeat_share").where(F.col("prior_drop_rate").isNotNull())
    for part in (parts.major_term_features, parts.gpa_history, absence, parts.withdrawal_labels):
        joined = joined.join(part.hint("merge"), keys)
    joined = joined.join(parts.demographics.hint("merge"), "student_id")
    return joined.select(WEEK_COLUMN, *SNAPSHOT_COLUMNS).distinct()


def backfill_snapshots(
    spark: SparkSession,
    extracts_root: str,
    store_root: str,
    weeks: Iterable[int] = range(1, 17),
    params: RunParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Write the snapshots of many weeks in one job, one partition per week.

    The job commits all of its weeks together, so a stopped run leaves no
    partial week behind, and a rerun writes every week once. Weeks without
    rows are empty afterwards, whatever they held before. Returns the store's rows of those weeks.
    """
    weeks = sorted(set(weeks))
    table = weekly_feature_tables(read_extracts(spark, extracts_root), weeks, params)
    write_snapshot(table, store_root, weeks=weeks)
    return read_snapshot_store(spark, store_root, SNAPSHOT_SCHEMA).where(F.col(WEEK_COLUMN).isin(weeks))
