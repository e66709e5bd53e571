"""File sinks and sources: CSV extracts and the week-partitioned snapshot store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEEK_COLUMN = "week_number"

# CSV options shared by the writer and the reader. Quotes are doubled inside
# quoted values, leading and trailing spaces are kept, and a null is an empty
# unquoted field while an empty string is written as "" -- so text such as
# 'NA', 'N/A' or 'None' stays text and nothing turns into null on the way back.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


# The reader cannot tell a quoted empty field from an unquoted one when both
# map to the same text, so it reads quoted empties as this mark (a NUL
# character, which does not occur in the text columns) and turns it back into
# an empty string.
_EMPTY_MARK = "\u0000"


CSV_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV files with a header row and no index column.

    Values may span lines, so a file is read by one task; the rows of a file are limited for it.
    """
    df.write.mode("overwrite").options(**_CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_tokens: Sequence[str] = ()) -> DataFrame:
    """Read CSV files written by ``write_csv`` with a declared schema.

    Values may span lines. A row that does not fit the schema fails the read.
    ``null_tokens`` lists extra texts, such as ``'N/A'``, to read as null in
    every string column; none by default.
    """
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    tokens = list(null_tokens)

    def restore(name: str):
        col = F.col(name)
        text = F.when(col == F.lit(_EMPTY_MARK), F.lit("")).otherwise(col)
        if tokens:
            text = F.when(col.isin(tokens), F.lit(None)).otherwise(text)
        return text.alias(name)

    return df.select(
        *[restore(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]
    )


# ---------------------------------------------------------------------------
# Snapshot store: one Parquet partition per week number
# ---------------------------------------------------------------------------


def write_snapshot(df: DataFrame, root: str, week: int | None = None, weeks: Sequence[int] = ()) -> None:
    """Replace the snapshot of one week (or of every week present in ``df``), keeping all other weeks.

    With ``week`` the rows get that week number; without it ``df`` must carry
    a ``week_number`` column. The write uses dynamic partition overwrite:
    files are staged and only the weeks written are swapped in at commit, so
    a stopped attempt leaves the previous files of those weeks in place.
    ``weeks`` names weeks that ``df`` stands for even where it has no row; such
    weeks, and a ``week`` without rows, are empty afterwards.
    """
    rows = df.withColumn(WEEK_COLUMN, F.lit(week).cast("int")) if week is not None else df
    asked = sorted({*weeks, *([week] if week is not None else [])})
    written = Observation()
    counts = [F.count_if(F.col(WEEK_COLUMN) == w).alias(f"week_{w}") for w in asked]
    (
        (rows.observe(written, *counts) if asked else rows).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(WEEK_COLUMN)
        .parquet(root)
    )
    # A dynamic overwrite leaves a week alone that has no rows: it gets an empty table of its own.
    for empty in [w for w in asked if not written.get.get(f"week_{w}")]:
        nothing = df.sparkSession.createDataFrame([], rows.drop(WEEK_COLUMN).schema)
        nothing.write.mode("overwrite").parquet(f"{root}/{WEEK_COLUMN}={empty}")


def read_snapshot_store(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every row of the store, with ``week_number`` (an integer) taken from its partition, first."""
    full = T.StructType([*schema.fields, T.StructField(WEEK_COLUMN, T.IntegerType(), True)])
    df = spark.read.schema(full).parquet(root)
    return df.select(WEEK_COLUMN, *schema.fieldNames())


def read_snapshot_week(spark: SparkSession, root: str, schema: T.StructType, week: int) -> DataFrame:
    """The rows of one week, without the week column; the filter prunes to that partition."""
    return read_snapshot_store(spark, root, schema).where(F.col(WEEK_COLUMN) == F.lit(week)).drop(WEEK_COLUMN)


class EmptySnapshotStoreError(FileNotFoundError):
    """The snapshot store holds no week."""


def read_latest_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of the highest week number, compared as numbers (week 10 beats week 9).

    The maximum is a scalar subquery on the partition column, so only that
    week's files are read for the rows. An empty store is an error.
    """
    store = read_snapshot_store(spark, root, schema)
    if store.select(WEEK_COLUMN).isEmpty():
        raise EmptySnapshotStoreError(f"no snapshot under {root}")
    latest = store.agg(F.max(WEEK_COLUMN)).scalar()
    return store.where(F.col(WEEK_COLUMN) == latest).drop(WEEK_COLUMN)
