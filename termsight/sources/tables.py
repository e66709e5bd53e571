"""Checked reads of the raw student-record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termsight.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES

# The most rows a table may hold to be broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


class SchemaMismatchError(TypeError):
    """A stored column cannot be read as its declared type."""


# Stored types that read losslessly as a wider declared type.
_WIDENINGS = {
    (T.ByteType, T.LongType),
    (T.ShortType, T.LongType),
    (T.IntegerType, T.LongType),
    (T.ByteType, T.IntegerType),
    (T.ShortType, T.IntegerType),
    (T.FloatType, T.DoubleType),
    (T.IntegerType, T.DoubleType),
    (T.TimestampType, T.TimestampNTZType),
}


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    return stored == declared or (type(stored), type(declared)) in _WIDENINGS


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatchError unless every declared column is stored with a readable type."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"{field.name}: missing")
        elif not _readable_as(by_name[field.name], field.dataType):
            problems.append(
                f"{field.name}: stored {by_name[field.name].simpleString()}, declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"table {name}: " + "; ".join(problems))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table with its declared schema.

    The stored schema is taken from the file footers (no data is scanned) and
    compared with the declared one, so a type mismatch fails here instead of
    turning values into nulls.
    """
    declared = schema or SOURCE_SCHEMAS[name]
    path = table_path(root, name)
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class SourceTables:
    """The eleven raw tables as lazy DataFrames.

    Tables are read (and their schemas checked) on first use, so a job only
    touches the tables it needs. ``lookup(name)`` returns a table marked for
    broadcast once its size is proven small; ``is_small(name)`` runs that
    check, once per table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._small: dict[tuple[str, int], bool] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no table {name}")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def is_small(self, name: str, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
        """True when the table is proven to hold at most ``max_rows`` rows (reads at most max_rows + 1).

        Each table is checked once for each limit.
        """
        if (name, max_rows) not in self._small:
            self._small[name, max_rows] = self.table(name).limit(max_rows + 1).count() <= max_rows
        return self._small[name, max_rows]

    def lookup(self, name: str) -> DataFrame:
        """The table with a broadcast hint when it is proven small, else as it is."""
        df = self.table(name)
        return F.broadcast(df) if self.is_small(name) else df

    def small_or_plain(self, name: str, derived: DataFrame) -> DataFrame:
        """``derived``, a filter or projection of table ``name``, hinted for broadcast when the table is small."""
        return F.broadcast(derived) if self.is_small(name) else derived

    def replace(self, **tables: DataFrame) -> "SourceTables":
        frames = {name: self.table(name) for name in SOURCE_TABLES if name not in tables}
        frames.update(tables)
        return SourceTables(self.spark, None, frames)


def read_sources(spark: SparkSession, root: str) -> SourceTables:
    """The raw tables under a folder of ``<table>.parquet`` files, read lazily."""
    return SourceTables(spark, root)


def sources_from_frames(frames: dict[str, DataFrame]) -> SourceTables:
    """Wrap already-loaded DataFrames (a JDBC read, a test fixture) as sources."""
    spark = next(iter(frames.values())).sparkSession
    return SourceTables(spark, None, {name: frames[name] for name in SOURCE_TABLES})
