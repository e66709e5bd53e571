"""Relational sources read over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    schema: T.StructType | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Load a table, or the result of a query, from a relational database.

    A table name may be read in parallel: with ``partition_column`` and its
    bounds, Spark issues ``num_partitions`` range queries. Text starting with
    SELECT is sent as a query (one partition). Filters and column selections
    applied later are pushed into the SQL. With ``schema`` the columns are
    cast to the declared types, so the record system's types never leak.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if table_or_query.lstrip().upper().startswith("SELECT"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
        if partition_column is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions or 1))
            )
    df = reader.load()
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
