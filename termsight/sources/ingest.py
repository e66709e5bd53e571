"""Ingest: copy the raw tables into the warehouse with their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from termsight.sources.tables import read_table


def ingest_source_tables(spark: SparkSession, source_root: str, warehouse_root: str) -> DataFrame:
    """Read each raw table with its declared schema and write it unchanged to the warehouse.

    A stored column that cannot be read as its declared type fails the job
    before anything is written. Nothing is deduplicated, trimmed or
    filtered. Returns one row per table, in listing order, with the number of
    rows written (read back from the warehouse copy).
    """
    frames = {name: read_table(spark, source_root, name) for name in SOURCE_TABLES}
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{warehouse_root}/{name}")
    counts = [
        spark.read.schema(SOURCE_SCHEMAS[name])
        .parquet(f"{warehouse_root}/{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count", F.lit(i).alias("_order"))
        for i, name in enumerate(SOURCE_TABLES)
    ]
    return reduce(DataFrame.unionByName, counts).orderBy("_order").drop("_order")
