"""Sources and sinks: checked reads, CSV round trips, the snapshot store and JDBC."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from compare import diff_rows
from termsight.sources.files import (
    EmptySnapshotStoreError,
    read_csv,
    read_latest_snapshot,
    read_snapshot_store,
    write_csv,
    write_snapshot,
)
from termsight.sources.jdbc import read_jdbc
from termsight.sources.schemas import COURSE_HISTORY_SCHEMA
from termsight.sources.tables import SchemaMismatchError, read_table

# Made-up text values that CSV files tend to mangle.
AWKWARD = [
    ("Fall 2023", "B23Q", 1, "MATH", "0305", "NT1", 3.0, "W ", 18, 1),
    ("Fall 2023", "B23Q", 2, "ENGL", "0001", " 001", None, None, None, 0),
    ('Say "hi", then', "B23Q", 3, "HIST,ORY", "1301", "", 0.0, "NA", 19, 1),
    ("Línea\nnueva", "B23Q", 4, "N/A", "None", "  ", 1.5, "", 20, 0),
    ("Café ü 😀", "B23Q", 5, None, "1301", "E01", 4.0, "A", 21, 1),
]


def test_csv_round_trip_keeps_text(spark, scratch):
    df = spark.createDataFrame(AWKWARD, COURSE_HISTORY_SCHEMA)
    write_csv(df, f"{scratch}/ch")
    back = read_csv(spark, f"{scratch}/ch", COURSE_HISTORY_SCHEMA)
    only_written, only_read = diff_rows(df.toPandas(), back.toPandas())
    assert not only_written and not only_read


def test_csv_extra_null_tokens(spark, scratch):
    df = spark.createDataFrame(AWKWARD, COURSE_HISTORY_SCHEMA)
    write_csv(df, f"{scratch}/ch")
    back = read_csv(spark, f"{scratch}/ch", COURSE_HISTORY_SCHEMA, null_tokens=["NA", "N/A"])
    assert back.where(F.col("grade").isNull()).count() == 2
    assert back.where(F.col("department").isNull()).count() == 2


def test_type_mismatch_fails_the_read(spark, scratch):
    spark.createDataFrame([(1, 7, 3, "A")], "student_uid long, term_id string, offer_id long, grade string") \
        .write.parquet(f"{scratch}/enrollment.parquet")
    with pytest.raises(SchemaMismatchError):
        read_table(spark, scratch, "enrollment")


def test_int_ids_widen_to_long(spark, scratch):
    spark.createDataFrame([(1, 7, 3, "A")], "student_uid int, term_id int, offer_id int, grade string") \
        .write.parquet(f"{scratch}/enrollment.parquet")
    assert read_table(spark, scratch, "enrollment").schema["term_id"].dataType.simpleString() == "bigint"


def _snapshot(spark, value: int):
    return spark.createDataFrame([(value, "B23Q")], "student_id long, term_code string")


def test_snapshot_store_replaces_only_the_written_week(spark, scratch):
    store = f"{scratch}/store"
    write_snapshot(_snapshot(spark, 3), store, 3)
    write_snapshot(_snapshot(spark, 4), store, 4)
    write_snapshot(_snapshot(spark, 33), store, 3)
    schema = _snapshot(spark, 0).schema
    rows = sorted(tuple(r) for r in read_snapshot_store(spark, store, schema).collect())
    assert rows == [(3, 33, "B23Q"), (4, 4, "B23Q")]


def test_a_failed_write_leaves_the_week_as_it_was(spark, scratch):
    store = f"{scratch}/store"
    write_snapshot(_snapshot(spark, 3), store, 3)
    failing = spark.range(4).repartition(4).select(
        F.when(F.spark_partition_id() == 1, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long")
        .alias("student_id"),
        F.lit("B23Q").alias("term_code"),
    )
    with pytest.raises(CapturedException):
        write_snapshot(failing, store, 3)
    schema = _snapshot(spark, 0).schema
    assert [tuple(r) for r in read_snapshot_store(spark, store, schema).collect()] == [(3, 3, "B23Q")]


def test_latest_snapshot_compares_weeks_as_numbers(spark, scratch):
    store = f"{scratch}/store"
    for week in (3, 9, 10):
        write_snapshot(_snapshot(spark, week), store, week)
    schema = _snapshot(spark, 0).schema
    assert [r["student_id"] for r in read_latest_snapshot(spark, store, schema).collect()] == [10]


def test_empty_store_is_an_error(spark, scratch):
    with pytest.raises(EmptySnapshotStoreError):
        read_latest_snapshot(spark, f"{scratch}", _snapshot(spark, 0).schema)


def test_jdbc_partitioned_read_with_pushed_filter(spark, scratch):
    # An embedded, in-memory database inside this JVM; no server or port is involved.
    url = f"jdbc:derby:memory:{scratch.rsplit('/', 1)[-1].replace('-', '')};create=true"
    rows = spark.range(100).select(F.col("id").alias("offer_id"), (F.col("id") % 7).alias("term_id"))
    rows.write.jdbc(url, "offers", mode="overwrite")
    df = read_jdbc(spark, url, "offers", partition_column="offer_id", lower_bound=0, upper_bound=100,
                   num_partitions=4)
    assert df.rdd.getNumPartitions() == 4
    assert df.where(F.col("term_id") == 3).count() == 14
    # Spark creates the columns with quoted lower-case names, which this database keeps case-sensitive.
    query = read_jdbc(spark, url, 'SELECT "offer_id" FROM offers WHERE "offer_id" < 10')
    assert query.count() == 10
