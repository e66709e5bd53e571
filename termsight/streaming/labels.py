"""Withdrawal labels maintained as enrollment rows arrive in appended files.

The stream keeps, per uid and eligible term, whether any grade so far is a
withdrawal, in Spark's state store; the changed labels of each micro-batch
go to a changelog. A label appears with the first enrollment row of its
student-term and, being a maximum, a 1 stays 1. Reading the latest labels
and pooling the uids of one student id gives the batch label table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from termsight.functions import sql_equals
from termsight.plans import extracts as X
from termsight.plans.params import DEFAULT_PARAMS, RunParams
from termsight.sources.schemas import SOURCE_SCHEMAS
from termsight.sources.tables import SourceTables
from termsight.streaming.changelog import changelog_writer, latest_rows

UID_LABEL_SCHEMA = T.StructType(
    [
        T.StructField("student_uid", T.LongType()),
        T.StructField("term_code", T.StringType()),
        T.StructField("target", T.IntegerType()),
    ]
)


def read_enrollment_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Enrollment rows from Parquet files appended to ``folder``, oldest file first."""
    return (
        spark.readStream.schema(SOURCE_SCHEMAS["enrollment"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def uid_labels(enrollment: DataFrame, src: SourceTables, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Per uid and eligible term, 1 if any grade so far is a withdrawal; a streaming aggregate."""
    terms = X.eligible_term_ids(src, params)
    return (
        enrollment.select("student_uid", "term_id", "grade")
        .join(terms, "term_id")
        .groupBy("student_uid", "term_code")
        .agg(F.max(sql_equals("grade", "W").cast("int")).alias("target"))
    )


def start_label_stream(
    enrollment: DataFrame,
    src: SourceTables,
    changelog_root: str,
    checkpoint: str,
    params: RunParams = DEFAULT_PARAMS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream: labels in update mode into the changelog, with progress in ``checkpoint``."""
    writer = (
        uid_labels(enrollment, src, params)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(changelog_root))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_labels(spark: SparkSession, changelog_root: str, src: SourceTables) -> DataFrame:
    """The label table: latest label per uid and term, pooled per student id."""
    latest = latest_rows(spark, changelog_root, UID_LABEL_SCHEMA, ("student_uid", "term_code"))
    return (
        latest.join(src.student.select("student_uid", "student_id"), "student_uid")
        .groupBy("student_id", "term_code")
        .agg(F.max("target").cast("int").alias("target"))
    )
