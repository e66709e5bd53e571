"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "termsight") -> SparkSession:
    """A local session for tests and single-machine runs.

    On a cluster, build the session with the cluster's own settings instead;
    the jobs only rely on AQE being on and on ``spark.checkpoint.dir``.
    """
    os.environ.setdefault("SPARK_LOCAL_IP", "127.0.0.1")
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and stream checkpoints.

    This is the session's ``spark.checkpoint.dir``. Only when it is unset in a
    run with a local master, a fresh folder is made and registered as the
    checkpoint folder, so that ``DataFrame.checkpoint()`` and the jobs agree on
    it. On any other master an unset folder is an error, because each executor
    would write to its own disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not re.fullmatch(r"local(\[[^\]]*\])?", master):
        raise RuntimeError(
            f"spark.checkpoint.dir is not set, and master {master} has executors on other machines: "
            "set it to a folder that the driver and every executor share"
        )
    folder = tempfile.mkdtemp(prefix="termsight-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "results") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return a frame reading it back.

    Used where one result feeds several later plans: it is computed once, its
    lineage is cut, the files survive the loss of any executor, and later
    plans still read only the columns and row groups that they need.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
