"""The whole weekly run, from source tables to written withdrawal predictions for the current term."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.operators import stack
from termsight.plans import model_prep as MP
from termsight.plans import modeling as ML
from termsight.plans.params import DEFAULT_PARAMS, RunParams
from termsight.plans.snapshots import read_extract, run_extracts, write_weekly_snapshot
from termsight.sources.tables import SourceTables


class NoAttendanceError(ValueError):
    """The term to predict has no attendance marks, so its week is not known."""


@dataclass
class WeeklyRun:
    """The week that a run found, and what it wrote, read back."""

    week: int
    predictions: DataFrame
    class_balance: DataFrame
    report: DataFrame


def latest_week(attendance_history: DataFrame, term_code: str) -> int:
    """The highest week number with attendance in a term."""
    week = attendance_history.where(F.col("term_code") == term_code).agg(F.max("week_number")).first()[0]
    if week is None:
        raise NoAttendanceError(f"term {term_code} has no attendance marks up to the run's date")
    return week


def run_week(src: SourceTables, out_root: str, params: RunParams = DEFAULT_PARAMS) -> WeeklyRun:
    """Predict withdrawals in ``params.test_term`` as of its latest week; ``params.week`` is not used.

    Writes the six extracts, finds the week in the attendance history, writes
    that week's snapshot (other weeks in the store stay), fits the default model
    on the training terms of the same week, and writes the class balance, the
    metrics on both held-out terms and the predictions. Running it again for
    the same ``as_of`` replaces what it wrote.
    """
    spark = src.enrollment.sparkSession
    run_extracts(src, f"{out_root}/extracts", params)
    week = latest_week(read_extract(spark, f"{out_root}/extracts", "attendance_history"), params.test_term)
    snapshot = write_weekly_snapshot(spark, f"{out_root}/extracts", f"{out_root}/snapshots", week, params)

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out_root}/{name}")
        return spark.read.parquet(f"{out_root}/{name}")

    balance = write("class_balance", MP.class_balance(MP.temporal_split(snapshot, params)))
    data = ML.model_input(snapshot, MP.vocabulary(snapshot), params)
    model = ML.fit_default_model(data, params.seed)
    scored = ML.score(model, data.split("test")).select(
        F.lit(week).alias("week_number"), "student_id", "term_code", "target", "absence_rate", "probability", "prediction"
    )
    predictions = write("predictions", scored)
    held_out = {"validation": ML.validation_scores(model, data), "test": predictions}
    report = write("report", stack(*(ML.holdout_row("default", split, rows) for split, rows in held_out.items())))
    return WeeklyRun(week, predictions, balance, report)
