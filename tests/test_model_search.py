"""The seeded search and the predictions of its best model, on a small snapshot that the test makes up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from termsight.plans import modeling as ML
from termsight.plans.model_prep import vocabulary
from termsight.sources.files import write_snapshot
from termsight.sources.schemas import SNAPSHOT_SCHEMA


def made_up_rows() -> list[tuple]:
    rng = random.Random(7)
    rows = []
    for student in range(240):
        absence = rng.random()
        rows.append((
            student, 12.0, 1, 18 + student % 9, student % 2, student % 3, 0.0, rng.random(), ("B22C", "B22Q", "B23C", "B23Q")[student % 4],
            0, 1 + student % 5, 1, None if student % 11 == 0 else rng.uniform(1, 4), absence,
            "unknown", "FM"[student % 2], "N", int(absence + rng.gauss(0, 0.3) > 0.6),
        ))
    return rows


def search(spark, rows: list[tuple], parts: int):
    snapshot = spark.createDataFrame(rows, SNAPSHOT_SCHEMA).repartition(parts)
    data = ML.model_input(snapshot, vocabulary(snapshot))
    trials = ML.tune(data, trials=2, trees=2)
    model = ML.refit_best(data, ML.best_settings(trials), trees=2)
    predictions = {r.student_id: (r.probability, r.prediction) for r in ML.prediction_table(model, data).collect()}
    return [tuple(r) for r in trials.collect()], predictions


def test_search_depends_on_neither_row_order_nor_test_labels(spark):
    rows = made_up_rows()
    trials, predictions = search(spark, rows, 3)
    assert len(trials) == 2 and sum(t[-1] for t in trials) == 1
    assert predictions.keys() == {r[0] for r in rows if r[8] == "B23Q"}
    flipped = [(*r[:-1], 1 - r[-1]) if r[8] == "B23Q" else r for r in reversed(rows)]
    assert search(spark, flipped, 5) == (trials, predictions)


def test_model_step_writes_every_output_and_scores_weeks(spark, scratch):
    snapshot = spark.createDataFrame(made_up_rows(), SNAPSHOT_SCHEMA)
    write_snapshot(snapshot.limit(0), f"{scratch}/store", week=2)
    write_snapshot(snapshot, f"{scratch}/store", week=3)
    run = ML.run_model_step(spark, f"{scratch}/store", f"{scratch}/out", trials=1, trees=2)
    assert run.predictions.count() == 60 and run.trials.count() == 1
    assert {r.split: r.row_count for r in run.class_balance.collect()} == {"train": 120, "validation": 60, "test": 60}
    assert [(r.model, r.split) for r in run.holdout.orderBy("model").collect()] == [("default", "validation"), ("tuned", "test")]
    cells = spark.read.parquet(f"{scratch}/out/default_confusion").collect()
    assert len(cells) == 4 and sum(c.row_count for c in cells) == 60

    data = ML.model_input(snapshot, vocabulary(snapshot))
    model = ML.fit_default_model(data)
    weekly = snapshot.withColumn("week_number", F.lit(3)).unionByName(snapshot.limit(100).withColumn("week_number", F.lit(4)))
    risks = ML.risk_by_week(model, data.encoder, weekly, "B23C")
    third = {r.student_id: r.probability for r in risks.where("week_number = 3").collect()}
    assert third == {r.student_id: r.probability for r in ML.validation_scores(model, data).collect()}
    assert risks.where("week_number = 4").count() == weekly.where("week_number = 4 AND term_code = 'B23C'").count()
