"""Backtests, rules, importances, grouped metrics and the weekly run, on small tables that the tests make up."""

from __future__ import annotations

import datetime as dt
import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from fixtures import D, sources
from test_model_search import made_up_rows
from termsight.operators import sums_before
from termsight.plans import extracts as X
from termsight.plans import features as FT
from termsight.plans import metrics as MT
from termsight.plans import model_prep as MP
from termsight.plans import modeling as ML
from termsight.plans import profile as PR
from termsight.plans.every_student import PARTS, risk_for_every_student
from termsight.plans.reasons import prediction_reasons
from termsight.plans.weekly_run import NoAttendanceError, latest_week, run_week
from termsight.sources.files import read_snapshot_store, write_snapshot
from termsight.sources.schemas import COURSE_HISTORY_SCHEMA, SNAPSHOT_SCHEMA
from termsight.sources.tables import read_sources


@pytest.fixture(scope="module")
def data(spark):
    snapshot = spark.createDataFrame(made_up_rows(), SNAPSHOT_SCHEMA)
    return ML.model_input(snapshot, MP.vocabulary(snapshot))


def test_a_mark_entered_late_is_unknown_until_then(spark):
    start, end = D(2023, 8, 27), D(2023, 12, 15)
    at = {week: start + dt.timedelta(days=7 * week - 6) for week in range(1, 7)}
    # An absence of week 2 that is entered in week 5, and a presence in each week up to 6, entered at once.
    marks = [(1, 5, 107, at[2], "Absent", dt.datetime.combine(at[5], dt.time(8)))]
    marks += [(1, 5, 107, day, "Present", dt.datetime.combine(day, dt.time(8))) for day in at.values()]
    src = sources(spark, student=[(1, 10, D(2000, 1, 1))], student_attendance=marks, course_offering=[(5, 107, "MATH", "1314", "001", 3.0, start, end)])
    cohort = spark.createDataFrame([(10,)], "student_id long")
    found = {r.week_number: r for r in X.attendance_as_known(src, cohort=cohort).collect()}
    assert {w: r.late_marks for w, r in found.items()} == {1: 0, 2: 1, 3: 1, 4: 1, 5: 0, 6: 0}
    assert [found[w].known_rate for w in (2, 4)] == [0, 0] and found[4].absence_rate == pytest.approx(1 / 5)
    assert all(r.known_rate == r.absence_rate for r in found.values() if r.late_marks == 0)


def test_looking_back_counts_semesters_not_enrolments(spark):
    def row(term, grade, department="MATH", number="0314"):
        return (f"Term 20{term[1:3]}", term, 1, department, number, "001", 3.0, grade, 20, 1)

    rows = [row("B16Q", "W"), row("B18C", "A"), row("B18Q", "w"), row("B19C", "W", "ENGL"), row("B19Q", "B"), row("B19Q", "B"), row("B19Q", "B", "ENGL", "1301")]
    found = {r.term_code: tuple(r)[2:] for r in FT.planned_course_features(spark.createDataFrame(rows, COURSE_HISTORY_SCHEMA)).collect()}
    assert found == {
        "B18C": (0, 1, 0, None, None, 1), "B18Q": (0, 1, 0, 0, None, None), "B19C": (0, 0, 1, 0, 0, None), "B19Q": (0, 2, 0, 1, 0, 0),
    }


def test_shift_of_a_distribution(spark):
    rows = [("train", v, None, 1.0) for v in (1.0, 2.0, 2.0, 4.0)] + [("test", v, 1.0, 1.0) for v in (3.0, 4.0, float("nan"), None)]
    df = spark.createDataFrame(rows, "split string, a double, b double, c double")
    for repeated in (df, df.unionAll(df)):
        found = {r.column_name: r for r in PR.distribution_shift(repeated, ["a", "b", "c"]).collect()}
        assert (found["a"].distance, found["b"].distance, found["c"].distance) == (0.75, None, 0.0)
    assert (found["a"].train_count, found["a"].test_count, found["b"].train_count) == (8, 4, 0)


def test_sums_before_cross_ranges(spark):
    rows = [(g, float(i), i % 7) for g in "ab" for i in range(500)]
    found = sums_before(spark.createDataFrame(rows[::-1], "g string, v double, n long"), ["g"], "v", ["n"]).collect()
    assert len(found) == 1000 and all(r.n_before == sum(i % 7 for i in range(int(r.v))) for r in found)


def test_metrics_of_each_group_are_those_of_its_own_rows(spark):
    draw = random.Random(4)
    rows = [("abcd"[i % 4], draw.random() < 0.3 and i % 4 < 3, draw.randint(0, 9) / 9) for i in range(400)]
    scored = spark.createDataFrame([(g, int(y), s, int(s > 0.5)) for g, y, s in rows], "g string, label int, score double, prediction int")
    for r in MT.metrics_by_group(scored, ["g"]).collect():
        own = scored.where(F.col("g") == r.g)
        assert (r.row_count, r.accuracy, r.precision, r.recall) == tuple(MT.binary_metrics(own).first())
        assert r.roc_auc == pytest.approx(MT.roc_auc(own).first()["roc_auc"]) if r.g != "d" else r.roc_auc is None


def test_every_row_is_in_exactly_one_leaf(data):
    rules = ML.tree_rules(ML.fit_rule_tree(data), data).collect()
    names = [*MP.FEATURE_COLUMNS, "last_cum_gpa_missing", *(f"{c}_{v}" for c, v in data.encoder.entries)]
    assert len(rules) > 1 and [r.leaf_id for r in sorted(rules)] == list(range(1, len(rules) + 1))
    assert all(len({c.feature for c in r.conditions}) == len(r.conditions) for r in rules)
    for split in ("train", "validation"):
        inside = dict.fromkeys([r.leaf_id for r in rules], 0)
        for row in data.split(split).select("model_features").collect():
            values = dict(zip(names, row[0].toArray().tolist()))
            held = [r.leaf_id for r in rules if all((c.above is None or c.above < values[c.feature]) and (c.up_to is None or values[c.feature] <= c.up_to) for c in r.conditions)]
            assert len(held) == 1
            inside[held[0]] += 1
        assert inside == {r.leaf_id: r[f"{split}_rows"] for r in rules}


def test_importances_are_shares_and_constants_have_none(data):
    found = {r.feature_name: r.importance for r in ML.feature_importance(ML.fit_default_model(data), data.encoder).collect()}
    assert len(found) == 13 and sum(found.values()) == pytest.approx(1)  # twelve features and gender_M
    assert found["credits_attempted"] == 0 and max(found, key=found.get) == "absence_rate"


def test_a_backtest_learns_from_earlier_terms_only(spark):
    def backtest(rows):
        snapshot = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
        return {r.term_code: tuple(r) for r in ML.backtest(snapshot, MP.vocabulary(snapshot)).collect()}

    rows = made_up_rows()
    found = backtest(rows)
    assert {t: r[1] for t, r in found.items()} == {"B22Q": 60, "B23C": 120}
    # Other outcomes and grades in the validation term change nothing before it.
    changed = backtest([(*r[:12], 0.5, *r[13:-1], 1 - r[-1]) if r[8] == "B23C" else r for r in rows])
    assert changed["B22Q"] == found["B22Q"] and changed["B23C"] != found["B23C"]


def test_twenty_thousand_categories_are_encoded(spark):
    rows = [(i, f"e{i:05}", "FM"[i % 2], None) for i in range(20_000)]
    df = spark.createDataFrame(rows, "i int, ethnicity string, gender string, is_hispanic string")
    encoded = MP.with_indicators(df, MP.vocabulary(df)).where("i IN (0, 1, 2, 19999)").orderBy("i").collect()
    assert [[at for at, on in enumerate(r.indicators) if on] for r in encoded] == [[], [0, 19_999], [1], [19_998, 19_999]]
    assert {len(r.indicators) for r in encoded} == {20_000}


def test_a_missing_gpa_is_filled_even_if_no_training_row_has_one(spark):
    rows = [(*r[:12], None if r[8] != "B23Q" else 3.0, *r[13:]) for r in made_up_rows()]
    filled = MP.gpa_imputation(spark.createDataFrame(rows, SNAPSHOT_SCHEMA))
    assert {(r.split, r.last_cum_gpa_filled) for r in filled.collect()} == {("train", 0.0), ("validation", 0.0), ("test", 3.0)}


def test_the_latest_week_belongs_to_the_term(spark):
    history = spark.createDataFrame([("B23C", 16), ("B23Q", 5), ("B23Q", 4)], "term_code string, week_number int")
    assert latest_week(history, "B23Q") == 5
    with pytest.raises(NoAttendanceError):
        latest_week(history, "B24C")


def test_the_curve_encloses_the_exact_area(spark):
    draw = random.Random(5)
    scored = spark.createDataFrame([(int(draw.random() < 0.4), draw.randint(0, 30) / 30) for _ in range(300)], "label int, score double")
    points = [(0.0, 0.0), *((r.false_positive_rate, r.true_positive_rate) for r in MT.roc_curve(scored).orderBy(F.desc("threshold")).collect())]
    area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(points, points[1:]))
    assert points[-1] == (1, 1) and len(points) == 1 + scored.select("score").distinct().count()
    assert area == pytest.approx(MT.roc_auc(scored).first()["roc_auc"])


def test_a_saved_model_scores_as_before_and_knows_no_new_category(spark, data, scratch):
    model = ML.fit_default_model(data)
    ML.save_model(model, data.encoder, scratch)
    loaded, encoder = ML.load_model(spark, scratch)
    snapshot = spark.createDataFrame(made_up_rows(), SNAPSHOT_SCHEMA).where("term_code = 'B23Q'").drop("target")
    before = {r.student_id: r.probability for r in ML.score(model, data.split("test")).collect()}
    assert {r.student_id: r.probability for r in ML.score(loaded, encoder.encode(snapshot)).collect()} == before
    unseen = ML.score(loaded, encoder.encode(snapshot.withColumn("gender", F.lit("new")).limit(1))).first()
    assert set(unseen.indicators) == {0} and 0 <= unseen.probability <= 1


def test_quality_by_week_counts_students_without_features(spark):
    snapshot = spark.createDataFrame(made_up_rows(), SNAPSHOT_SCHEMA)
    later = snapshot.where("term_code < 'B23C' OR student_id % 3 = 0")
    weekly = snapshot.withColumn("week_number", F.lit(1)).unionByName(later.withColumn("week_number", F.lit(2)))
    weekly = weekly.unionByName(snapshot.where("term_code = 'B23C'").withColumn("week_number", F.lit(3)))
    withdrew = snapshot.where("term_code = 'B23C' AND target = 1")
    found = {r.week_number: r for r in ML.quality_by_week(weekly, snapshot, MP.vocabulary).collect()}
    assert {w: (r.train_rows, r.row_count) for w, r in found.items()} == {1: (120, 60), 2: (120, 20)}
    assert found[1].withdrawals_missed == 0 and found[2].withdrawals_missed == withdrew.where("student_id % 3 != 0").count()


def test_a_report_replaces_the_one_before(spark, scratch):
    snapshot = spark.createDataFrame(made_up_rows(), SNAPSHOT_SCHEMA)
    PR.write_report(snapshot, scratch)
    # Every column is constant or empty in a single row.
    found = {r.part_name: r.row_count for r in PR.write_report(snapshot.limit(1), scratch).collect()}
    assert found["snapshot_preview"] == 1 and found["column_profile"] == 14 and len(found) == 7
    assert PR.write_report(snapshot.limit(0), scratch).count() == 7


def test_the_weekly_run_writes_every_output_and_keeps_other_weeks(spark, tables, scratch):
    write_snapshot(spark.createDataFrame(made_up_rows(), SNAPSHOT_SCHEMA), f"{scratch}/snapshots", week=1)
    run = run_week(read_sources(spark, tables["odd"]), scratch)
    history = spark.read.parquet(f"{scratch}/extracts/attendance_history").where("term_code = 'B23Q'")
    assert run.week == history.agg(F.max("week_number")).first()[0] > 3
    store = read_snapshot_store(spark, f"{scratch}/snapshots", SNAPSHOT_SCHEMA)
    assert store.where("week_number = 1").count() == 240
    wanted = store.where((F.col("week_number") == run.week) & (F.col("term_code") == "B23Q"))
    columns = ["week_number", "student_id", "target", "absence_rate"]
    assert sorted(run.predictions.select(columns).collect()) == sorted(wanted.select(columns).collect()) != []
    assert run.predictions.where("(probability > 0.5) != (prediction = 1)").count() == 0
    assert {r.split for r in run.report.collect()} == {"validation", "test"} and run.class_balance.count() == 3


def test_reasons_average_over_all_orders_of_learning_the_features(spark, data, scratch):
    """Against a walk down the stored trees for every order of the features that a small model uses."""
    model = GBTClassifier(featuresCol="model_features", labelCol="target", maxIter=2, maxDepth=2, seed=3).fit(data.split("train"))
    model.save(f"{scratch}/model")
    nodes = {(n.treeID, n.id): n for n in spark.read.parquet(f"{scratch}/model/data").select("treeID", "nodeData.*").collect()}
    gpa, flag = MP.FEATURE_COLUMNS.index("last_cum_gpa"), len(MP.FEATURE_COLUMNS)

    def feature(node):
        index = node["split"]["featureIndex"]
        return gpa if index == flag else index - (index > flag)

    def expected(tree, at, row, known):
        node = nodes[tree, at]
        if node.leftChild < 0:
            return node.prediction
        left, right = (expected(tree, child, row, known) for child in (node.leftChild, node.rightChild))
        if feature(node) in known:
            return left if row[node["split"]["featureIndex"]] <= node["split"]["leftCategoriesOrThreshold"][0] else right
        share = nodes[tree, node.leftChild].rawCount / node.rawCount
        return share * left + (1 - share) * right

    def log_odds(row, known):
        return 2 * sum(w * expected(tree, 0, row, known) for tree, w in enumerate(model.treeWeights))

    used = sorted({feature(n) for n in nodes.values() if n.leftChild >= 0})
    rows = data.split("validation").orderBy("student_id").limit(5)
    vectors = {(r.student_id, r.term_code): r.model_features.toArray() for r in rows.collect()}
    orders = list(permutations(used))
    for r in prediction_reasons(model, data.encoder, rows).collect():
        row, found = vectors[r.student_id, r.term_code], [x.contribution for x in r.reasons]
        for i, value in enumerate(found):
            steps = [log_odds(row, {*order[: order.index(i)], i}) - log_odds(row, set(order[: order.index(i)])) for order in orders if i in order]
            assert value == pytest.approx(np.mean(steps) if steps else 0, abs=1e-9)
        assert r.baseline + sum(found) == pytest.approx(np.log(r.probability / (1 - r.probability)), abs=1e-9)


def test_every_enrolled_student_gets_a_prediction(spark):
    # Made-up students: 40 in a past term; in the current one, one with all parts, one in a first term, one without any, and one with two majors.
    past, now = [(i, "B20C") for i in range(40)], [(1, "B23Q"), (2, "B23Q"), (4, "B23Q")]

    def table(rows, columns):
        return spark.createDataFrame(rows, f"student_id long, term_code string, {columns}")

    parts = FT.FeatureParts(
        courses=table([(*k, 9.0, 0, 20 + k[0] % 5, 0, 0, 0.0, 0.0, None if k == now[1] else 0.1) for k in past + now],
                      "credits_attempted double, is_full_time int, age int, developmental_courses long, online_courses long, "
                      "repeat_rate double, plain_repeat_share double, prior_drop_rate double"),
        major_term_features=table([(*k, 0, 1, 1) for k in past + now] + [(4, "B23Q", 1, 2, 2)], "major_changed int, major_records long, distinct_majors long"),
        gpa_history=table([(*k, 3.0 if k[0] % 2 else None) for k in past + now], "last_cum_gpa double"),
        absence_at_week=table([(*k, k[0] % 4 / 4) for k in past[5:] + now], "absence_rate double"),
        withdrawal_labels=table([(*k, int(k[0] % 4 == 3)) for k in [*past, *now, (3, "B23Q")]], "target int"),
        demographics=spark.createDataFrame([(i, "x", "F", "N") for i in range(40) if i != 3], "student_id long, ethnicity string, gender string, is_hispanic string"),
    )
    terms = spark.createDataFrame([("B20C",), ("B23Q",)], "term_code string")
    found = {r.student_id: r for r in risk_for_every_student(parts, terms).collect()}
    assert {i: r.missing_parts for i, r in found.items()} == {1: [], 2: ["prior_drop_rate"], 3: list(PARTS), 4: []}
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in found.values())
