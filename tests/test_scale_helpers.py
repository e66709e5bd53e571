"""Size checks, the hot-key join, the compacted changelog and means of extreme values, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termsight.operators import spread_join
from termsight.plans import extracts as X
from termsight.plans import profile as PR
from termsight.plans.features import feature_parts, feature_table
from termsight.plans.snapshots import weekly_feature_tables
from termsight.sources.schemas import EXTRACT_SCHEMAS, SNAPSHOT_SCHEMA, SOURCE_SCHEMAS
from termsight.sources.tables import SourceTables


def test_size_check_follows_its_limit(spark):
    src = SourceTables(spark, frames={"glossary": spark.range(10)})
    assert [src.is_small("glossary", n) for n in (10, 9, 10)] == [True, False, True]


def test_spread_join_equals_a_plain_join(spark):
    marks = spark.createDataFrame([(1, i % 40 or None) for i in range(200)] + [(2, 5), (3, 1), (None, 1)], "offer long, student long")
    offers = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "offer long, name string")
    got = spread_join(marks, offers, "offer", by="student", parts=4)
    assert sorted(map(str, got.collect())) == sorted(map(str, marks.join(offers, "offer").collect()))


def test_spread_join_never_broadcasts_its_copies(spark, capsys):
    marks, offers = (spark.range(100).withColumnRenamed("id", "offer") for _ in range(2))
    spread_join(marks.withColumn("student", marks.offer), offers, "offer", by="student").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _small_tables(spark, schemas):
    """One small table per schema, which Spark would broadcast if nothing told it otherwise."""
    cells = {name: [F.col("id").cast("string").try_cast(f.dataType).alias(f.name) for f in schema] for name, schema in schemas.items()}
    return {name: spark.range(5).select(*columns) for name, columns in cells.items()}


@pytest.mark.parametrize("build", [lambda x: feature_table(feature_parts(x)), lambda x: weekly_feature_tables(x, [3, 4])])
def test_feature_tables_broadcast_no_part(spark, capsys, build):
    build(_small_tables(spark, EXTRACT_SCHEMAS)).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 5 and "Broadcast" not in plan


def test_cohort_broadcasts_only_fixed_lookups(spark, capsys):
    X.student_cohort(SourceTables(spark, frames=_small_tables(spark, SOURCE_SCHEMAS))).explain()
    plan = capsys.readouterr().out
    # The calendar and the glossary are broadcast; students and their demographics are merged.
    assert plan.count("BroadcastHashJoin") == 2 and plan.count("SortMergeJoin") == 2


@pytest.mark.parametrize("extract, lookups", [
    (X.withdrawal_labels, 1), (X.attendance_history, 2), (X.major_history, 2), (X.course_history, 3), (X.gpa_history, 1),
])
def test_extracts_broadcast_only_fixed_lookups(spark, capsys, extract, lookups):
    frames = _small_tables(spark, SOURCE_SCHEMAS)
    cohort = {} if extract is X.withdrawal_labels else {"cohort": frames["student"].select("student_id")}
    extract(SourceTables(spark, frames=frames), **cohort).explain()
    assert capsys.readouterr().out.count("BroadcastHashJoin") == lookups


@pytest.mark.parametrize("part", PR.REPORT_PARTS.values(), ids=PR.REPORT_PARTS)
def test_report_parts_broadcast_nothing(spark, capsys, part):
    snapshot = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    part(spark.range(5).join(snapshot, F.lit(False), "left").select(*snapshot.columns)).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


@pytest.mark.parametrize("values, mean", [
    ([1e-15, 3e-15], 2e-15), ([1e27, 3e27], 2e27), ([0.0, 0.0], 0.0), ([-1e300, 1.0], -5e299), ([float("inf"), 1.0], float("inf")), ([None], None),
])
def test_profile_mean_covers_all_doubles(spark, values, mean):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert PR.column_profile(df, ["x"]).first()["mean"] == (None if mean is None else pytest.approx(mean, rel=1e-12))
