"""Model preparation: demographic vocabulary, numeric model matrix, temporal split,
class balance and weight, and GPA imputation.

Splits follow term order, never chance: training terms all precede the
validation term, which precedes the test term, so no model sees the future.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsight.plans.features import DEMOGRAPHIC_COLUMNS
from termsight.plans.params import DEFAULT_PARAMS, RunParams
from termsight.session import materialize

# The twelve numeric features of a snapshot row, in model order.
FEATURE_COLUMNS = (
    "credits_attempted",
    "is_full_time",
    "age",
    "developmental_courses",
    "online_courses",
    "repeat_rate",
    "prior_drop_rate",
    "major_changed",
    "major_records",
    "distinct_majors",
    "last_cum_gpa",
    "absence_rate",
)

SPLITS = ("train", "validation", "test")


def vocabulary(df: DataFrame, columns: Sequence[str] = DEMOGRAPHIC_COLUMNS) -> DataFrame:
    """One-hot vocabulary: per column, distinct values in binary order from position 1.

    Position 1 is dropped from the encoding (``kept`` false), so the
    indicators of a column are not collinear with the intercept. Each ranking
    window holds only the distinct values of one column.
    """
    # One pass over the table: each row gives one (column, category) entry per column.
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("source_column"), F.col(c).cast("string").alias("category"), F.lit(i).alias("_col"))
            for i, c in enumerate(columns)
        ]
    )
    values = df.select(F.explode(entries).alias("_e")).select("_e.*").where(F.col("category").isNotNull()).distinct()
    w = Window.partitionBy("source_column").orderBy("category")
    return (
        values.withColumn("position", F.row_number().over(w).cast("int"))
        .select(
            "source_column",
            "category",
            "position",
            (F.col("position") > 1).alias("kept"),
            F.concat_ws("_", "source_column", "category").alias("indicator"),
            "_col",
        )
        .orderBy("_col", "position")
        .drop("_col")
    )


def kept_entries(vocab: DataFrame, columns: Sequence[str] = DEMOGRAPHIC_COLUMNS) -> list[tuple[str, str]]:
    """The kept (column, category) entries in encoding order, for reports that name every indicator."""
    order = {c: i for i, c in enumerate(columns)}
    rows = vocab.where("kept").select("source_column", "category", "position").collect()
    return [(r[0], r[1]) for r in sorted(rows, key=lambda r: (order[r[0]], r[2]))]


def with_indicators(rows: DataFrame, vocab: DataFrame, columns: Sequence[str] = DEMOGRAPHIC_COLUMNS) -> DataFrame:
    """``rows`` with ``indicators``: one 0/1 integer per kept entry, 1 where the row's value equals the category exactly.

    Each column's position is joined from the vocabulary, which may hold any
    number of categories. A value outside the vocabulary gets 0 everywhere.
    """
    vocab = materialize(vocab.where("kept"), "vocabulary")
    sizes = {r["source_column"]: r["n"] for r in vocab.groupBy("source_column").agg(F.count(F.lit(1)).alias("n")).collect()}
    given, start, places = rows.columns, 0, []
    for i, c in enumerate(columns):
        entries = vocab.where(F.col("source_column") == c).select(
            F.col("category").alias(f"_category{i}"), (F.col("position") - 2 + start).alias(f"_place{i}")
        )
        rows = rows.join(entries, rows[c].cast("string") == F.col(f"_category{i}"), "left")
        places.append(F.coalesce(F.col(f"_place{i}"), F.lit(-1)))
        start += sizes.get(c, 0)
    zeros = F.array_repeat(F.lit(0), start)
    return rows.select(*given, F.transform(zeros, lambda _, at: F.array_contains(F.array(*places), at).cast("int")).alias("indicators"))


def model_matrix(snapshot: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per snapshot row: keys, label and ``features``, the twelve features then the indicators.

    Missing feature values become NaN and are left to the model step. A
    category missing from ``vocab`` gets 0 in every indicator of its column.
    """
    numeric = F.array(*(F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in FEATURE_COLUMNS))
    features = F.concat(numeric, F.col("indicators").cast("array<double>"))
    return with_indicators(snapshot, vocab).select("student_id", "term_code", "target", features.alias("features"))


def split_of(term_code, params: RunParams = DEFAULT_PARAMS):
    """'train' before the validation term, 'validation' and 'test' on those terms, else null."""
    code = F.col(term_code) if isinstance(term_code, str) else term_code
    return (
        F.when(code < F.lit(params.valid_term), F.lit("train"))
        .when(code == F.lit(params.valid_term), F.lit("validation"))
        .when(code == F.lit(params.test_term), F.lit("test"))
    )


def with_split(df: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """``df`` with a ``split`` column; rows outside the three splits are dropped."""
    return df.withColumn("split", split_of("term_code", params)).where(F.col("split").isNotNull())


def temporal_split(matrix: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Keys, label and split of each model row."""
    return with_split(matrix, params).select("student_id", "term_code", "target", "split")


def class_balance(split_rows: DataFrame) -> DataFrame:
    """Rows and positives per split, and the accuracy of always predicting no withdrawal."""
    order = F.when(F.col("split") == "train", 0).when(F.col("split") == "validation", 1).otherwise(2)
    return (
        split_rows.groupBy("split")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("target").cast("long").alias("positives"))
        .select("split", "row_count", "positives", (1 - F.col("positives") / F.col("row_count")).alias("baseline_accuracy"))
        .orderBy(order)
    )


def class_weight(split_rows: DataFrame) -> DataFrame:
    """Training negatives, positives and the positive-class weight negatives / positives (null without positives)."""
    train = split_rows.where(F.col("split") == "train")
    return train.agg(
        F.count_if(F.col("target") == 0).alias("negatives"), F.count_if(F.col("target") == 1).alias("positives")
    ).select(
        "negatives",
        "positives",
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).alias("weight"),
    )


def fit_gpa_fill(train_rows: DataFrame) -> float:
    """The mean previous cumulative GPA of the training rows; 0 if none of them has one."""
    gpa = F.col("last_cum_gpa").cast("double")
    return train_rows.agg(F.avg(F.when(~F.isnan(gpa), gpa))).first()[0] or 0.0


def filled_gpa(fill: float) -> Column:
    """The previous cumulative GPA, or ``fill`` where it is null or NaN."""
    return F.coalesce(F.nanvl(F.col("last_cum_gpa").cast("double"), F.lit(None).cast("double")), F.lit(fill))


def gpa_imputation(snapshot: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Missing flag and filled previous GPA per split row; the fill is the training mean.

    Changing validation or test rows never changes the constant.
    """
    rows = with_split(snapshot, params)
    fill = fit_gpa_fill(rows.where(F.col("split") == "train"))
    return rows.select(
        "student_id",
        "term_code",
        "split",
        F.col("last_cum_gpa").isNull().cast("int").alias("last_cum_gpa_missing"),
        filled_gpa(fill).alias("last_cum_gpa_filled"),
    )
