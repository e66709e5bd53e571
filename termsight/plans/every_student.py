"""Withdrawal risk for every enrolled student, whatever parts of the feature table they lack.

The weekly feature table drops first-term students, and those without a mark in
the week or a declared major. Here every labelled student-term stays, with
missing values filled from the training rows and a flag for each missing part.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.plans.features import DEMOGRAPHIC_COLUMNS, FeatureParts
from termsight.plans.model_prep import FEATURE_COLUMNS, vocabulary, with_indicators
from termsight.plans.modeling import ROWS_PER_PART, score
from termsight.plans.params import DEFAULT_PARAMS, RunParams
from termsight.session import materialize

# What a student-term can lack, in the order in which it is reported.
PARTS = ("term_load", "prior_drop_rate", "major_term_features", "gpa_history", "absence_at_week", "demographics_unknown")


def labelled_student_terms(parts: FeatureParts) -> DataFrame:
    """Every labelled student-term with its features, null where a part has no row, and ``missing_parts``.

    A part with several rows for a student-term gives several rows; exact repeats are removed.
    """
    keys = ["student_id", "term_code"]
    joined = parts.withdrawal_labels
    named = {
        "term_load": parts.courses.drop("plain_repeat_share"),
        "major_term_features": parts.major_term_features,
        "gpa_history": parts.gpa_history,
        "absence_at_week": parts.absence_at_week,
        "demographics_unknown": parts.demographics,
    }
    for name, part in named.items():
        joined = joined.join(part.withColumn(f"_{name}", F.lit(True)), [k for k in keys if k in part.columns], "left")
    found = {name: F.col(f"_{name}") for name in named} | {"prior_drop_rate": F.col("prior_drop_rate")}
    missing = F.array_compact(F.array(*(F.when(found[name].isNull(), F.lit(name)) for name in PARTS)))
    return joined.select(*keys, "target", *FEATURE_COLUMNS, *DEMOGRAPHIC_COLUMNS, missing.alias("missing_parts")).distinct()


def risk_for_every_student(parts: FeatureParts, terms: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """One prediction for each labelled student of the test term: student_id, missing_parts, probability, prediction.

    The default boosted trees learn from all labelled student-terms of the
    feature terms (``terms``) before the validation term. Means that fill
    missing values, and the demographic categories, come from those rows alone.
    Of a student with several feature rows, the highest risk counts.
    """
    past, now = F.col("term_code") < params.valid_term, F.col("term_code") == params.test_term
    rows = labelled_student_terms(parts).where(past | now)
    known = rows.join(F.broadcast(terms.select("term_code")), "term_code", "left_semi").where(past)
    rows = materialize(known.unionByName(rows.where(now)), "student-terms")
    train = rows.where(past)

    number = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in FEATURE_COLUMNS}
    # Rounded, so that the order in which rows are added up makes no difference.
    means = train.agg(F.count(F.lit(1)).alias("n"), *(F.round(F.avg(number[c]), 6).alias(c) for c in FEATURE_COLUMNS)).first()
    filled = [F.coalesce(number[c], F.lit(means[c] or 0.0)) for c in FEATURE_COLUMNS]
    flags = [F.array_contains("missing_parts", name).cast("double") for name in PARTS]
    features = F.concat(F.array(*filled, number["last_cum_gpa"].isNull().cast("double"), *flags), F.col("indicators").cast("array<double>"))
    encoded = with_indicators(rows, vocabulary(train)).withColumn("model_features", array_to_vector(features))
    # Stored in an order that depends on the values alone, so that a rerun draws the same samples.
    stored = encoded.repartition(8 + means["n"] // ROWS_PER_PART, "student_id", "term_code").sortWithinPartitions(*rows.columns)
    encoded = materialize(stored, "encoded-student-terms")

    model = GBTClassifier(featuresCol="model_features", labelCol="target", seed=params.seed).fit(encoded.where(past))
    scored = score(model, encoded.where(now)).groupBy("student_id", "missing_parts").agg(F.max("probability").alias("probability"))
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
