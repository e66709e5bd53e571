"""The model step: boosted-tree withdrawal classifiers on time-ordered splits.

Training input is the model matrix of the snapshot with one change: the
previous GPA, which MLlib trees cannot take as NaN, is filled with its
training mean and a missing flag is appended. Every fit is an MLlib
``GBTClassifier`` (first-order gradient boosting); trees, trials and seeds
are arguments, so a run is reproducible. Trials of the search run
concurrently as separate Spark jobs.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight.operators import stack
from termsight.plans import metrics as MT
from termsight.plans.features import DEMOGRAPHIC_COLUMNS
from termsight.plans.model_prep import FEATURE_COLUMNS, filled_gpa, fit_gpa_fill, kept_entries, with_indicators, with_split
from termsight.plans.params import DEFAULT_PARAMS, RunParams
from termsight.session import materialize, run_folder
from termsight.sources.files import write_csv

# The searched space: name, low, high, integer or not.
SEARCH_SPACE = (
    ("learning_rate", 0.001, 0.1, False),
    ("max_depth", 3, 10, True),
    ("min_child_weight", 1, 10, True),
    ("subsample", 0.5, 1.0, False),
    ("colsample_bytree", 0.5, 1.0, False),
    ("gamma", 0.0, 10.0, False),
)

# MLlib's minimum information gain is on a much smaller scale than a
# second-order split penalty, so the searched penalty is divided by this.
GAMMA_TO_MIN_INFO_GAIN = 1000.0

# Training rows in a stored part of the model input.
ROWS_PER_PART = 1_000_000


@dataclass(frozen=True)
class TreeSettings:
    """One boosted-tree configuration of the search space."""

    learning_rate: float
    max_depth: int
    min_child_weight: int
    subsample: float
    colsample_bytree: float
    gamma: float

    def classifier(self, trees: int, seed: int, weight_col: str | None) -> GBTClassifier:
        gbt = GBTClassifier(
            featuresCol="model_features",
            labelCol="target",
            maxIter=trees,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_child_weight,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=f"{self.colsample_bytree:.6f}",
            minInfoGain=self.gamma / GAMMA_TO_MIN_INFO_GAIN,
            seed=seed,
        )
        if weight_col:
            gbt.setWeightCol(weight_col)
        return gbt


def sample_settings(trials: int, seed: int) -> list[TreeSettings]:
    """Seeded random draws from the search space, one per trial."""
    rng = random.Random(seed)
    out = []
    for _ in range(trials):
        values = {}
        for name, low, high, integer in SEARCH_SPACE:
            values[name] = rng.randint(low, high) if integer else rng.uniform(low, high)
        out.append(TreeSettings(**values))
    return out


@dataclass
class Encoder:
    """What encoding a row needs: the vocabulary and the GPA fill learned from training rows."""

    vocab: DataFrame
    gpa_fill: float

    @property
    def entries(self) -> list[tuple[str, str]]:
        """The (column, category) of every indicator, in order."""
        return kept_entries(self.vocab)

    def encode(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``indicators`` (0/1 ints) and ``model_features`` (a vector).

        ``model_features`` holds the twelve features with the previous GPA
        filled by its training mean, then a missing-GPA flag, then the
        demographic indicators.
        """
        numeric = [filled_gpa(self.gpa_fill) if c == "last_cum_gpa" else F.col(c).cast("double") for c in FEATURE_COLUMNS]
        missing = F.col("last_cum_gpa").isNull().cast("double")
        features = F.concat(F.array(*numeric, missing), F.col("indicators").cast("array<double>"))
        return with_indicators(rows, self.vocab).withColumn("model_features", array_to_vector(features))


def fit_encoder(snapshot: DataFrame, vocab: DataFrame, params: RunParams = DEFAULT_PARAMS) -> Encoder:
    """Learn the GPA fill from the training split; the vocabulary is given."""
    return Encoder(vocab, fit_gpa_fill(with_split(snapshot, params).where(F.col("split") == "train")))


@dataclass
class ModelInput:
    """Encoded rows of every split, materialized once, the encoder and the positive-class weight."""

    rows: DataFrame
    encoder: Encoder
    positive_weight: float | None

    def split(self, name: str) -> DataFrame:
        return self.rows.where(F.col("split") == F.lit(name))


def model_input(snapshot: DataFrame, vocab: DataFrame, params: RunParams = DEFAULT_PARAMS) -> ModelInput:
    """Encode the snapshot rows of the three splits for MLlib, with a ``weight`` column.

    ``weight`` is the class weight (training negatives / positives) for
    positives and 1 for negatives. Rows are stored in an order that depends on
    their values alone, so the samples that a fit draws do not depend on the
    order in which the snapshot was read.
    """
    encoder = fit_encoder(snapshot, vocab, params)
    encoded = encoder.encode(with_split(snapshot, params))
    train = encoded.where(F.col("split") == "train")
    counts = train.agg(F.count_if(F.col("target") == 0).alias("neg"), F.count_if(F.col("target") == 1).alias("pos")).first()
    weight = counts["neg"] / counts["pos"] if counts["pos"] else None
    encoded = encoded.withColumn(
        "weight", F.when(F.col("target") == 1, F.lit(weight if weight is not None else 1.0)).otherwise(F.lit(1.0))
    )
    parts = 8 + (counts["neg"] + counts["pos"]) // ROWS_PER_PART
    stored = encoded.repartition(parts, "student_id", "term_code").sortWithinPartitions("student_id", "term_code", *snapshot.columns)
    return ModelInput(materialize(stored), encoder, weight)


def score(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``probability`` of withdrawal and ``prediction`` = 1 when it exceeds 0.5."""
    scored = model.transform(rows)
    prob = vector_to_array("probability")[1]
    return scored.withColumn("_p", prob).drop("probability", "rawPrediction", "prediction").select(
        *rows.columns, F.col("_p").alias("probability"), (F.col("_p") > 0.5).cast("int").alias("prediction")
    )


def fit_default_model(data: ModelInput, seed: int = DEFAULT_PARAMS.seed) -> GBTClassificationModel:
    """MLlib's default boosted trees on the training split, without class weights."""
    gbt = GBTClassifier(featuresCol="model_features", labelCol="target", seed=seed)
    return gbt.fit(data.split("train"))


def validate_each(
    inputs: dict[object, tuple[DataFrame, DataFrame, RunParams]], key: str, key_type: str, parallelism: int = 4
) -> DataFrame:
    """Fit the default model on each input's training split and measure it on its validation split.

    ``inputs`` has a snapshot, its vocabulary and the parameters that split it,
    by a value of the ``key`` column. Every input gets a GPA fill and a fit of
    its own, ``parallelism`` at a time. Returns ``metrics_by_group`` of all keys.
    """
    columns = [key, "target", "prediction", "probability"]

    def scored(value: object) -> DataFrame:
        data = model_input(*inputs[value])
        rows = validation_scores(fit_default_model(data, inputs[value][2].seed), data)
        return materialize(rows.withColumn(key, F.lit(value).cast(key_type)).select(columns), "validation-scores")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return MT.metrics_by_group(stack(*pool.map(scored, inputs)), [key], "target", "prediction", "probability")


BACKTEST_SCHEMA = """term_code string, train_rows long, train_withdrawals long, row_count long, withdrawals long,
    accuracy double, precision double, recall double, roc_auc double"""


def backtest(snapshot: DataFrame, vocab: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """How well the default model would have predicted each term up to the validation term, learning from earlier terms only.

    A window that grows by one term at a time: no row of a term or of a later
    one takes part in its fit. Terms without both outcomes before them are
    left out. One row per term with the counts of both sides and the metrics.
    """
    spark, known = snapshot.sparkSession, snapshot.where(F.col("term_code") <= params.valid_term)
    sizes = known.groupBy("term_code").agg(F.count(F.lit(1)).alias("n"), F.sum("target").cast("long").alias("w")).orderBy("term_code")
    folds, rows, withdrawals = [], 0, 0
    for term in sizes.collect():  # at most one row per calendar term
        if 0 < withdrawals < rows:
            folds.append((term["term_code"], rows, withdrawals))
        rows, withdrawals = rows + term["n"], withdrawals + term["w"]
    if not folds:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    inputs = {t: (known.where(F.col("term_code") <= t), vocab, replace(params, valid_term=t)) for t, *_ in folds}
    metrics = validate_each(inputs, "term_code", "string").withColumnRenamed("positives", "withdrawals").drop("predicted_positives")
    return spark.createDataFrame(folds, "term_code string, train_rows long, train_withdrawals long").join(metrics, "term_code")


def quality_by_week(weekly: DataFrame, labels: DataFrame, vocabulary_of: Callable[[DataFrame], DataFrame], params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """How early withdrawals can be predicted: the default model fitted and validated anew on each week's features.

    ``weekly`` holds snapshot rows with a ``week_number``. ``withdrawals_missed``
    counts the students who withdrew in the validation term but have no
    features in that week. Weeks without validation rows, or whose training
    rows lack an outcome, are left out.
    """
    valid = F.col("term_code") == params.valid_term
    train, withdrew = F.col("term_code") < params.valid_term, F.col("target") == 1
    everyone = labels.where(valid & withdrew).agg(F.count_distinct("student_id")).first()[0]
    sizes = weekly.groupBy("week_number").agg(
        F.count_if(train).alias("train_rows"), F.count_if(train & withdrew).alias("_withdrew"), F.count_if(valid).alias("_rows"),
        (F.lit(everyone) - F.count_distinct(F.when(valid & withdrew, F.col("student_id")))).alias("withdrawals_missed"),
    ).where("_rows > 0 AND _withdrew > 0 AND _withdrew < train_rows").drop("_rows", "_withdrew")
    inputs = {}
    for (week,) in sizes.select("week_number").orderBy("week_number").collect():  # a term has few weeks
        rows = weekly.where(F.col("week_number") == week).drop("week_number")
        inputs[week] = (rows, vocabulary_of(rows), params)
    metrics = validate_each(inputs, "week_number", "int")
    return sizes.join(metrics, "week_number").select(
        "week_number", "train_rows", "row_count", F.col("positives").alias("withdrawals"), "withdrawals_missed",
        "accuracy", "precision", "recall", "roc_auc",
    )


def save_model(model: GBTClassificationModel, encoder: Encoder, path: str) -> None:
    """Write all that scoring needs under ``path``: the trees, the vocabulary and the GPA fill. An earlier model there is replaced."""
    model.write().overwrite().save(f"{path}/trees")
    encoder.vocab.write.mode("overwrite").parquet(f"{path}/vocabulary")
    fill = encoder.vocab.sparkSession.createDataFrame([(encoder.gpa_fill,)], "gpa_fill double")
    fill.coalesce(1).write.mode("overwrite").parquet(f"{path}/fill")


def load_model(spark: SparkSession, path: str) -> tuple[GBTClassificationModel, Encoder]:
    """The model and the encoder that ``save_model`` wrote."""
    fill = spark.read.parquet(f"{path}/fill").first()["gpa_fill"]
    return GBTClassificationModel.load(f"{path}/trees"), Encoder(spark.read.parquet(f"{path}/vocabulary"), fill)


def metrics_by_attribute(scored: DataFrame, attributes: Sequence[str] = DEMOGRAPHIC_COLUMNS) -> DataFrame:
    """The metrics of scored rows for every category of every attribute column, compared exactly. Null categories are left out."""
    long = scored.unpivot(["target", "prediction", "probability"], list(attributes), "attribute", "category")
    metrics = MT.metrics_by_group(long.where("category IS NOT NULL"), ["attribute", "category"], "target", "prediction", "probability")
    return metrics.withColumnsRenamed({"positives": "withdrawals", "predicted_positives": "predicted_withdrawals"})


def feature_importance(model: GBTClassificationModel, encoder: Encoder) -> DataFrame:
    """Each model-matrix feature's share of the improvement that the model's splits bring on the training rows.

    The missing-GPA flag counts towards the GPA. All shares are 0 if the model never splits.
    """
    gains = model.featureImportances.toArray().tolist()
    gpa, flag = FEATURE_COLUMNS.index("last_cum_gpa"), len(FEATURE_COLUMNS)
    gains[gpa] += gains.pop(flag)
    total = sum(gains) or 1.0
    names = [*FEATURE_COLUMNS, *(f"{c}_{v}" for c, v in encoder.entries)]
    rows = [(i + 1, name, gain / total) for i, (name, gain) in enumerate(zip(names, gains))]
    return encoder.vocab.sparkSession.createDataFrame(rows, "position int, feature_name string, importance double")


def fit_rule_tree(data: ModelInput, depth: int = 4) -> DecisionTreeRegressionModel:
    """One binary tree of the withdrawal rate on the training split; its transform adds each row's ``leaf``."""
    return DecisionTreeRegressor(featuresCol="model_features", labelCol="target", maxDepth=depth, leafCol="leaf").fit(data.split("train"))


def tree_rules(model: DecisionTreeRegressionModel, data: ModelInput) -> DataFrame:
    """The tree's leaves as rules, with the outcomes of the training and validation rows in each.

    ``conditions`` names each feature of the path once, with the interval
    above < value <= up_to that all its splits leave open.
    """
    spark = data.rows.sparkSession
    path = run_folder(spark, "rule-tree")
    model.save(path)
    # A tree of depth d has fewer than 2^(d+1) nodes, numbered in preorder, as leaves are.
    nodes = {n["id"]: n for n in spark.read.parquet(f"{path}/data").select("id", "leftChild", "rightChild", "split").collect()}
    names = [*FEATURE_COLUMNS, "last_cum_gpa_missing", *(f"{c}_{v}" for c, v in data.encoder.entries)]
    paths: dict[int, dict[str, tuple[float | None, float | None]]] = {0: {}}
    leaves = []
    for i in sorted(nodes):
        node, bounds = nodes[i], paths.pop(i)
        if node["leftChild"] < 0:
            leaves.append((len(leaves) + 1, [(feature, *interval) for feature, interval in bounds.items()]))
            continue
        feature, at = names[node["split"]["featureIndex"]], node["split"]["leftCategoriesOrThreshold"][0]
        above, up_to = bounds.get(feature, (None, None))
        paths[node["leftChild"]] = bounds | {feature: (above, at)}
        paths[node["rightChild"]] = bounds | {feature: (at, up_to)}
    rules = spark.createDataFrame(leaves, "leaf_id int, conditions array<struct<feature:string,above:double,up_to:double>>")
    in_split = {s: F.col("split") == s for s in ("train", "validation")}
    outcomes = model.transform(data.rows.where("split IN ('train', 'validation')")).groupBy((F.col("leaf") + 1).cast("int").alias("leaf_id")).agg(
        *(F.count_if(rows).alias(f"{s}_rows") for s, rows in in_split.items()),
        *(F.count_if(rows & (F.col("target") == 1)).alias(f"{s}_withdrawals") for s, rows in in_split.items()),
    )
    return rules.join(outcomes, "leaf_id").select(
        "leaf_id", "conditions", "train_rows", "train_withdrawals",
        F.try_divide("train_withdrawals", "train_rows").alias("withdrawal_rate"), "validation_rows", "validation_withdrawals",
    )


def _objective(model: GBTClassificationModel, valid: DataFrame) -> float | None:
    scored = score(model, valid).select(F.col("target").alias("label"), "prediction")
    return MT.hard_label_auc(scored).first()["hard_label_auc"]


def tune(
    data: ModelInput,
    trials: int = 50,
    trees: int = 1000,
    seed: int = DEFAULT_PARAMS.seed,
    parallelism: int = 4,
) -> DataFrame:
    """Random search over the fixed space; each trial is scored by hard-label AUC on validation.

    Trials fit on the training split with positives weighted by the class
    weight, never see test rows, and run ``parallelism`` at a time. One row
    per trial; ``best`` marks the highest objective, ties going to the
    lowest trial number.
    """
    settings = sample_settings(trials, seed)
    train, valid = data.split("train"), data.split("validation")
    weight_col = "weight" if data.positive_weight is not None else None

    def run(i: int) -> tuple:
        s = settings[i]
        model = s.classifier(trees, seed + i, weight_col).fit(train)
        objective = _objective(model, valid)
        return (i + 1, s.learning_rate, s.max_depth, s.min_child_weight, s.subsample, s.colsample_bytree, s.gamma,
                objective)

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, trials))) as pool:
        results = list(pool.map(run, range(trials)))
    best = max(results, key=lambda r: (r[7] if r[7] is not None else -1.0, -r[0]))[0] if results else None
    rows = [(*r, r[0] == best) for r in results]
    schema = (
        "trial int, learning_rate double, max_depth int, min_child_weight int, subsample double, "
        "colsample_bytree double, gamma double, objective double, best boolean"
    )
    return data.rows.sparkSession.createDataFrame(rows, schema)


def best_settings(trials: DataFrame) -> TreeSettings:
    """The configuration of the trial marked best."""
    row = trials.where("best").first()
    return TreeSettings(**{name: row[name] for name, *_ in SEARCH_SPACE})


def refit_best(data: ModelInput, settings: TreeSettings, trees: int, seed: int = DEFAULT_PARAMS.seed) -> GBTClassificationModel:
    """Refit the chosen configuration, with its class weight and tree count, on the training split only."""
    weight_col = "weight" if data.positive_weight is not None else None
    return settings.classifier(trees, seed, weight_col).fit(data.split("train"))


PREDICTION_COLUMNS = (
    "student_id",
    "term_code",
    "target",
    *FEATURE_COLUMNS,
    "indicators",
    "probability",
    "prediction",
)


def prediction_table(model: GBTClassificationModel, data: ModelInput, split: str = "test") -> DataFrame:
    """Keys, label, the twelve snapshot features, indicators, probability and prediction of one split."""
    return score(model, data.split(split)).select(*PREDICTION_COLUMNS)


def validation_scores(model: GBTClassificationModel, data: ModelInput) -> DataFrame:
    """Keys, label, probability and prediction of the validation split."""
    return score(model, data.split("validation")).select("student_id", "term_code", "target", "probability", "prediction")


def holdout_row(model_name: str, split: str, scored: DataFrame) -> DataFrame:
    """One report row: accuracy, precision, recall of class 1 and ROC AUC of the probability."""
    rows = scored.select(F.col("target").alias("label"), "prediction", F.col("probability").alias("score"))
    counts = MT.binary_metrics(rows).select("accuracy", "precision", "recall", F.lit(None).cast("double").alias("roc_auc"))
    auc = MT.roc_auc(rows).select(*[F.lit(None).cast("double").alias(c) for c in ("accuracy", "precision", "recall")], "roc_auc")
    # Two one-row frames: stacking them and taking the maxima gives one row with all four values.
    merged = counts.unionByName(auc).agg(*[F.max(c).alias(c) for c in ("accuracy", "precision", "recall", "roc_auc")])
    return merged.select(
        F.lit(model_name).alias("model"), F.lit(split).alias("split"), "accuracy", "precision", "recall", "roc_auc"
    )


@dataclass
class ModelRun:
    """Everything one model step reports, as DataFrames read back from its output folder."""

    predictions: DataFrame
    class_balance: DataFrame
    class_weight: DataFrame
    trials: DataFrame
    holdout: DataFrame
    default_confusion: DataFrame


def run_model_step(
    spark,
    store_root: str,
    out_root: str,
    trials: int = 50,
    trees: int = 1000,
    params: RunParams = DEFAULT_PARAMS,
) -> ModelRun:
    """The model step end to end, from the snapshot store to the prediction table.

    Reads the latest snapshot (highest week number), encodes it with a
    vocabulary of all its rows, splits it by term, writes the class balance
    and weight, fits the default model, reports its validation metrics and confusion matrix,
    runs the search, refits the best configuration on the training split,
    and writes the test predictions and both models' metrics. Every output is
    a table under ``out_root``, replaced whole.
    """
    from termsight.plans.model_prep import class_balance, class_weight, temporal_split, vocabulary
    from termsight.sources.files import read_latest_snapshot
    from termsight.sources.schemas import SNAPSHOT_SCHEMA

    snapshot = materialize(read_latest_snapshot(spark, store_root, SNAPSHOT_SCHEMA))
    vocab = vocabulary(snapshot)
    split_rows = temporal_split(snapshot, params)
    data = model_input(snapshot, vocab, params)

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out_root}/{name}")
        return spark.read.parquet(f"{out_root}/{name}")

    balance = write("class_balance", class_balance(split_rows))
    weight = write("class_weight", class_weight(split_rows))
    default_scores = validation_scores(fit_default_model(data, params.seed), data)
    confusion = write("default_confusion", MT.confusion_matrix(default_scores, "target"))
    trial_table = write("tuning_trials", tune(data, trials=trials, trees=trees, seed=params.seed))
    model = refit_best(data, best_settings(trial_table), trees, params.seed)
    predictions = write("test_term_predictions", prediction_table(model, data))
    holdout = write(
        "holdout_report",
        holdout_row("default", "validation", default_scores).unionByName(holdout_row("tuned", "test", predictions)),
    )
    return ModelRun(predictions, balance, weight, trial_table, holdout, confusion)


def risk_by_week(model: GBTClassificationModel, encoder: Encoder, weekly: DataFrame, term_code: str) -> DataFrame:
    """Score every weekly snapshot row of one term with one model.

    ``weekly`` holds snapshot rows with a ``week_number`` column, such as a
    backfill; rows of other terms are ignored. Weeks after a student's last
    attendance mark have no snapshot row, so no score.
    """
    rows = weekly.where(F.col("term_code") == F.lit(term_code))
    scored = score(model, encoder.encode(rows))
    return scored.select("week_number", "student_id", "term_code", "absence_rate", "probability", "prediction")


def prediction_csv_frame(predictions: DataFrame, entries: list[tuple[str, str]]) -> DataFrame:
    """The prediction table with every demographic indicator as its own 0/1 column, as CSV needs.

    Indicator columns are named ``<column>_<category>`` in encoding order.
    """
    flat = [c for c in predictions.columns if c != "indicators"]
    head, tail = flat[: flat.index("probability")], flat[flat.index("probability"):]
    indicators = [F.col("indicators")[i].alias(f"{c}_{v}") for i, (c, v) in enumerate(entries)]
    return predictions.select(*head, *indicators, *tail)


def write_predictions_csv(predictions: DataFrame, entries: list[tuple[str, str]], path: str) -> DataFrame:
    """Write the prediction table as CSV files with a header under ``path`` and return what was written."""
    flat = prediction_csv_frame(predictions, entries)
    write_csv(flat, path)
    return flat
