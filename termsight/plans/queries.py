"""Ready-to-run jobs over a folder of raw tables.

Each function takes a session and the folder holding ``<table>.parquet``
files, and returns a lazy DataFrame, using the default run parameters
(``as_of`` 2023-10-01, week 3, validation term B23C, test term B23Q). The
composable versions, which take DataFrames and parameters, live in
``extracts``, ``features``, ``snapshots``, ``profile``, ``model_prep``,
``metrics`` and ``modeling``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight.plans import extracts as X
from termsight.plans import features as FT
from termsight.plans import metrics as MT
from termsight.plans import model_prep as MP
from termsight.plans import modeling as ML
from termsight.plans import profile as PR
from termsight.plans import snapshots as SN
from termsight.plans.every_student import risk_for_every_student as _risk_for_every_student
from termsight.plans.params import DEFAULT_PARAMS, RunParams
from termsight.plans.reasons import prediction_reasons as _prediction_reasons
from termsight.plans.weekly_run import run_week
from termsight.session import materialize, run_folder
from termsight.sources.files import read_csv, write_csv
from termsight.sources.ingest import ingest_source_tables as _ingest
from termsight.sources.schemas import COURSE_HISTORY_SCHEMA
from termsight.sources.tables import SourceTables, read_sources


def load(spark: SparkSession, root: str) -> SourceTables:
    return read_sources(spark, root)


def extract_frames(src: SourceTables, params: RunParams = DEFAULT_PARAMS) -> dict[str, DataFrame]:
    """The six extracts as lazy DataFrames sharing one cohort.

    The cohort is materialized once in the shared folder, since it restricts
    four of the other extracts.
    """
    cohort = materialize(X.student_cohort(src, params))
    ids = cohort.select("student_id").distinct()
    return {
        "withdrawal_labels": X.withdrawal_labels(src, params),
        "student_cohort": cohort,
        "attendance_history": X.attendance_history(src, params, ids),
        "major_history": X.major_history(src, params, ids),
        "course_history": X.course_history(src, params, ids),
        "gpa_history": X.gpa_history(src, params, ids, ordered=False),
    }


def feature_parts_from_sources(src: SourceTables, params: RunParams = DEFAULT_PARAMS) -> FT.FeatureParts:
    return FT.feature_parts(extract_frames(src, params), params)


def feature_snapshot_frame(src: SourceTables, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """The week-N feature table computed directly from the raw tables, without writing anything."""
    return FT.feature_table(feature_parts_from_sources(src, params))


# --- calendar and extracts -------------------------------------------------


def eligible_terms(spark: SparkSession, root: str) -> DataFrame:
    return X.eligible_terms(load(spark, root))


def term_code_parts(spark: SparkSession, root: str) -> DataFrame:
    return X.term_code_parts(load(spark, root))


def withdrawal_labels(spark: SparkSession, root: str) -> DataFrame:
    return X.withdrawal_labels(load(spark, root))


def student_cohort(spark: SparkSession, root: str) -> DataFrame:
    return X.student_cohort(load(spark, root))


def current_term_weeks(spark: SparkSession, root: str) -> DataFrame:
    return X.current_term_weeks(load(spark, root))


def course_history(spark: SparkSession, root: str) -> DataFrame:
    return X.course_history(load(spark, root))


def major_history(spark: SparkSession, root: str) -> DataFrame:
    return X.major_history(load(spark, root))


def attendance_history(spark: SparkSession, root: str) -> DataFrame:
    return X.attendance_history(load(spark, root))


def gpa_history(spark: SparkSession, root: str) -> DataFrame:
    return X.gpa_history(load(spark, root))


def attendance_marks(spark: SparkSession, root: str) -> DataFrame:
    return X.attendance_marks(load(spark, root))


def attendance_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Absence rates as they stood when each week ended, beside the final ones."""
    return X.attendance_as_known(load(spark, root))


def cohort_join_losses(spark: SparkSession, root: str) -> DataFrame:
    return X.cohort_join_losses(load(spark, root))


def label_rate_by_term(spark: SparkSession, root: str) -> DataFrame:
    return X.label_rate_by_term(X.withdrawal_labels(load(spark, root)))


# --- features ---------------------------------------------------------------


def _course_rows(spark: SparkSession, root: str) -> DataFrame:
    return FT.course_rows(X.course_history(load(spark, root)))


def course_history_flags(spark: SparkSession, root: str) -> DataFrame:
    return FT.course_history_flags(X.course_history(load(spark, root)))


def feature_terms(spark: SparkSession, root: str) -> DataFrame:
    return FT.feature_terms(X.course_history(load(spark, root)))


def term_load(spark: SparkSession, root: str) -> DataFrame:
    return FT.term_load(_course_rows(spark, root))


def planned_course_features(spark: SparkSession, root: str) -> DataFrame:
    """New students, developmental maths and English courses, and withdrawals in the last three semesters."""
    return FT.planned_course_features(X.course_history(load(spark, root)))


def course_drop_rate_features(spark: SparkSession, root: str) -> DataFrame:
    """How often students withdrew in earlier terms from the courses that each student now takes."""
    return FT.course_drop_rate_features(_course_rows(spark, root))


def prior_drop_rate(spark: SparkSession, root: str) -> DataFrame:
    return FT.prior_drop_rate(_course_rows(spark, root))


def prior_attempts(spark: SparkSession, root: str) -> DataFrame:
    return FT.prior_attempts(_course_rows(spark, root))


def repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    return FT.repeat_rate(_course_rows(spark, root))


def plain_repeat_share(spark: SparkSession, root: str) -> DataFrame:
    return FT.plain_repeat_share(_course_rows(spark, root))


def major_term_features(spark: SparkSession, root: str) -> DataFrame:
    src = load(spark, root)
    ids = X.cohort_ids(src)
    terms = FT.feature_terms(X.course_history(src, cohort=ids))
    return FT.major_term_features(X.major_history(src, cohort=ids), terms)


def absence_at_week(spark: SparkSession, root: str) -> DataFrame:
    return FT.absence_at_week(X.attendance_history(load(spark, root)), DEFAULT_PARAMS.week)


def demographics_unknown(spark: SparkSession, root: str) -> DataFrame:
    return FT.demographics_unknown(X.student_cohort(load(spark, root)))


def weekly_features_keep_all(spark: SparkSession, root: str) -> DataFrame:
    return FT.feature_table(feature_parts_from_sources(load(spark, root)), keep_all=True)


def feature_join_losses(spark: SparkSession, root: str) -> DataFrame:
    src = load(spark, root)
    frames = extract_frames(src)
    return FT.feature_join_losses(FT.feature_parts(frames), FT.feature_terms(frames["course_history"]))


def feature_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The week-3 feature table computed in one plan from the raw tables."""
    return feature_snapshot_frame(load(spark, root))


# --- written tables: ingest, extracts, snapshots -----------------------------



def ingest_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Copy the eleven raw tables into a new warehouse folder under the shared folder."""
    return _ingest(spark, root, run_folder(spark, "warehouse"))


def extract_all(spark: SparkSession, root: str) -> DataFrame:
    """Write the six extracts for the default ``as_of`` into a new folder under the shared folder."""
    return SN.run_extracts(load(spark, root), run_folder(spark, "extracts"))


def weekly_feature_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Extract, then write the week-3 snapshot into a new store, and return its rows."""
    extracts_root = run_folder(spark, "extracts")
    SN.run_extracts(load(spark, root), extracts_root)
    return SN.write_weekly_snapshot(spark, extracts_root, run_folder(spark, "snapshots"), DEFAULT_PARAMS.week)


def feature_snapshot_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Extract, then write the snapshots of weeks 1 to 16 in one job, and return the store's rows."""
    extracts_root = run_folder(spark, "extracts")
    SN.run_extracts(load(spark, root), extracts_root)
    return SN.backfill_snapshots(spark, extracts_root, run_folder(spark, "snapshots"), range(1, 17))


def extract_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write course_history as CSV with a header and read it back with its declared schema."""
    path = run_folder(spark, "csv") + "/course_history"
    write_csv(X.course_history(load(spark, root)), path)
    return read_csv(spark, path, COURSE_HISTORY_SCHEMA)


def extract_current_term_weeks_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the current term's week types and numbers as CSV, like the other extracts, and read the files back."""
    path = run_folder(spark, "csv") + "/current_term_weeks"
    weeks = current_term_weeks(spark, root)
    write_csv(weeks, path)
    return read_csv(spark, path, weeks.schema)


# --- profiling of the week-3 snapshot ------------------------------------------


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The week-3 feature table, written once to the shared folder and read back.

    Profiles, model preparation and metrics read their input several times
    (statistics and then ranks, a fitted vocabulary and then the encoding),
    so the twenty-join feature plan is computed once rather than per use.
    """
    return materialize(feature_snapshot_frame(load(spark, root)))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return PR.null_counts(_snapshot(spark, root))


def snapshot_overview(spark: SparkSession, root: str) -> DataFrame:
    return PR.snapshot_overview(_snapshot(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return PR.column_profile(_snapshot(spark, root))


def numeric_histograms(spark: SparkSession, root: str) -> DataFrame:
    return PR.numeric_histograms(_snapshot(spark, root))


def top_values(spark: SparkSession, root: str) -> DataFrame:
    return PR.top_values(_snapshot(spark, root))


def correlations(spark: SparkSession, root: str) -> DataFrame:
    return PR.correlations(_snapshot(spark, root))


def feature_shift(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature's distribution in the current term lies from that of the training terms."""
    return PR.distribution_shift(MP.with_split(_snapshot(spark, root)), MP.FEATURE_COLUMNS)


def snapshot_preview(spark: SparkSession, root: str) -> DataFrame:
    return PR.snapshot_preview(_snapshot(spark, root))


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return PR.approx_quantiles(_snapshot(spark, root))


def snapshot_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return PR.duplicate_keys(_snapshot(spark, root))


# --- model preparation -------------------------------------------------------------


def demographic_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return MP.vocabulary(_snapshot(spark, root))


def train_only_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    snap = _snapshot(spark, root)
    return MP.vocabulary(MP.with_split(snap).where("split = 'train'"))


def model_matrix(spark: SparkSession, root: str) -> DataFrame:
    snap = _snapshot(spark, root)
    return MP.model_matrix(snap, MP.vocabulary(snap))


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    return MP.temporal_split(feature_snapshot(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return MP.class_balance(temporal_split(spark, root))


def class_weight(spark: SparkSession, root: str) -> DataFrame:
    return MP.class_weight(temporal_split(spark, root))


def gpa_imputation(spark: SparkSession, root: str) -> DataFrame:
    return MP.gpa_imputation(_snapshot(spark, root))


# --- metrics of the absence-rate score on the validation term ------------------


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return MT.scored_by_absence(_snapshot(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return MT.confusion_matrix(_scored(spark, root))


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    return MT.binary_metrics(_scored(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return MT.roc_auc(_scored(spark, root))


def hard_label_auc(spark: SparkSession, root: str) -> DataFrame:
    return MT.hard_label_auc(_scored(spark, root))


def binned_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return MT.binned_roc_auc(_scored(spark, root))


# --- model step ----------------------------------------------------------------------

def _model_data(spark: SparkSession, root: str) -> ML.ModelInput:
    snap = _snapshot(spark, root)
    return ML.model_input(snap, MP.vocabulary(snap))


def _tuned(data: ML.ModelInput):
    trials = ML.tune(data)
    model = ML.refit_best(data, ML.best_settings(trials))
    return trials, model


def fit_default_model(spark: SparkSession, root: str) -> DataFrame:
    data = _model_data(spark, root)
    return ML.validation_scores(ML.fit_default_model(data), data)


def validation_metrics_by_group(spark: SparkSession, root: str) -> DataFrame:
    """The default model's validation metrics for every ethnicity, gender and Hispanic flag."""
    data = _model_data(spark, root)
    scored = ML.score(ML.fit_default_model(data), data.split("validation"))
    return ML.metrics_by_attribute(materialize(scored.select(*FT.DEMOGRAPHIC_COLUMNS, "target", "prediction", "probability")))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Which features the default model relies on, as shares that sum to one."""
    data = _model_data(spark, root)
    return ML.feature_importance(ML.fit_default_model(data), data.encoder)


def prediction_reasons(spark: SparkSession, root: str) -> DataFrame:
    """How much every feature raises or lowers each current-term student's predicted risk."""
    data = _model_data(spark, root)
    return _prediction_reasons(ML.fit_default_model(data), data.encoder, data.split("test"))


def risk_for_every_student(spark: SparkSession, root: str) -> DataFrame:
    """A prediction for each student of the current term, also for those whom the feature table drops, as a written table."""
    frames = extract_frames(load(spark, root))
    risks = _risk_for_every_student(FT.feature_parts(frames), FT.feature_terms(frames["course_history"]))
    return materialize(risks, "risk-for-every-student")


def decision_tree_rules(spark: SparkSession, root: str) -> DataFrame:
    """A single decision tree for withdrawal, as readable rules with their outcomes."""
    data = _model_data(spark, root)
    return ML.tree_rules(ML.fit_rule_tree(data), data)


def term_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well the default model would have predicted each past term from the terms before it."""
    snap = _snapshot(spark, root)
    return ML.backtest(snap, MP.vocabulary(snap))


def prediction_quality_by_week(spark: SparkSession, root: str) -> DataFrame:
    """How early in a term withdrawals can be predicted, from week 1 to 16."""
    extracts_root = run_folder(spark, "extracts")
    SN.run_extracts(load(spark, root), extracts_root)
    weekly = SN.backfill_snapshots(spark, extracts_root, run_folder(spark, "snapshots"), range(1, 17))
    return ML.quality_by_week(weekly, SN.read_extract(spark, extracts_root, "withdrawal_labels"), MP.vocabulary)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """The default model's full ROC curve on the validation term."""
    return MT.roc_curve(fit_default_model(spark, root), "target", "probability")


def score_with_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the default model, then score the current term's rows from the saved files alone."""
    snap, path = _snapshot(spark, root), run_folder(spark, "saved-model")
    train = MP.with_split(snap).where("split = 'train'").drop("split")
    data = ML.model_input(train, MP.vocabulary(train))
    ML.save_model(ML.fit_default_model(data), data.encoder, path)
    model, encoder = ML.load_model(spark, path)
    arrived = snap.where(F.col("term_code") == DEFAULT_PARAMS.test_term).drop("target")
    scored = ML.score(model, encoder.encode(arrived)).select("student_id", "term_code", "probability", "prediction")
    return materialize(scored, "saved-model-scores")


def weekly_risk_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole weekly run into a new folder under the shared folder; returns the current term's predictions."""
    return run_week(load(spark, root), run_folder(spark, "weekly-run")).predictions


def default_model_confusion(spark: SparkSession, root: str) -> DataFrame:
    """The default model's confusion matrix on the validation term, written as a table."""
    scored = fit_default_model(spark, root).select(F.col("target").alias("label"), "prediction")
    return materialize(MT.confusion_matrix(scored), "default-model-confusion")


def tune_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    return ML.tune(_model_data(spark, root))


def test_term_predictions(spark: SparkSession, root: str) -> DataFrame:
    data = _model_data(spark, root)
    _, model = _tuned(data)
    return ML.prediction_table(model, data)


def test_predictions_csv(spark: SparkSession, root: str) -> DataFrame:
    """Refit the best tuned configuration, write the test-term predictions as CSV, and read the files back."""
    data = _model_data(spark, root)
    _, model = _tuned(data)
    path = run_folder(spark, "predictions") + "/test_predictions"
    written = ML.write_predictions_csv(ML.prediction_table(model, data), data.encoder.entries, path)
    return read_csv(spark, path, written.schema)


def holdout_report(spark: SparkSession, root: str) -> DataFrame:
    data = _model_data(spark, root)
    default = ML.validation_scores(ML.fit_default_model(data), data)
    _, model = _tuned(data)
    tuned = ML.prediction_table(model, data)
    return ML.holdout_row("default", "validation", default).unionByName(ML.holdout_row("tuned", "test", tuned))


def withdrawal_model_run(spark: SparkSession, root: str) -> DataFrame:
    """Extract, write the week-3 snapshot, then run the whole model step on the snapshot store."""
    extracts_root = run_folder(spark, "extracts")
    SN.run_extracts(load(spark, root), extracts_root)
    store = run_folder(spark, "snapshots")
    SN.write_weekly_snapshot(spark, extracts_root, store, DEFAULT_PARAMS.week)
    run = ML.run_model_step(spark, store, run_folder(spark, "model"))
    return run.predictions


def current_term_risk_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Score the current term's students for weeks 1 to 16 with the tuned week-3 model."""
    extracts_root = run_folder(spark, "extracts")
    SN.run_extracts(load(spark, root), extracts_root)
    extracts = SN.read_extracts(spark, extracts_root)
    snap = materialize(FT.feature_table(FT.feature_parts(extracts)))
    data = ML.model_input(snap, MP.vocabulary(snap))
    _, model = _tuned(data)
    weekly = SN.weekly_feature_tables(extracts, range(1, 17))
    return ML.risk_by_week(model, data.encoder, weekly, DEFAULT_PARAMS.test_term)
