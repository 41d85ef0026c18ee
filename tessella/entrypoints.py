"""Runnable jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``image_files``, ``search_runs``, ``saved_models``, ``predict_runs``,
``run_scores``, ``embeddings``), reads what it needs and returns the result
DataFrame.  Parameters that select a corpus or a slice default to the
values a routine run uses and can be overridden.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators import copies, corpus, featurize, selection
from tessella.plans import evaluation, fitting, jobs, models, multiclass, ranges, requests, search, snapshots, tuning
from tessella.session import work_path
from tessella.sources.listing import CORPORA_PREFIX
from tessella.sources.tables import read_table

LEAFSCAN = CORPORA_PREFIX + "leafscan"


def _listing(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "image_files")


def _scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "run_scores")


# Corpus listing


def list_corpus(spark: SparkSession, base: str) -> DataFrame:
    return corpus.list_corpus(_listing(spark, base))


def read_images(spark: SparkSession, base: str) -> DataFrame:
    return corpus.read_images(_listing(spark, base))


def quarantine_invalid_images(spark: SparkSession, base: str) -> DataFrame:
    """Write the quarantine and the accepted table and return the quarantined rows."""
    state = _state_dir(spark, "quarantine", base, fresh=True)
    target = posixpath.join(state, "quarantine")
    jobs.quarantine_job(_listing(spark, base), target, posixpath.join(state, "accepted"))
    return spark.read.schema(jobs.QUARANTINE_SCHEMA).parquet(target)


def class_counts(spark: SparkSession, base: str) -> DataFrame:
    return corpus.class_counts(_listing(spark, base))


def listing_versions(spark: SparkSession, base: str) -> DataFrame:
    return corpus.listing_versions(_listing(spark, base))


def corpus_profile(spark: SparkSession, base: str) -> DataFrame:
    return corpus.corpus_profile(_listing(spark, base))


def index_labels(spark: SparkSession, base: str) -> DataFrame:
    return corpus.index_labels(_listing(spark, base))


def name_labels(spark: SparkSession, base: str) -> DataFrame:
    return corpus.name_labels(_listing(spark, base))


def excluded_files(spark: SparkSession, base: str) -> DataFrame:
    return corpus.excluded_files(_listing(spark, base))


# Selection


def cap_per_class(spark: SparkSession, base: str, corpus_root: str = LEAFSCAN, n: int = 50) -> DataFrame:
    return selection.cap_per_class(_listing(spark, base), corpus_root, n)


def holdout_per_class(
    spark: SparkSession, base: str, corpus_root: str = LEAFSCAN, offset: int = 50, n: int = 20
) -> DataFrame:
    return selection.holdout_per_class(_listing(spark, base), corpus_root, offset, n)


def split_per_class(
    spark: SparkSession, base: str, corpus_root: str = LEAFSCAN, n: int = 0,
    train: float = 0.8, test: float = 0.2,
) -> DataFrame:
    return selection.split_per_class(_listing(spark, base), corpus_root, n, train, test)


def assign_folds(
    spark: SparkSession, base: str, corpus_root: str = LEAFSCAN, n: int = 0,
    train: float = 0.8, test: float = 0.2, k: int = 3,
) -> DataFrame:
    return selection.assign_folds(_listing(spark, base), corpus_root, n, train, test, k)


def sample_per_class(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    """A repeatable random sample of up to ``n`` files from each class."""
    return selection.sample_per_class(_listing(spark, base), n)


def duplicate_content_report(spark: SparkSession, base: str) -> DataFrame:
    return copies.duplicate_content_report(_listing(spark, base))


# Search runs


def validate_search_runs(spark: SparkSession, base: str) -> DataFrame:
    return search.validate_search_runs(read_table(spark, base, "search_runs"), _listing(spark, base))


def param_grid(spark: SparkSession, base: str) -> DataFrame:
    return search.param_grid(read_table(spark, base, "search_runs"), _listing(spark, base))


def axis_values(spark: SparkSession, base: str) -> DataFrame:
    return search.axis_values(read_table(spark, base, "search_runs"), _listing(spark, base))


def candidate_counts(spark: SparkSession, base: str) -> DataFrame:
    return search.candidate_counts(read_table(spark, base, "search_runs"), _listing(spark, base))


def training_pool(spark: SparkSession, base: str) -> DataFrame:
    return search.training_pool(read_table(spark, base, "search_runs"), _listing(spark, base))


def split_sizes(spark: SparkSession, base: str) -> DataFrame:
    return search.split_sizes(read_table(spark, base, "search_runs"), _listing(spark, base))


def fold_sizes(spark: SparkSession, base: str) -> DataFrame:
    return search.fold_sizes(read_table(spark, base, "search_runs"), _listing(spark, base))


# Saved models and prediction requests


def load_model(spark: SparkSession, base: str) -> DataFrame:
    return models.load_model(read_table(spark, base, "saved_models"))


def describe_model(spark: SparkSession, base: str) -> DataFrame:
    return models.describe_model(read_table(spark, base, "saved_models"))


def validate_predict_runs(spark: SparkSession, base: str) -> DataFrame:
    return requests.validate_predict_runs(
        read_table(spark, base, "predict_runs"), read_table(spark, base, "saved_models"), _listing(spark, base)
    )


def holdout_per_request(spark: SparkSession, base: str) -> DataFrame:
    return requests.holdout_per_request(
        read_table(spark, base, "predict_runs"), read_table(spark, base, "saved_models"), _listing(spark, base)
    )


def predict(spark: SparkSession, base: str) -> DataFrame:
    return requests.predict(_listing(spark, base), read_table(spark, base, "saved_models"))


def predictions_with_class_names(spark: SparkSession, base: str) -> DataFrame:
    return requests.predictions_with_class_names(
        read_table(spark, base, "predict_runs"), read_table(spark, base, "saved_models"), _listing(spark, base)
    )


def holdout_metrics(spark: SparkSession, base: str) -> DataFrame:
    return requests.holdout_metrics(
        read_table(spark, base, "predict_runs"), read_table(spark, base, "saved_models"), _listing(spark, base)
    )


# Features


def featurize_images(spark: SparkSession, base: str) -> DataFrame:
    return featurize.featurize_images(_listing(spark, base))


def feature_means_per_class(spark: SparkSession, base: str) -> DataFrame:
    return featurize.feature_means_per_class(_listing(spark, base))


# Metrics of scored runs


def confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.confusion_counts(_scores(spark, base))


def classification_ratios(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.classification_ratios(_scores(spark, base))


def area_under_roc(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.area_under_roc(_scores(spark, base))


def area_under_pr(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.area_under_pr(_scores(spark, base))


def margin_areas(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.margin_areas(_scores(spark, base))


def curve_points(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.curve_points(_scores(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.confusion_matrix(_scores(spark, base))


def run_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.run_leaderboard(_scores(spark, base), read_table(spark, base, "search_runs"))


def approx_area_under_roc(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.approx_area_under_roc(_scores(spark, base))


def approx_area_under_pr(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.approx_area_under_pr(_scores(spark, base))


def metric_ranges(spark: SparkSession, base: str) -> DataFrame:
    return ranges.metric_ranges(_scores(spark, base))


# Fits, tuning and jobs.  Durable state lives below the shared work folder
# (``spark.checkpoint.dir``), in folders named after the job and input folder.


def _state_dir(spark: SparkSession, job: str, base: str, fresh: bool = False) -> str:
    key = hashlib.md5(base.encode("utf-8")).hexdigest()[:12]
    if fresh:
        key = f"{key}-{uuid.uuid4().hex[:8]}"
    return work_path(spark, job, key)


def fit_logistic_regression(spark: SparkSession, base: str) -> DataFrame:
    return fitting.fit_logistic_regression(_listing(spark, base))


def fit_random_forest(spark: SparkSession, base: str) -> DataFrame:
    return fitting.fit_random_forest(_listing(spark, base))


def fit_decision_tree(spark: SparkSession, base: str) -> DataFrame:
    return fitting.fit_decision_tree(_listing(spark, base))


def fit_linear_svc(spark: SparkSession, base: str) -> DataFrame:
    return fitting.fit_linear_svc(_listing(spark, base))


def lr_closed_form(spark: SparkSession, base: str) -> DataFrame:
    return fitting.lr_closed_form(_listing(spark, base))


def fit_on_embeddings(spark: SparkSession, base: str) -> DataFrame:
    return fitting.fit_on_embeddings(read_table(spark, base, "embeddings"))


def cross_validate(spark: SparkSession, base: str) -> DataFrame:
    return tuning.cross_validate(read_table(spark, base, "search_runs"), _listing(spark, base))


def select_best(spark: SparkSession, base: str) -> DataFrame:
    return tuning.select_best(read_table(spark, base, "search_runs"), _listing(spark, base))


def train_job(spark: SparkSession, base: str) -> DataFrame:
    state = _state_dir(spark, "train", base)
    log = jobs.train_job(
        read_table(spark, base, "search_runs"), _listing(spark, base), state,
        model_store=posixpath.join(state, "models"),
    )
    jobs.run_log_csv(spark, state, posixpath.join(state, "run_log.csv"))
    return jobs.train_job_result(log)


def train_job_resume(spark: SparkSession, base: str, first_runs: int = 3) -> DataFrame:
    """The training job stopped after ``first_runs`` runs, then started again."""
    state = _state_dir(spark, "train-resume", base, fresh=True)
    runs, listing = read_table(spark, base, "search_runs"), _listing(spark, base)
    common = dict(model_store=posixpath.join(state, "models"))
    jobs.train_job(runs, listing, state, max_runs=first_runs, **common)
    log = jobs.train_job(runs, listing, state, **common)
    return log.select(
        "run_id", "train_rows", "test_rows", "candidates", "candidate_id", "backbone", "family",
        "auroc", "model_path",
    )


def train_multiclass_job(spark: SparkSession, base: str) -> DataFrame:
    state = _state_dir(spark, "train-multiclass", base)
    return multiclass.train_multiclass_job(
        read_table(spark, base, "search_runs"), _listing(spark, base), state,
        model_store=posixpath.join(state, "models"),
    )


def train_predict_job(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    """Train every accepted run and score ``n`` images per class that it never saw."""
    state = _state_dir(spark, "train-predict", base)
    return jobs.train_predict_job(
        read_table(spark, base, "search_runs"), _listing(spark, base), state, posixpath.join(state, "exports"), n,
        model_store=posixpath.join(state, "models"),
    )


def export_run_log(spark: SparkSession, base: str) -> DataFrame:
    """The training job's log as exported to and read back from one CSV file."""
    state = _state_dir(spark, "train", base)
    runs = read_table(spark, base, "search_runs")
    log = jobs.train_job(runs, _listing(spark, base), state, model_store=posixpath.join(state, "models"))
    return jobs.export_run_log(log, runs, posixpath.join(state, f"log-{uuid.uuid4().hex}", "runs.csv"))


def predict_job(spark: SparkSession, base: str) -> DataFrame:
    state = _state_dir(spark, "predict", base)
    return jobs.predict_job(
        read_table(spark, base, "predict_runs"), read_table(spark, base, "saved_models"),
        _listing(spark, base), state, posixpath.join(state, "exports"),
    )


def evaluate_job(spark: SparkSession, base: str) -> DataFrame:
    """Measure every scored run and append the measures to one lasting log."""
    state = _state_dir(spark, "evaluate", base)
    log = posixpath.join(state, "run_log")
    rows = jobs.evaluate_job(_scores(spark, base), read_table(spark, base, "search_runs"), log)
    jobs.export_log_csv(spark, log, jobs.EVALUATION_LOG_SCHEMA, posixpath.join(state, "run_log.csv"))
    return rows


def stage_training_images(spark: SparkSession, base: str) -> DataFrame:
    state = _state_dir(spark, "stage-training", base)
    return jobs.stage_training_images(
        read_table(spark, base, "search_runs"), _listing(spark, base), posixpath.join(state, "selection")
    )


def stage_holdout_images(spark: SparkSession, base: str) -> DataFrame:
    state = _state_dir(spark, "stage-holdout", base)
    return jobs.stage_holdout_images(
        read_table(spark, base, "predict_runs"), read_table(spark, base, "saved_models"),
        _listing(spark, base), posixpath.join(state, "selection"),
    )


# Incremental tables


def upsert_corpus_snapshot(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    """The corpus snapshot after merging the daily batches through ``day``
    (default: the last arrival day), in a fresh snapshot table."""
    listing = _listing(spark, base)
    if day is None:
        day = str(listing.agg(F.max(snapshots.utc_day(F.col("arrived_at")))).collect()[0][0])
    state = _state_dir(spark, "snapshot", base, fresh=True)
    return snapshots.upsert_corpus_snapshot(listing, state, day)


def build_feature_table(spark: SparkSession, base: str) -> DataFrame:
    state = _state_dir(spark, "features", base, fresh=True)
    return snapshots.build_feature_table(_listing(spark, base), state)


def refresh_feature_table(spark: SparkSession, base: str, day: str = "2026-03-31") -> DataFrame:
    """The feature table built from the rows that arrived through ``day``,
    then refreshed with every row."""
    listing = _listing(spark, base)
    state = _state_dir(spark, "features", base, fresh=True)
    snapshots.refresh_feature_table(listing.where(snapshots.before_end_of(day)), state, f"through-{day}")
    return snapshots.refresh_feature_table(listing, state, "all")
