"""End-to-end jobs: train and select per search run, predict per request, log and stage.

Jobs keep their durable state below a state folder the caller names (on a
cluster, below ``spark.checkpoint.dir``): the run log, validation verdicts,
cross-validation fold scores and saved models.  Every run's fold
scores and log row are appended as soon as they are complete, so a job that
stops is restarted without redoing or repeating finished work.
"""

from __future__ import annotations

import hashlib
import posixpath
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tessella.operators.selection import ranked_files
from tessella.operators.corpus import valid_images
from tessella.plans import evaluation
from tessella.plans.fitting import FAMILY_CLASSES
from tessella.plans.models import BACKBONE_MODEL_NAMES, SAVED_MODELS_SCHEMA, backbone_model_name, saved_trees
from tessella.plans.requests import (
    accepted_requests,
    holdout_per_request,
    predictions_with_class_names,
    validate_predict_runs,
)
from tessella.plans.evaluation import name_list
from tessella.plans.search import (
    AXES,
    accepted_runs,
    axis_grid,
    training_pool,
    validate_search_runs,
)
from tessella.plans.tuning import (
    DEFAULT_PARALLELISM,
    Candidate,
    cached_fold_scores,
    work_keys,
    candidates,
    mean_scores,
    refit,
    run_features,
    winners,
)
from tessella.session import cut_lineage
from tessella.sinks import files
from tessella.sources.listing import CORPORA_PREFIX, chosen_files

RUN_LOG_SCHEMA = (
    "run_id bigint, corpus string, images_num int, class_sizes map<string,bigint>, "
    "train_rows bigint, test_rows bigint, candidates bigint, candidate_id int, "
    "backbone string, family string, accuracy double, precision double, recall double, "
    "f1 double, aupr double, auroc double, train_ratio double, test_ratio double, "
    "featurizers array<string>, classifiers array<string>, axes map<string,array<double>>, "
    "best_featurizer string, best_classifier string, best_logistic_regParam double, "
    "best_logistic_maxIter int, best_logistic_elasticNetParam double, "
    "best_randomForest_numTrees int, best_lSVC_regParam double, best_lSVC_maxIter int, "
    "model_path string, model_version string, execution_time_s double, logged_at timestamp"
)
# The log as stored, with the digest of the settings and rows that a run had.
STORED_LOG_SCHEMA = RUN_LOG_SCHEMA + ", work_key string"

TRAIN_JOB_COLUMNS = (
    "run_id", "train_rows", "test_rows", "candidates", "candidate_id", "backbone", "family",
    "accuracy", "precision", "recall", "f1", "aupr", "auroc", "model_path", "execution_time_s",
)


def _state(state_dir: str, name: str) -> str:
    return posixpath.join(state_dir, name)


def winner_keys(cand: Candidate) -> dict:
    """The run log's winner keys for a candidate."""
    fam = FAMILY_CLASSES[cand.family]
    keys = {
        "best_featurizer": BACKBONE_MODEL_NAMES[cand.backbone],
        "best_classifier": fam,
        "best_logistic_regParam": None,
        "best_logistic_maxIter": None,
        "best_logistic_elasticNetParam": None,
        "best_randomForest_numTrees": None,
        "best_lSVC_regParam": None,
        "best_lSVC_maxIter": None,
    }
    if fam == "LogisticRegression":
        keys.update(
            best_logistic_regParam=cand.reg_param,
            best_logistic_maxIter=cand.max_iter,
            best_logistic_elasticNetParam=cand.elastic_net_param,
        )
    elif fam == "RandomForest":
        keys.update(best_randomForest_numTrees=cand.num_trees)
    elif fam == "LinearSVC":
        keys.update(best_lSVC_regParam=cand.reg_param, best_lSVC_maxIter=cand.max_iter)
    return keys


def scored_rows(model, rows: DataFrame, family: str) -> DataFrame:
    """Score feature rows into the run-score layout: label, prediction,
    probability (null for the SVM) and raw_prediction as arrays."""
    scored = model.transform(rows.withColumn("features", array_to_vector("features")))
    prob = vector_to_array("probability") if family != "linear_svc" else F.lit(None).cast("array<double>")
    return scored.select(
        "run_id", "path", "label", "prediction",
        prob.alias("probability"),
        vector_to_array("rawPrediction").alias("raw_prediction"),
    )


def saved_model(
    spark: SparkSession, model, folder: str, cand: Candidate, model_path: str, class_names: list
) -> DataFrame:
    """The ``saved_models`` row of a model that MLlib saved in ``folder``."""
    linear = cand.family in ("logistic_regression", "linear_svc")
    row = {
        "model_id": time.time_ns() // 1000,
        "run_id": int(cand.run_id),
        "model_path": model_path,
        "saved_at": datetime.now(timezone.utc),
        "backbone": cand.backbone,
        "family": FAMILY_CLASSES[cand.family],
        "num_features": int(model.numFeatures),
        "class_names": class_names,
        "coefficients": model.coefficients.toArray().tolist() if linear else None,
        "intercept": float(model.intercept) if linear else None,
        "threshold": float(model.getThreshold()) if linear else None,
        "trees": None,
        "params": (cand.reg_param, cand.max_iter, cand.elastic_net_param, cand.num_trees),
    }
    saved = spark.createDataFrame([row], SAVED_MODELS_SCHEMA).coalesce(1)
    if linear:
        return saved
    trees = saved_trees(spark.read.parquet(posixpath.join(folder, "data")))
    return saved.drop("trees").crossJoin(F.broadcast(trees)).select(saved.columns)


def record_verdicts(verdicts: DataFrame, path: str) -> None:
    """Keep the latest validation verdicts (accepted or not, with reasons)."""
    verdicts.write.mode("overwrite").parquet(path)


def _axes_map(run_row) -> dict:
    return run_row["_axes"] or {}


def job_keys(runs: list, rows: DataFrame, cands: list) -> dict[int, str]:
    """A digest per run of its settings and of the rows and candidates it trains on."""
    work = work_keys(rows, cands, {r.run_id: int(r.fold_num) for r in runs})
    return {
        r.run_id: hashlib.sha256(repr((work[r.run_id], sorted(r.asDict().items()))).encode()).hexdigest()
        for r in runs
    }


def train_job(
    search_runs: DataFrame,
    listing: DataFrame,
    state_dir: str,
    model_store: str | None = None,
    parallelism: int = DEFAULT_PARALLELISM,
    max_runs: int | None = None,
    prefix: str = CORPORA_PREFIX,
) -> DataFrame:
    """Train and select a classifier for every accepted search run.

    Rejected runs are recorded with their reasons.  For each accepted run not
    yet in the run log with the same settings and images: cross-validate its
    grid (fold scores cached durably), refit the winner, save it under
    ``<models_path>/<Backbone>_<Family>`` and append the run's log row, so that
    a stop costs only the runs in progress.  ``max_runs`` bounds how many
    pending runs this call finishes; a later call picks up the rest.
    Returns the logged rows of all accepted runs finished so far.
    """
    spark = listing.sparkSession
    log_path = _state(state_dir, "run_log")
    record_verdicts(validate_search_runs(search_runs, listing, prefix), _state(state_dir, "run_verdicts"))
    axes = F.map_from_entries(
        F.filter(
            F.array(
                *[
                    F.when(
                        F.array_contains("families", family),
                        F.struct(F.lit(p), axis_grid(p, integer)),
                    )
                    for family, p, integer in AXES
                ]
            ),
            lambda e: e.isNotNull(),
        )
    )
    runs = accepted_runs(search_runs, listing, prefix).withColumn("_axes", axes).collect()
    all_rows = run_features(search_runs, listing, prefix)
    all_candidates = candidates(search_runs, listing, prefix)
    keys = job_keys(runs, all_rows, all_candidates)
    current = spark.createDataFrame(list(keys.items()), "run_id bigint, work_key string")

    def finished() -> DataFrame:
        log = files.read_or_empty(spark, log_path, STORED_LOG_SCHEMA)
        return log.join(F.broadcast(current), ["run_id", "work_key"], "left_semi").drop("work_key")

    done = {r.run_id for r in finished().select("run_id").distinct().collect()}
    pending = sorted((r for r in runs if r.run_id not in done), key=lambda r: r.run_id)
    if max_runs is not None:
        pending = pending[: max(0, max_runs)]
    if pending:
        ids = [r.run_id for r in pending]
        fold_nums = {r.run_id: int(r.fold_num) for r in pending}
        started = time.time()
        data = all_rows.where(F.col("run_id").isin(ids))
        cands = [c for c in all_candidates if c.run_id in set(ids)]
        scores = cached_fold_scores(
            spark, data, cands, fold_nums, _state(state_dir, "fold_scores"), parallelism
        )
        fold_frame = spark.createDataFrame([(k, v) for k, v in fold_nums.items()], "run_id bigint, fold_num int")
        best = {b.run_id: b for b in winners(mean_scores(scores.where(F.col("run_id").isin(ids)), fold_frame)).collect()}
        by_id = {(c.run_id, c.candidate_id): c for c in cands}
        counts = {
            r.run_id: r
            for r in data.groupBy("run_id").agg(
                F.count_if(F.col("split") == "train").alias("train_rows"),
                F.count_if(F.col("split") == "test").alias("test_rows"),
                F.countDistinct("backbone").alias("nb"),
            ).collect()
        }
        n_cands: dict[int, int] = {}
        for c in cands:
            n_cands[c.run_id] = n_cands.get(c.run_id, 0) + 1

        labels = {}
        for row in (
            data.select("run_id", "path", "label").distinct()
            .join(ranked_files(listing, prefix).select("path", "class_name"), "path")
            .groupBy("run_id", "label", "class_name").agg(F.count(F.lit(1)).alias("n"))
            .collect()
        ):
            labels.setdefault(row.run_id, {})[row.label] = (row.class_name, row.n)

        def fit_and_measure(run):
            """Refit the run's winner on all its training rows and measure it on its test rows."""
            cand = by_id[(run.run_id, best[run.run_id].candidate_id)]
            model = refit(data, cand)
            test = data.where(
                (F.col("run_id") == run.run_id) & (F.col("backbone") == cand.backbone) & (F.col("split") == "test")
            )
            scored = cut_lineage(scored_rows(model, test, cand.family))
            ratio = evaluation.classification_ratios(scored).first()
            return run, cand, model, ratio, evaluation.reported_areas(scored).first()

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            # In run order, so that the newest version of a shared folder is the last run's.
            for run, cand, model, ratio, area in pool.map(fit_and_measure, pending):
                model_path = f"{run.models_path}/{BACKBONE_MODEL_NAMES[cand.backbone]}_{FAMILY_CLASSES[cand.family]}"
                classes = labels.get(run.run_id, {})
                names = [classes.get(i, (None, 0))[0] for i in range(2)]
                folder = files.save_versioned_model(
                    spark,
                    model,
                    files.physical_path(model_store, model_path),
                    {
                        "model_path": model_path,
                        "run_id": int(run.run_id),
                        "backbone": cand.backbone,
                        "family": FAMILY_CLASSES[cand.family],
                        "class_names": names,
                        "candidate_id": int(cand.candidate_id),
                    },
                )
                saved = saved_model(spark, model, posixpath.join(folder, "model"), cand, model_path, names)
                files.append_rows(saved, _state(state_dir, "saved_models"))
                count = counts[run.run_id]
                row = {
                    "run_id": int(run.run_id),
                    "corpus": run.corpus,
                    "images_num": int(run.images_num),
                    "class_sizes": {name: int(n) for name, n in classes.values() if name is not None},
                    "train_rows": int(count.train_rows) // max(1, int(count.nb)),
                    "test_rows": int(count.test_rows) // max(1, int(count.nb)),
                    "candidates": int(n_cands.get(run.run_id, 0)),
                    "candidate_id": int(cand.candidate_id),
                    "backbone": cand.backbone,
                    "family": FAMILY_CLASSES[cand.family],
                    "accuracy": float(ratio.accuracy) if ratio else 0.0,
                    "precision": float(ratio.precision) if ratio else 0.0,
                    "recall": float(ratio.recall) if ratio else 0.0,
                    "f1": float(ratio.f1) if ratio else 0.0,
                    "aupr": None if area is None or area.aupr is None else float(area.aupr),
                    "auroc": None if area is None or area.auroc is None else float(area.auroc),
                    "train_ratio": float(run.train_ratio),
                    "test_ratio": float(run.test_ratio),
                    "featurizers": list(run.backbones),
                    "classifiers": list(run.families),
                    "axes": {k: [float(x) for x in v] for k, v in _axes_map(run).items()},
                    **winner_keys(cand),
                    "model_path": model_path,
                    "model_version": folder,
                    "execution_time_s": time.time() - started,
                    "logged_at": datetime.now(timezone.utc),
                    "work_key": keys[run.run_id],
                }
                files.append_rows(spark.createDataFrame([row], STORED_LOG_SCHEMA).coalesce(1), log_path)

    return finished()


def trained_models(spark: SparkSession, state_dir: str) -> DataFrame:
    """The models that the training job saved below ``state_dir``, as a
    ``saved_models`` table for prediction requests."""
    return files.read_or_empty(spark, _state(state_dir, "saved_models"), SAVED_MODELS_SCHEMA)


def train_job_result(log: DataFrame) -> DataFrame:
    """The training job's per-run result columns from its log."""
    return log.select(*TRAIN_JOB_COLUMNS)


def run_log_csv(spark: SparkSession, state_dir: str, target: str) -> None:
    """Export the training run log as one CSV with a single header line."""
    export_log_csv(spark, _state(state_dir, "run_log"), RUN_LOG_SCHEMA, target)


EVALUATION_LOG_SCHEMA = (
    "run_id bigint, accuracy double, precision double, recall double, f1 double, aupr double, "
    "auroc double, train_ratio double, test_ratio double, featurizers array<string>, "
    "classifiers array<string>, logged_at timestamp"
)


def evaluate_job(run_scores: DataFrame, search_runs: DataFrame, log_path: str) -> DataFrame:
    """Compute the six test metrics of every scored run and append them, with
    the run's settings, to the evaluation log (one fixed schema)."""
    rows = evaluation.evaluate_runs(run_scores, search_runs).withColumn(
        "logged_at", F.current_timestamp()
    )
    materialized = cut_lineage(rows)
    files.append_rows(materialized, log_path)
    return materialized.drop("logged_at")


def export_log_csv(spark: SparkSession, log_path: str, schema: str, target: str) -> None:
    """Export a run log table as one CSV file with a single header line;
    list and map fields are written as JSON text."""
    log = files.read_or_empty(spark, log_path, schema)
    nested = {f.name for f in log.schema.fields if f.dataType.typeName() in ("array", "map", "struct")}
    flat = log.select(*[F.to_json(F.col(c)).alias(c) if c in nested else F.col(c) for c in log.columns])
    files.export_single_csv(flat.orderBy("logged_at", "run_id"), target)


def predict_job(
    predict_runs: DataFrame,
    saved_models: DataFrame,
    listing: DataFrame,
    state_dir: str,
    export_dir: str,
    prefix: str = CORPORA_PREFIX,
) -> DataFrame:
    """Score every accepted request's hold-out with the current save of its
    model and export one CSV of label and prediction per request, named
    ``run_<model>_with<n>images.csv``.  Rejected requests are recorded."""
    spark = listing.sparkSession
    record_verdicts(
        validate_predict_runs(predict_runs, saved_models, listing, prefix),
        _state(state_dir, "request_verdicts"),
    )
    named = cut_lineage(
        predictions_with_class_names(predict_runs, saved_models, listing, prefix).select(
            "request_id", "path", "label", "prediction", "predicted_name"
        )
    )
    requests = accepted_requests(predict_runs, saved_models, listing, prefix).select(
        "request_id", "model_path", "images_num_run_best"
    ).collect()
    targets = {
        req.request_id: posixpath.join(
            export_dir,
            f"run_{req.model_path.rstrip('/').split('/')[-1]}_with{req.images_num_run_best}images.csv",
        )
        for req in requests
    }
    files.export_csv_per_key(named, "request_id", targets, ["label", "prediction"])
    return named


def train_predict_job(
    search_runs: DataFrame,
    listing: DataFrame,
    state_dir: str,
    export_dir: str,
    n: int = 50,
    model_store: str | None = None,
    parallelism: int = DEFAULT_PARALLELISM,
    prefix: str = CORPORA_PREFIX,
) -> DataFrame:
    """Train every accepted run, then let the model it saved name the classes of
    ``n`` images per class that come after the run's training images.

    Runs without a cap train on every image and have none left to score.  Each run
    is scored by the model saved for it, also where runs share a ``model_path``.
    Exports one CSV of label and prediction for each run, ``run_<run_id>.csv``.
    """
    spark = listing.sparkSession
    log = train_job(search_runs, listing, state_dir, model_store, parallelism, prefix=prefix)
    # A run's models are told apart by the run, not by the path that runs may share.
    own_path = F.concat(F.lit("run-"), F.col("run_id").cast("string"))
    models = trained_models(spark, state_dir).join(log.select("run_id"), "run_id", "left_semi")
    requests = log.where("images_num > 0").select(
        F.col("run_id").alias("request_id"), "corpus", own_path.alias("model_path"), "images_num",
        F.lit(n).alias("images_num_run_best"),
    )
    named = cut_lineage(
        predictions_with_class_names(requests, models.withColumn("model_path", own_path), listing, prefix).select(
            F.col("request_id").alias("run_id"), "path", "label", "prediction", "predicted_name"
        )
    )
    targets = {
        r.request_id: posixpath.join(export_dir, f"run_{r.request_id}.csv")
        for r in requests.select("request_id").collect()
    }
    files.export_csv_per_key(named, "run_id", targets, ["label", "prediction"])
    return named


# The exported run log: settings, measures, what was tried and what won.
EXPORTED_LOG_SCHEMA = (
    "run_id bigint, c1n int, c2n int, execution_time_s double, accuracy double, precision double, recall double, "
    "f1 double, aupr double, auroc double, train_ratio double, test_ratio double, featurizers array<string>, "
    "classifiers array<string>, logistic_regparam array<double>, logistic_maxiter array<double>, "
    "logistic_elasticnetparam array<double>, randomforest_numtrees array<double>, lsvc_regparam array<double>, "
    "lsvc_maxiter array<double>, best_featurizer string, best_classifier string, best_logistic_regParam double, "
    "best_logistic_maxIter int, best_logistic_elasticNetParam double, best_randomForest_numTrees int, "
    "best_lSVC_regParam double, best_lSVC_maxIter int"
)


def export_run_log(log: DataFrame, search_runs: DataFrame, target: str) -> DataFrame:
    """Write the training job's log as one CSV file at ``target``, one line for each
    run, and return it as read back from there.

    Both classes have the same cap, which ``c1n`` and ``c2n`` hold.  Featurizers and
    classifiers are listed as the run named them, repeats included.  Lists are JSON
    texts in the file; nothing is lost by writing and reading."""
    spark = log.sparkSession
    configured = search_runs.select(
        "run_id",
        F.transform(name_list(F.col("featurizer_names")), backbone_model_name).alias("_featurizers"),
        name_list(F.col("classifier_names")).alias("_classifiers"),
    )
    named = log.join(configured, "run_id").withColumns(
        {
            "c1n": F.col("images_num"),
            "c2n": F.col("images_num"),
            "featurizers": F.col("_featurizers"),
            "classifiers": F.col("_classifiers"),
            **{axis: F.col("axes")[axis] for _, axis, _ in AXES},
        }
    )
    fields = StructType.fromDDL(EXPORTED_LOG_SCHEMA).fields
    lists = {f.name: f.dataType.simpleString() for f in fields if isinstance(f.dataType, ArrayType)}
    files.export_single_csv(
        named.select(*[F.to_json(f.name).alias(f.name) if f.name in lists else f.name for f in fields]), target
    )
    plain = ", ".join(f"{f.name} {'string' if f.name in lists else f.dataType.simpleString()}" for f in fields)
    read = spark.read.schema(plain).option("header", True).option("escape", '"').csv(target)
    return read.select(*[F.from_json(f.name, lists[f.name]).alias(f.name) if f.name in lists else f.name for f in fields])


STAGED_SCHEMA = "run_id bigint, path string, length bigint, content binary, class_name string, file_name string"


def stage_training_images(
    search_runs: DataFrame, listing: DataFrame, target: str, prefix: str = CORPORA_PREFIX
) -> DataFrame:
    """Write each accepted run's capped training images, partitioned by run
    and class, replacing that run's earlier selection; returns the written rows."""
    pool = cut_lineage(training_pool(search_runs, listing, prefix).select("run_id", "path"))
    chosen = pool.join(chosen_files(listing, pool, prefix), "path").select(
        "run_id", "path", "class_name", "file_name", "length", "content"
    )
    return files.replace_selection(
        chosen,
        target,
        ["run_id", "class_name"],
        "path string, file_name string, length bigint, content binary, run_id bigint, class_name string",
    ).select("run_id", "path", "class_name", "file_name", "length", "content")


def stage_holdout_images(
    predict_runs: DataFrame, saved_models: DataFrame, listing: DataFrame, target: str,
    prefix: str = CORPORA_PREFIX,
) -> DataFrame:
    """Write each accepted request's hold-out images, partitioned by request
    and class, replacing that request's earlier selection."""
    holdout = cut_lineage(holdout_per_request(predict_runs, saved_models, listing, prefix))
    content = chosen_files(listing, holdout, prefix).select("path", "length", "content")
    chosen = holdout.join(content, "path").select(
        "request_id", "path", "class_name", "file_name", "length", "content"
    )
    return files.replace_selection(
        chosen,
        target,
        ["request_id", "class_name"],
        "path string, file_name string, length bigint, content binary, request_id bigint, class_name string",
    ).select("request_id", "path", "class_name", "file_name", "length", "content")


QUARANTINE_SCHEMA = (
    "path string, corpus string, class_name string, file_name string, reason string, "
    "length bigint, first_bytes binary"
)


def quarantine_job(
    listing: DataFrame, quarantine_path: str, accepted_path: str, prefix: str = CORPORA_PREFIX
) -> DataFrame:
    """Write the would-be corpus files that are not usable images, with their
    reasons, to the quarantine table at ``quarantine_path`` and the valid images
    to the table at ``accepted_path``, which is returned for later steps."""
    from tessella.operators.corpus import quarantine_invalid_images

    quarantine_invalid_images(listing, prefix).write.mode("overwrite").parquet(quarantine_path)
    valid_images(listing, prefix).write.mode("overwrite").parquet(accepted_path)
    return listing.sparkSession.read.parquet(accepted_path)


MODEL_CLASSES = {
    "LogisticRegression": "LogisticRegressionModel",
    "RandomForest": "RandomForestClassificationModel",
    "DecisionTree": "DecisionTreeClassificationModel",
    "LinearSVC": "LinearSVCModel",
}


def load_classifier(spark: SparkSession, model_root: str):
    """The current saved version below ``model_root``: its manifest (backbone,
    family, class names, run) and the MLlib model, restored by family."""
    from pyspark.ml import classification

    folder = files.current_model_version(spark, model_root)
    if folder is None:
        raise FileNotFoundError(f"no complete model version below {model_root}")
    manifest = spark.read.json(posixpath.join(folder, "manifest")).collect()[0].asDict()
    model_class = getattr(classification, MODEL_CLASSES[manifest["family"]])
    return manifest, model_class.load(posixpath.join(folder, "model"))


def predict_with_classifier(
    spark: SparkSession, model_root: str, images: DataFrame
) -> DataFrame:
    """Score images (``path, content`` and any other columns) with a model saved
    by the training job: features of its backbone, then the classifier.
    Adds ``probability`` (null for the SVM), ``prediction`` and ``predicted_name``."""
    from tessella.operators.featurize import featurize_frame

    manifest, model = load_classifier(spark, model_root)
    feats = featurize_frame(images, [manifest["backbone"]])
    scored = model.transform(feats.withColumn("features", array_to_vector("features")))
    names = F.array(*[F.lit(n) for n in manifest["class_names"]])
    probability = (
        vector_to_array("probability") if "probability" in scored.columns else F.lit(None).cast("array<double>")
    )
    return scored.select(
        *[c for c in feats.columns if c != "features"],
        probability.alias("probability"),
        "prediction",
        F.try_element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_name"),
    )
