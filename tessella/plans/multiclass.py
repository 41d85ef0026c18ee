"""Training and selecting classifiers for corpora with more than two classes.

The two-class training job measures candidates by the ROC area, which needs two
classes.  Here a candidate is as good as the share of validation images whose
class it names, and the winner's test score also weighs every class alike.
"""

from __future__ import annotations

import posixpath
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.operators.corpus import index_labels
from tessella.plans.fitting import FAMILY_CLASSES
from tessella.plans.jobs import job_keys
from tessella.plans.models import BACKBONE_MODEL_NAMES
from tessella.plans.search import grid_of, validate_search_runs, with_name_lists
from tessella.plans.tuning import DEFAULT_PARALLELISM, Candidate, FoldInputs, features_of, fold_stats, refit
from tessella.session import cut_lineage
from tessella.sinks import files
from tessella.sources.listing import CORPORA_PREFIX

# Separates two classes only.
TWO_CLASS_FAMILY = "linear_svc"

RESULT_SCHEMA = (
    "run_id bigint, classes int, train_rows bigint, test_rows bigint, candidates bigint, "
    "candidate_id int, backbone string, family string, accuracy double, macro_f1 double"
)
LOG_SCHEMA = RESULT_SCHEMA + (
    ", corpus string, images_num int, train_ratio double, test_ratio double, fold_num int, "
    "featurizers array<string>, classifiers array<string>, mean_accuracy double, reg_param double, max_iter int, "
    "elastic_net_param double, num_trees int, model_path string, model_version string, "
    "execution_time_s double, logged_at timestamp, work_key string"
)


def multiclass_runs(search_runs: DataFrame, listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """The runs that could train but for their corpus having three or more
    classes, with their name lists and ``class_names`` by class number."""
    by_label = F.array_sort(F.collect_list(F.struct("label", "class_name")))
    classes = index_labels(listing, prefix).groupBy("corpus").agg(by_label.alias("_classes"))
    classes = classes.where(F.size("_classes") >= 3).select(
        "corpus", F.transform("_classes", lambda c: c["class_name"]).alias("class_names")
    )
    refused = validate_search_runs(search_runs, listing, prefix).where(
        F.col("reasons") == F.array(F.lit("not_two_classes"))
    )
    runs = with_name_lists(search_runs.join(refused.select("run_id"), "run_id", "left_semi"))
    return runs.where(F.exists("families", lambda f: f != TWO_CLASS_FAMILY)).join(classes, "corpus")


def class_measures(scored: DataFrame, *keys: str) -> DataFrame:
    """``accuracy`` and ``macro_f1`` of rows with ``label`` and ``prediction``, for
    each value of ``keys``.

    Macro F1 is the plain mean of F1 over the classes that rows are of; a class
    never predicted right has 0.  Rows are counted once; all else works on the
    counts.  A null prediction is a wrong one; without rows there is no measure.
    """
    counts = scored.groupBy(*keys, F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("named")).agg(
        F.count(F.lit(1)).alias("n")
    )
    sides = F.array(
        F.struct(F.col("label").alias("of"), F.col("n").alias("actual"), F.lit(0).cast("bigint").alias("predicted")),
        F.struct(F.col("named").alias("of"), F.lit(0).cast("bigint").alias("actual"), F.col("n").alias("predicted")),
    )
    hit = F.when(F.col("label") == F.col("named"), F.col("n")).otherwise(0)
    # A hit is on both sides of its row; it counts as often as it is predicted.
    per_class = counts.select(*keys, hit.alias("hit"), F.explode(sides).alias("side")).groupBy(*keys, "side.of").agg(
        F.sum(F.when(F.col("side.predicted") > 0, F.col("hit")).otherwise(0)).alias("hits"),
        F.sum("side.actual").alias("actual"),
        F.sum("side.predicted").alias("predicted"),
    )
    f1 = 2 * F.col("hits") / (F.col("actual") + F.col("predicted"))
    return per_class.groupBy(*keys).agg(
        (F.sum("hits") / F.sum("actual")).alias("accuracy"),
        F.avg(F.when(F.col("actual") > 0, f1)).alias("macro_f1"),
    )


def _rows_of(data: DataFrame, cand: Candidate, split: str) -> DataFrame:
    return data.where(
        (F.col("run_id") == cand.run_id) & (F.col("backbone") == cand.backbone) & (F.col("split") == split)
    )


def _fold_accuracy(inputs: FoldInputs, cand: Candidate, fold: int) -> float | None:
    """The share of a fold's rows that a fit on the other folds names right."""
    n_valid, _, n_train, _ = inputs.stats.get((cand.run_id, cand.backbone, fold), (0, 0, 0, 0))
    if not n_valid or not n_train:
        return None
    train, valid = inputs.get(cand.run_id, cand.backbone, fold)
    scored = cand.estimator().fit(train).transform(valid)
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def train_multiclass_job(
    search_runs: DataFrame,
    listing: DataFrame,
    state_dir: str,
    model_store: str | None = None,
    parallelism: int = DEFAULT_PARALLELISM,
    prefix: str = CORPORA_PREFIX,
) -> DataFrame:
    """Train and select a classifier for every run of ``multiclass_runs``.

    The winner has the highest mean validation accuracy over the folds, ties going
    to the first candidate.  It is refitted on all training rows, saved with its
    backbone, family and class names, and measured on the test rows.  Each run is
    logged as soon as it is done; runs logged with the same settings and images
    are not trained again.  Returns ``RESULT_SCHEMA``, one row for each run.
    """
    spark = listing.sparkSession
    log_path = posixpath.join(state_dir, "multiclass_log")
    run_frame = cut_lineage(multiclass_runs(search_runs, listing, prefix))
    runs = sorted(run_frame.collect(), key=lambda r: r.run_id)
    if not runs:
        return spark.createDataFrame([], RESULT_SCHEMA)
    data = features_of(run_frame, listing, prefix)
    grid = grid_of(run_frame).where(F.col("family") != TWO_CLASS_FAMILY).orderBy("run_id", "candidate_id")
    cands = [Candidate(**r.asDict()) for r in grid.collect()]
    keys = job_keys(runs, data, cands)
    current = spark.createDataFrame(list(keys.items()), "run_id bigint, work_key string")

    def finished() -> DataFrame:
        log = files.read_or_empty(spark, log_path, LOG_SCHEMA)
        return log.join(F.broadcast(current), ["run_id", "work_key"], "left_semi")

    done = {r.run_id for r in finished().select("run_id").collect()}
    stats = fold_stats(data)
    sizes = {
        (r.run_id, r.split): r.n
        for r in data.groupBy("run_id", "split").agg(F.count_distinct("path").alias("n")).collect()
    }
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for run in runs:
            own = [c for c in cands if c.run_id == run.run_id]
            if run.run_id in done or not own or not sizes.get((run.run_id, "train")):
                continue
            started = time.time()
            inputs = FoldInputs(data, stats, len(run.class_names))
            tasks = [(c, fold) for c in own for fold in range(run.fold_num)]
            try:
                scores = list(pool.map(lambda task: _fold_accuracy(inputs, *task), tasks))
            finally:
                inputs.release()
            means = {}
            for cand in own:
                known = [s for (c, _), s in zip(tasks, scores) if c is cand and s is not None]
                means[cand.candidate_id] = sum(known) / len(known) if known else -1.0
            winner = max(own, key=lambda c: (means[c.candidate_id], -c.candidate_id))
            model = refit(data, winner, len(run.class_names))
            test = _rows_of(data, winner, "test").withColumn("features", array_to_vector("features"))
            measured = class_measures(model.transform(test)).first()
            family = FAMILY_CLASSES[winner.family]
            model_path = f"{run.models_path}/{BACKBONE_MODEL_NAMES[winner.backbone]}_{family}"
            manifest = {
                "model_path": model_path,
                "run_id": int(run.run_id),
                "backbone": winner.backbone,
                "family": family,
                "class_names": list(run.class_names),
                "candidate_id": winner.candidate_id,
            }
            folder = files.save_versioned_model(spark, model, files.physical_path(model_store, model_path), manifest)
            row = {
                "run_id": run.run_id,
                "classes": len(run.class_names),
                "train_rows": sizes[run.run_id, "train"],
                "test_rows": sizes.get((run.run_id, "test"), 0),
                "candidates": len(own),
                "candidate_id": winner.candidate_id,
                "backbone": winner.backbone,
                "family": family,
                "accuracy": measured.accuracy if measured else None,
                "macro_f1": measured.macro_f1 if measured else None,
                "corpus": run.corpus,
                "images_num": run.images_num,
                "train_ratio": run.train_ratio,
                "test_ratio": run.test_ratio,
                "fold_num": run.fold_num,
                "featurizers": run.backbones,
                "classifiers": run.families,
                "mean_accuracy": means[winner.candidate_id],
                "reg_param": winner.reg_param,
                "max_iter": winner.max_iter,
                "elastic_net_param": winner.elastic_net_param,
                "num_trees": winner.num_trees,
                "model_path": model_path,
                "model_version": folder,
                "execution_time_s": time.time() - started,
                "logged_at": datetime.now(timezone.utc),
                "work_key": keys[run.run_id],
            }
            files.append_rows(spark.createDataFrame([row], LOG_SCHEMA).coalesce(1), log_path)
    return finished().select(*[c.split()[0] for c in RESULT_SCHEMA.split(", ")])
