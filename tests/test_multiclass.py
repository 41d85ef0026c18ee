"""Three and more classes: measures by hand, and a job that learns to tell them apart."""

import datetime as dt

import numpy as np
import pytest

from tessella.plans import jobs, multiclass
from tessella.sinks import files

from png_builder import make_png

ROOT = "file:/mnt/corpora/tones"
NOW = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_class_measures_by_hand(spark):
    rows = [("a", 0, 0.0), ("a", 0, 0.0), ("a", 0, 1.0), ("a", 1, 1.0), ("a", 2, 1.0), ("a", 2, None)]
    scored = spark.createDataFrame([*rows, ("b", 1, 1.0)], "run string, label int, prediction double")
    found = {r.run: r for r in multiclass.class_measures(scored, "run").collect()}
    assert found["a"].accuracy == pytest.approx(3 / 6)
    # F1 is 2*2/(3+2) for class 0, 2*1/(1+3) for class 1 and 0 for class 2.
    assert found["a"].macro_f1 == pytest.approx((0.8 + 0.5 + 0) / 3)
    assert (found["b"].accuracy, found["b"].macro_f1) == (1, 1)
    assert multiclass.class_measures(scored.where("false"), "run").count() == 0


@pytest.fixture(scope="module")
def listing(spark):
    rng = np.random.default_rng(1)
    rows = []
    for name, tone in {"dark": 20, "grey": 120, "light": 220}.items():
        for i in range(30):
            content = make_png(np.clip(tone + rng.integers(-15, 16, (8, 8, 1)), 0, 255).astype(np.uint8))
            rows.append((f"{ROOT}/{name}/{i:03d}.png", NOW, len(content), content, NOW))
    return spark.createDataFrame(
        rows, "path string, modification_time timestamp, length bigint, content binary, arrived_at timestamp"
    )


def run_row(run_id, classifiers, **changes):
    row = {
        "run_id": run_id, "corpus": ROOT, "featurizer_names": "grid2", "classifier_names": classifiers,
        "images_num": 0, "train_ratio": 0.7, "test_ratio": 0.3, "fold_num": 2, "models_path": "file:/mnt/models",
        "logistic_maxiter_min": 20.0, "logistic_maxiter_max": 20.0, "logistic_maxiter_num": 1.0,
        "logistic_regparam_min": 0.01, "logistic_regparam_max": 0.01, "logistic_regparam_num": 1.0,
        "logistic_elasticnetparam_min": 0.0, "logistic_elasticnetparam_max": 0.0, "logistic_elasticnetparam_num": 1.0,
        "randomforest_numtrees_min": 3.0, "randomforest_numtrees_max": 3.0, "randomforest_numtrees_num": 1.0,
        "lsvc_maxiter_min": 5.0, "lsvc_maxiter_max": 5.0, "lsvc_maxiter_num": 1.0,
        "lsvc_regparam_min": 0.1, "lsvc_regparam_max": 0.1, "lsvc_regparam_num": 1.0,
    }
    return {**row, **changes}


def test_job_tells_three_classes_apart_and_saves_the_winner(spark, listing, tmp_path):
    runs = spark.createDataFrame(
        [
            run_row(1, "linear_svc logistic_regression decision_tree"),
            run_row(2, "linear_svc"),
            run_row(3, "decision_tree", fold_num=1),
        ]
    ).selectExpr("*", "cast(fold_num as int) f", "cast(images_num as int) i").drop("fold_num", "images_num")
    runs = runs.withColumnsRenamed({"f": "fold_num", "i": "images_num"})
    state, store = str(tmp_path / "state"), str(tmp_path / "models")
    found = multiclass.train_multiclass_job(runs, listing, state, store).collect()
    # Run 2 has no family for three classes and run 3 has too few folds.
    assert [(r.run_id, r.classes, r.candidates) for r in found] == [(1, 3, 2)]
    row = found[0]
    assert row.candidate_id in (1, 2) and row.train_rows + row.test_rows == 90
    assert row.accuracy > 0.95 and row.macro_f1 > 0.95

    name = "LogisticRegression" if row.candidate_id == 1 else "DecisionTree"
    root = files.physical_path(store, f"file:/mnt/models/Grid2_{name}")
    named = jobs.predict_with_classifier(spark, root, listing.select("path", "content")).collect()
    assert sum(r.predicted_name == r.path.split("/")[-2] for r in named) > 85

    again = multiclass.train_multiclass_job(runs, listing, state, store).collect()
    assert again == found
    assert len(files.list_names(spark, root)) == 1
