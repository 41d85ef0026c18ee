"""Search-run validation and grid expansion on runs built here."""

import datetime as dt

import pytest

from tessella.plans import search

from png_builder import make_png, random_pixels

LISTING = "path string, modification_time timestamp, length bigint, content binary, arrived_at timestamp"
AXIS_COLS = [
    f"{a}_{p}" for a in ("logistic_regparam", "logistic_maxiter", "logistic_elasticnetparam",
                         "randomforest_numtrees", "lsvc_regparam", "lsvc_maxiter")
    for p in ("min", "max", "num")
]
RUNS = (
    "run_id bigint, corpus string, featurizer_names string, classifier_names string, "
    + ", ".join(f"{c} double" for c in AXIS_COLS)
    + ", images_num int, train_ratio double, test_ratio double, fold_num int, models_path string, submitted_at timestamp"
)
ROOT = "file:/mnt/corpora/leafscan"
NOW = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def listing(spark):
    img = make_png(random_pixels(1, 8, 8, 1))
    rows = [(f"{ROOT}/{c}/{i}.png", NOW, len(img), img, NOW) for c in ("healthy", "diseased") for i in range(3)]
    rows.append(("file:/mnt/corpora/three/a/1.png", NOW, len(img), img, NOW))
    return spark.createDataFrame(rows, LISTING)


def run(run_id, **kw):
    base = dict(corpus=ROOT, featurizer_names="grid2", classifier_names="logistic_regression",
                images_num=0, train_ratio=0.8, test_ratio=0.2, fold_num=3, models_path="file:/m")
    axes = {c: None for c in AXIS_COLS}
    axes.update(logistic_regparam_min=0.01, logistic_regparam_max=0.1, logistic_regparam_num=2.0,
                logistic_maxiter_min=10.0, logistic_maxiter_max=10.0, logistic_maxiter_num=1.0,
                logistic_elasticnetparam_min=0.0, logistic_elasticnetparam_max=1.0,
                logistic_elasticnetparam_num=3.0, randomforest_numtrees_min=5.0,
                randomforest_numtrees_max=10.0, randomforest_numtrees_num=3.0,
                lsvc_regparam_min=0.1, lsvc_regparam_max=0.1, lsvc_regparam_num=1.0,
                lsvc_maxiter_min=10.0, lsvc_maxiter_max=10.0, lsvc_maxiter_num=1.0)
    base.update(axes)
    base.update(kw)
    return (run_id, base["corpus"], base["featurizer_names"], base["classifier_names"],
            *[base[c] for c in AXIS_COLS], base["images_num"], base["train_ratio"],
            base["test_ratio"], base["fold_num"], base["models_path"], NOW)


def test_validation_reasons(spark, listing):
    runs = spark.createDataFrame([
        run(1),
        run(2, featurizer_names="  Grid4  vgg16 ", classifier_names="svm"),
        run(3, featurizer_names=None, classifier_names="", images_num=-1, test_ratio=0.0, fold_num=1),
        run(4, classifier_names="random_forest", randomforest_numtrees_num=2.5),
        run(5, classifier_names="linear_svc", lsvc_regparam_max=None),
        run(6, corpus="file:/mnt/corpora/three"),
        run(7, classifier_names="decision_tree decision_tree", logistic_regparam_num=None),
    ], RUNS)
    got = {r.run_id: (r.accepted, r.reasons) for r in search.validate_search_runs(runs, listing).collect()}
    assert got[1] == (True, [])
    assert got[2] == (False, ["no_weights", "unknown_backbone", "unknown_family"])
    assert got[3] == (False, ["bad_folds", "bad_weights", "negative_cap", "no_backbone", "no_family"])
    assert got[4] == (False, ["bad_num"])
    assert got[5] == (False, ["missing_axis"])
    assert got[6] == (False, ["not_two_classes"])
    assert got[7] == (True, [])


def test_grid_order_rounding_and_counts(spark, listing):
    runs = spark.createDataFrame([
        run(1, featurizer_names="grid4 grid2 grid4", classifier_names="random_forest logistic_regression",
            logistic_maxiter_min=1.0, logistic_maxiter_max=2.0, logistic_maxiter_num=3.0),
    ], RUNS)
    grid = search.param_grid(runs, listing).orderBy("candidate_id").collect()
    rf = [(r.backbone, r.num_trees) for r in grid if r.family == "random_forest"]
    assert rf == [("grid4", 5), ("grid4", 8), ("grid4", 10), ("grid2", 5), ("grid2", 8), ("grid2", 10)]
    lr = [(r.backbone, r.max_iter, r.reg_param, r.elastic_net_param) for r in grid if r.family == "logistic_regression"]
    assert lr[:3] == [("grid4", 1, 0.01, 0.0), ("grid4", 1, 0.01, 0.5), ("grid4", 1, 0.01, 1.0)]
    assert len(lr) == 2 * 2 * 2 * 3  # max_iter 1, 1.5 -> 2, 2 rounds to [1, 2]
    assert [r.candidate_id for r in grid] == list(range(len(grid)))
    counts = search.candidate_counts(runs, listing).collect()[0]
    assert (counts.backbones, counts.families, counts.candidates, counts.fits) == (2, 2, 30, 91)
    axes = {r.axis: r.grid_values for r in search.axis_values(runs, listing).collect()}
    assert axes["randomforest_numtrees"] == [5.0, 8.0, 10.0]
    assert axes["logistic_maxiter"] == [1.0, 2.0]
