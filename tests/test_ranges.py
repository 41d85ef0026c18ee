"""Ranges of metrics against resampling row by row."""

import numpy as np
import pytest

from tessella.plans import evaluation
from tessella.plans.ranges import metric_ranges

SCHEMA = "run_id bigint, path string, label int, prediction double, probability array<double>, raw_prediction array<double>"


def _run(run_id, size, seed):
    """Made-up scores that tell the classes apart most of the time."""
    random = np.random.default_rng(seed)
    labels = random.integers(0, 2, size)
    chance = np.clip(random.normal(0.35 + 0.3 * labels, 0.2), 0, 1).round(3)
    return [
        (run_id, f"p{i}", int(label), float(c > 0.5), [float(1 - c), float(c)], None)
        for i, (label, c) in enumerate(zip(labels, chance))
    ]


def _by_rows(rows, resamples=1500):
    """Percentiles of accuracy and ROC area over resampled rows."""
    labels = np.array([r[2] for r in rows])
    right = np.array([r[3] for r in rows]) == labels
    chance = np.array([r[4][1] for r in rows])
    wins = (chance[:, None] > chance[None]) + 0.5 * (chance[:, None] == chance[None])
    random = np.random.default_rng(7)
    found = []
    for _ in range(resamples):
        some = random.integers(0, len(rows), len(rows))
        pos, neg = some[labels[some] == 1], some[labels[some] == 0]
        found.append((right[some].mean(), wins[np.ix_(pos, neg)].mean()))
    return np.percentile(found, [2.5, 97.5], axis=0).T


@pytest.mark.parametrize("bins", [1000, 60])
def test_as_by_resampled_rows(spark, bins):
    rows = _run(1, 400, 3)
    scores = spark.createDataFrame(rows, SCHEMA)
    found = {r.metric: r for r in metric_ranges(scores, bins=bins).collect()}
    assert len(found) == 6
    for metric, (low, high) in zip(("accuracy", "auroc"), _by_rows(rows)):
        near = pytest.approx((low, high), abs=(high - low) / 5)
        assert (found[metric].low, found[metric].high) == near
    assert all(0 <= r.low <= r.value <= r.high <= 1 for r in found.values())
    exact = evaluation.reported_areas(scores).first()
    assert (found["aupr"].value, found["auroc"].value) == (exact.aupr, exact.auroc)


def test_same_for_any_partitioning(spark):
    scores = spark.createDataFrame(_run(1, 150, 1) + _run(2, 150, 2), SCHEMA)
    first = sorted(metric_ranges(scores, 200).collect())
    assert first == sorted(metric_ranges(scores.repartition(7, "path"), 200).collect())


def test_odd_runs(spark):
    rows = [
        # One class only, no probabilities, nothing known, and no run.
        (1, "a", 1, 1.0, [0.2, 0.8], None),
        (1, "a", 1, 1.0, [0.2, 0.8], None),
        (2, "a", 1, 1.0, None, [-1.0, 1.0]),
        (2, "b", 0, 1.0, None, [-1.0, 1.0]),
        (3, None, None, None, None, None),
        (None, "a", 1, 1.0, [0.2, 0.8], None),
    ]
    found = {(r.run_id, r.metric): r[2:] for r in metric_ranges(spark.createDataFrame(rows, SCHEMA), 200).collect()}
    assert len(found) == 18
    assert found[1, "accuracy"] == (1.0, 1.0, 1.0)
    assert found[1, "auroc"] == found[1, "aupr"] == (None, None, None)
    assert found[2, "auroc"] == found[2, "aupr"] == (0.0, 0.0, 0.0)
    assert found[2, "accuracy"] == (0.5, 0.0, 1.0)
    assert found[3, "f1"] == (0.0, 0.0, 0.0)
    assert metric_ranges(spark.createDataFrame([], SCHEMA)).count() == 0
