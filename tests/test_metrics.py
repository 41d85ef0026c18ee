"""Curve areas, running totals and hashes against brute-force versions."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tessella.functions.curves import areas_from_points, curve_table, downsampled_points
from tessella.functions.hashing import fold_of, is_train, key_hash
from tessella.functions.ordered import rank_within, running_totals
from tessella.plans import evaluation

SCHEMA = "run_id bigint, path string, label int, prediction double, probability array<double>, raw_prediction array<double>"

# A ten-row score table whose counts and areas were worked out by hand.
F3_SCORES = [0.9, 0.8, 0.7, 0.6, 0.6, 0.4, 0.3, 0.2, 0.1, 0.05]
F3_LABELS = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]


def _scores(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def brute_auroc(scores, labels):
    pos = [s for s, l in zip(scores, labels) if l == 1]
    neg = [s for s, l in zip(scores, labels) if l == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def brute_aupr(scores, labels):
    P = sum(labels)
    N = len(labels) - P
    if P == 0 or N == 0:
        return None
    points = []
    for t in sorted(set(scores), reverse=True):
        tp = sum(1 for s, l in zip(scores, labels) if s >= t and l == 1)
        fp = sum(1 for s, l in zip(scores, labels) if s >= t and l == 0)
        points.append((tp / P, tp / (tp + fp)))
    curve = [(0.0, points[0][1])] + points
    return sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(curve, curve[1:]))


def test_hand_checked_scores(spark):
    rows = [(1, f"p{i}", l, 1.0 if s > 0.5 else 0.0, [1 - s, s], [1 - s, s])
            for i, (s, l) in enumerate(zip(F3_SCORES, F3_LABELS))]
    df = _scores(spark, rows)
    c = evaluation.confusion_counts(df).collect()[0]
    assert (c.tp, c.tn, c.fp, c.fn) == (3, 4, 2, 1)
    r = evaluation.classification_ratios(df).collect()[0]
    assert (r.accuracy, r.precision, r.recall) == pytest.approx((0.7, 0.6, 0.75))
    assert r.f1 == pytest.approx(0.666667, abs=1e-6)
    assert evaluation.area_under_roc(df).collect()[0].auroc == pytest.approx(0.854167, abs=1e-6)
    pr = {r.positive_class: r.aupr for r in evaluation.area_under_pr(df).collect()}
    assert pr[1] == pytest.approx(0.816667, abs=1e-6)
    assert pr[0] == pytest.approx(0.914881, abs=1e-6)


def test_empty_and_single_class_runs(spark):
    rows = [(2, "a", 1, 1.0, [0.2, 0.8], [0.2, 0.8]), (2, "b", 1, 1.0, [0.4, 0.6], [0.4, 0.6]),
            (3, "c", 0, None, None, [0.0, 0.0])]
    df = _scores(spark, rows)
    roc = {r.run_id: r for r in evaluation.area_under_roc(df).collect()}
    assert roc[2].auroc is None and roc[2].positives == 2 and roc[2].negatives == 0
    assert roc[3].auroc is None and roc[3].positives == 0
    ratios = {r.run_id: r for r in evaluation.classification_ratios(df).collect()}
    assert (ratios[3].accuracy, ratios[3].precision, ratios[3].f1) == (0.0, 0.0, 0.0)
    reported = {r.run_id: r for r in evaluation.reported_areas(df).collect()}
    assert (reported[3].aupr, reported[3].auroc) == (0.0, 0.0)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_areas_match_brute_force_with_ties(spark, seed):
    rng = random.Random(seed)
    runs = {}
    rows = []
    for run in range(4):
        n = rng.randint(5, 60)
        scores = [round(rng.random(), 1) for _ in range(n)]
        labels = [rng.randint(0, 1) for _ in range(n)]
        runs[run] = (scores, labels)
        rows += [(run, f"r{run}-{i}", l, None, [1 - s, s], [1 - s, s]) for i, (s, l) in enumerate(zip(scores, labels))]
    df = _scores(spark, rows)
    roc = {r.run_id: r.auroc for r in evaluation.area_under_roc(df).collect()}
    pr = {(r.run_id, r.positive_class): r.aupr for r in evaluation.area_under_pr(df).collect()}
    for run, (scores, labels) in runs.items():
        want = brute_auroc(scores, labels)
        assert (roc[run] is None) == (want is None)
        if want is not None:
            assert roc[run] == pytest.approx(want)
            assert pr[(run, 1)] == pytest.approx(brute_aupr(scores, labels))
            flipped = [round(1 - s, 10) for s in scores]
            assert pr[(run, 0)] == pytest.approx(brute_aupr(flipped, [1 - l for l in labels]))


def test_downsampled_areas_stay_close(spark):
    rng = random.Random(11)
    n = 400
    scores = [rng.random() for _ in range(n)]
    labels = [1 if rng.random() < s else 0 for s in scores]
    df = spark.createDataFrame([(0, s, l) for s, l in zip(scores, labels)], "g int, s double, l int")
    points = curve_table(df, ["g"], F.col("s"), F.col("l") == 1)
    exact = areas_from_points(points, ["g"]).collect()[0]
    coarse = areas_from_points(downsampled_points(points, ["g"], bins=20), ["g"]).collect()[0]
    same = areas_from_points(downsampled_points(points, ["g"], bins=1000), ["g"]).collect()[0]
    assert coarse.auroc == pytest.approx(exact.auroc, abs=0.01)
    assert coarse.aupr == pytest.approx(exact.aupr, abs=0.02)
    assert (same.auroc, same.aupr) == (exact.auroc, exact.aupr)


def test_running_totals_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot", i, rng.randint(0, 9)) for i in range(3000)]
    rows += [(f"g{k}", i, rng.randint(0, 9)) for k in range(20) for i in range(rng.randint(1, 30))]
    df = spark.createDataFrame(rows, "g string, o int, v bigint").repartition(7)
    got = {(r.g, r.o): r.cum_v for r in running_totals(df, ["g"], ["o"], ["v"]).collect()}
    acc = {}
    want = {}
    for g, o, v in sorted(rows):
        acc[g] = acc.get(g, 0) + v
        want[(g, o)] = acc[g]
    assert got == want
    ranks = {(r.g, r.o): r.rank for r in rank_within(df, ["g"], ["o"]).collect()}
    assert all(ranks[(g, o)] == sorted(x for gg, x, _ in rows if gg == g).index(o) + 1 for g, o, _ in rows[:50])


def test_key_hash_matches_md5_and_split_weights(spark):
    keys = ["healthy/IMG_1.png", "Ölfleck/x.png", "edema /a b.PNG", "黄化/z.png"]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {r.key: r.h for r in df.select("key", key_hash("1234", F.col("key")).alias("h")).collect()}
    for k in keys:
        assert got[k] == int(hashlib.md5(f"1234:{k}".encode()).hexdigest()[:8], 16)
    rows = df.select(
        "key", is_train(F.col("key"), 8.0, 2.0).alias("a"), is_train(F.col("key"), 0.8, 0.2).alias("b"),
        fold_of(F.col("key"), 3).alias("f"),
    ).collect()
    for r in rows:
        assert r.a == r.b
        assert r.f == int(hashlib.md5(f"fold:1234:{r.key}".encode()).hexdigest()[:8], 16) % 3
