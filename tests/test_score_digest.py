"""Curve areas from digests of scores against exact ones."""

import numpy as np
import pandas as pd
import pytest

from tessella.functions.score_digest import curve_areas_of, merge_nodes, positions
from tessella.plans.evaluation import classification_ratios, confusion_counts, reported_areas


def leaves(scores, labels):
    return pd.DataFrame(
        {"start": positions(scores).view(np.int64), "level": 0, "positives": labels, "negatives": 1 - labels}
    )


def exact_areas(scores, labels):
    """Areas by the definition: one threshold per distinct score."""
    tp = fp = 0
    roc = pr = 0.0
    before = None
    _, place = np.unique(-scores, return_inverse=True)
    for right, wrong in zip(np.bincount(place, labels), np.bincount(place, 1 - labels)):
        precision = (tp + right) / (tp + fp + right + wrong)
        roc += wrong * (tp + right / 2)
        pr += right * (precision + (precision if before is None else before)) / 2
        tp, fp, before = tp + right, fp + wrong, precision
    return roc / (tp * fp), pr / tp


def test_positions_keep_the_order_of_scores():
    scores = np.array([np.nan, np.inf, 1.0, 0.5, 5e-324, 0.0, -1e-9, -3.0, -np.inf])
    assert (np.diff(positions(scores).astype(object)) > 0).all()
    assert positions(np.array([0.0])) == positions(np.array([-0.0]))


def test_few_rows_are_kept_exactly():
    rng = np.random.default_rng(1)
    scores, labels = rng.integers(0, 40, 300) / 40, rng.integers(0, 2, 300)
    assert curve_areas_of(merge_nodes(leaves(scores, labels))) == pytest.approx(exact_areas(scores, labels))


@pytest.mark.parametrize("order", ["random", "rising", "falling", "inwards"])
@pytest.mark.parametrize("share, width", [(0.5, 1.0), (0.002, 1.0), (0.3, 1e-9)])
def test_areas_stay_close_in_any_order(order, share, width):
    """Many rows, rare positives and scores that hardly differ, in 40 batches."""
    rng = np.random.default_rng(7)
    labels = (rng.random(40_000) < share).astype(np.int64)
    scores = 0.5 + width * np.clip(rng.normal(labels * 0.1, 0.12, len(labels)), -0.5, 0.5)
    rank = {"random": rng.random(len(labels)), "rising": scores, "falling": -scores, "inwards": -abs(scores - 0.5)}[order]
    nodes = None
    for part in np.array_split(np.argsort(rank), 40):
        fresh = leaves(scores[part], labels[part])
        nodes = merge_nodes(fresh if nodes is None else pd.concat([nodes, fresh]), light=1 / 1000)
    assert nodes["positives"].sum() == labels.sum() and len(nodes) < 25_000
    roc, pr = exact_areas(scores, labels)
    assert curve_areas_of(nodes) == pytest.approx((roc, pr), abs=0.01)
