"""95 % ranges of a run's test metrics, to tell differences between models from chance.

A range holds the metric's middle values over random resamples of the run's
rows, drawn with replacement.  Rows that count alike for a metric are drawn
together: a resample is one multinomial draw of how many rows fall on each curve
point or confusion count.  Spark counts these first, so that the draws cost the
same for a run of any size and no scored row leaves its aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.functions.curves import DEFAULT_BINS, curve_table, downsampled_points
from tessella.plans.evaluation import classification_ratios, confusion_counts, reported_areas

RESAMPLES = 2000
# Resamples drawn at once, so that a task holds few of them.
DRAWN_AT_ONCE = 100
SEED = 1234
RATIOS = ["accuracy", "precision", "recall", "f1"]
RANGE = "low double, high double"


def _resampled(cells: np.ndarray, resamples: int):
    """How many rows fall on each cell, for ``resamples`` draws of all rows; the
    same draws for the same cells."""
    random = np.random.default_rng(SEED)
    rows = int(cells.sum())
    for begin in range(0, resamples, DRAWN_AT_ONCE):
        yield random.multinomial(rows, cells / rows, size=min(DRAWN_AT_ONCE, resamples - begin))


def _divided(number: np.ndarray, by: np.ndarray) -> np.ndarray:
    return np.divide(number, by, out=np.zeros(np.broadcast(number, by).shape), where=by != 0)


def ratios(counts: np.ndarray) -> np.ndarray:
    """Accuracy, precision, recall and F1 of rows ``tp, tn, fp, fn, ...``; 0 for a 0 divisor."""
    tp, tn, fp, fn = counts[:, :4].T.astype(float)
    precision, recall = _divided(tp, tp + fp), _divided(tp, tp + fn)
    f1 = _divided(2 * precision * recall, precision + recall)
    return np.stack([_divided(tp + tn, tp + tn + fp + fn), precision, recall, f1], axis=1)


def curve_area(hits: np.ndarray, misses: np.ndarray, precision: bool) -> np.ndarray:
    """The area under each row's precision-recall or ROC curve, whose points hold
    so many positive and negative rows, best score first; NaN without both classes."""
    tp, fp = hits.cumsum(axis=1), misses.cumsum(axis=1)
    positives, negatives = tp[:, -1], fp[:, -1]
    if precision:
        now = _divided(tp, tp + fp)
        before_tp, before = tp - hits, tp + fp - hits - misses
        area = (hits * (now + np.where(before == 0, now, _divided(before_tp, before)))).sum(axis=1) / 2
        area = _divided(area, positives)
    else:
        area = _divided((misses * (2 * tp - hits)).sum(axis=1) / 2, positives * negatives.astype(float))
    return np.where((positives > 0) & (negatives > 0), area, np.nan)


def _middle(values: np.ndarray) -> tuple[float | None, float | None]:
    """The 2.5 % and 97.5 % percentiles of all values but NaN."""
    values = values[~np.isnan(values)]
    return tuple(np.percentile(values, [2.5, 97.5]).tolist()) if len(values) else (None, None)


def _ratio_ranges(counts: DataFrame, resamples: int) -> DataFrame:
    """``run_id, metric, low, high`` of the four ratios."""

    @F.pandas_udf(f"array<struct<{RANGE.replace(' double', ': double')}>>")
    def ranges(cells: pd.Series) -> pd.Series:
        def of_run(run: np.ndarray) -> list[dict]:
            drawn = np.concatenate([ratios(c) for c in _resampled(run, resamples)])
            return [dict(zip(("low", "high"), _middle(metric))) for metric in drawn.T]

        return cells.map(of_run)

    hits = [F.col(c) for c in ("tp", "tn", "fp", "fn")]
    cells = F.array(*hits, F.col("row_count") - sum(hits[1:], hits[0]))
    names = F.array(*map(F.lit, RATIOS))
    return counts.select("run_id", F.explode(F.arrays_zip(names.alias("metric"), ranges(cells).alias("range")))).select(
        "run_id", "col.metric", "col.range.*"
    )


def _area_ranges(scores: DataFrame, metric: str, positive: int, bins: int, resamples: int) -> DataFrame:
    """``run_id, metric, low, high`` of one curve's area.

    A run with many distinct scores is drawn on about ``bins`` merged points; its
    range is moved by what merging changes in the area itself.
    """

    @F.pandas_udf(RANGE)
    def ranges(hits: pd.Series, misses: pd.Series, others: pd.Series, unscored: pd.Series, value: pd.Series) -> pd.DataFrame:
        def of_run(hit: np.ndarray, miss: np.ndarray, other: int, none: int, exact: float):
            if np.isnan(exact):
                return None, None
            size, by_precision = len(hit), metric == "aupr"
            if not size:
                return exact, exact
            areas = []
            for drawn in _resampled(np.concatenate([hit, miss, [other, none]]), resamples):
                area = curve_area(drawn[:, :size], drawn[:, size : 2 * size], by_precision)
                # Without any probability the area is reported as 0.
                areas.append(np.where(drawn[:, :-1].any(axis=1), area, 0.0))
            moved = exact - curve_area(hit[None], miss[None], by_precision)[0]
            return _middle(np.clip(np.concatenate(areas) + moved, 0, 1))

        runs = zip(hits, misses, others, unscored, value.astype(float))
        return pd.DataFrame([of_run(*run) for run in runs], columns=["low", "high"], dtype=float)

    def listed(column: str) -> Column:
        return F.coalesce(F.col(f"points.{column}"), F.array().cast("array<bigint>"))

    binary = scores.where(F.col("label").isin(0, 1))
    score = F.try_element_at("probability", F.lit(positive + 1))
    points = downsampled_points(curve_table(binary, ["run_id"], score, F.col("label") == positive), ["run_id"], bins)
    # Under two points for each bin, however many rows the run has.
    curves = points.groupBy("run_id").agg(
        F.reverse(F.array_sort(F.collect_list(F.struct("threshold", "d_tp", "d_fp")))).alias("points")
    )
    sizes = scores.groupBy("run_id").agg(F.count("*").alias("rows"), F.count("probability").alias("scored"))
    on_curve = F.aggregate(F.zip_with(listed("d_tp"), listed("d_fp"), lambda a, b: a + b), F.lit(0).cast("bigint"), lambda a, b: a + b)
    found = ranges(
        listed("d_tp"), listed("d_fp"), F.col("scored") - on_curve, F.col("rows") - F.col("scored"), F.col(metric)
    )
    return (
        sizes.join(curves, "run_id", "left")
        .join(reported_areas(scores).select("run_id", metric), "run_id")
        .select("run_id", F.lit(metric).alias("metric"), found.alias("range"))
        .select("run_id", "metric", "range.*")
    )


def metric_ranges(scores: DataFrame, resamples: int = RESAMPLES, bins: int = DEFAULT_BINS) -> DataFrame:
    """``run_id, metric, value, low, high``: accuracy, precision, recall, f1, aupr
    (class 0 positive) and auroc of every run with their 95 % ranges.

    Resamples in which a metric is undefined are left out; a metric that is null
    has no range.  Repeated rows count each time, rows without a run not at all.
    Equal tables give equal ranges, however their rows are spread.
    """
    scores = scores.where("run_id IS NOT NULL")
    values = classification_ratios(scores).join(reported_areas(scores), "run_id").unpivot(
        "run_id", [*RATIOS, "aupr", "auroc"], "metric", "value"
    )
    ranges = (
        _ratio_ranges(confusion_counts(scores), resamples)
        .unionByName(_area_ranges(scores, "aupr", 0, bins, resamples))
        .unionByName(_area_ranges(scores, "auroc", 1, bins, resamples))
    )
    return values.join(ranges, ["run_id", "metric"], "left").select("run_id", "metric", "value", "low", "high")
