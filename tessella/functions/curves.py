"""Exact ROC and precision-recall curves and their areas, as Spark aggregations.

Rows are grouped by (group, score) first, a partial aggregate that collapses
ties and repeated scores on the map side.  Cumulative positive and negative
counts in descending score order come from ``running_totals``, which spreads
a group with many distinct scores over many tasks.  Each threshold's
trapezoid needs only its own cumulative counts and its own increments, so the
areas are plain sums: no global window and nothing collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.functions.ordered import running_totals

# Number of curve points the down-sampled areas aim for, as MLlib's
# BinaryClassificationEvaluator does by default.
DEFAULT_BINS = 1000


def curve_table(
    df: DataFrame, group_cols: Sequence[str], score: Column, positive: Column
) -> DataFrame:
    """One row per (group, threshold = distinct score), descending:
    ``d_tp, d_fp`` (rows at exactly this score), ``tp, fp`` (rows with score
    >= threshold), ``position`` (1 for the highest score), ``P, N`` (totals).
    Rows whose score or positive flag is null are ignored.
    """
    scored = df.select(*group_cols, score.alias("threshold"), positive.alias("_pos")).where(
        F.col("threshold").isNotNull() & F.col("_pos").isNotNull()
    )
    counts = scored.groupBy(*group_cols, "threshold").agg(
        F.count_if(F.col("_pos")).alias("d_tp"),
        F.count_if(~F.col("_pos")).alias("d_fp"),
        F.lit(1).cast("bigint").alias("d_position"),
    )
    cum = running_totals(
        counts, group_cols, ["threshold"], ["d_tp", "d_fp", "d_position"], descending=True
    )
    return _with_totals(cum, counts, group_cols)


def _with_totals(cum: DataFrame, counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    totals = counts.groupBy(*group_cols).agg(
        F.sum("d_tp").alias("P"),
        F.sum("d_fp").alias("N"),
        F.count(F.lit(1)).alias("distinct_scores"),
    )
    points = cum.select(
        *group_cols,
        "threshold",
        "d_tp",
        "d_fp",
        F.col("cum_d_tp").alias("tp"),
        F.col("cum_d_fp").alias("fp"),
        F.col("cum_d_position").alias("position"),
    )
    return points.join(totals, list(group_cols))


def _roc_piece(tp: Column, fp: Column, d_tp: Column, d_fp: Column, P: Column, N: Column) -> Column:
    prev_tp = tp - d_tp
    return (d_fp / N) * ((tp + prev_tp) / P) / 2.0


def _pr_piece(tp: Column, fp: Column, d_tp: Column, d_fp: Column, P: Column) -> Column:
    prev_tp = tp - d_tp
    prev_fp = fp - d_fp
    precision = tp / (tp + fp)
    prev_precision = F.when(prev_tp + prev_fp == 0, precision).otherwise(
        prev_tp / (prev_tp + prev_fp)
    )
    return (d_tp / P) * (precision + prev_precision) / 2.0


def areas_from_points(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``positives, negatives, auroc, aupr`` per group from a curve table.

    Areas are null when the group has no positive or no negative row.
    """
    tp, fp, d_tp, d_fp = F.col("tp"), F.col("fp"), F.col("d_tp"), F.col("d_fp")
    P, N = F.col("P"), F.col("N")
    both = (P > 0) & (N > 0)
    return points.groupBy(*group_cols).agg(
        F.first("P").alias("positives"),
        F.first("N").alias("negatives"),
        _unit(F.sum(F.when(both, _roc_piece(tp, fp, d_tp, d_fp, P, N)))).alias("auroc"),
        _unit(F.sum(F.when(both, _pr_piece(tp, fp, d_tp, d_fp, P)))).alias("aupr"),
    )


def _unit(area: Column) -> Column:
    """Keep a summed area inside [0, 1] despite rounding in the last place."""
    return F.when(area.isNotNull(), F.least(F.greatest(area, F.lit(0.0)), F.lit(1.0)))


def curve_areas(
    df: DataFrame, group_cols: Sequence[str], score: Column, positive: Column
) -> DataFrame:
    """Exact ``positives, negatives, auroc, aupr`` per group; tied scores form one threshold."""
    return areas_from_points(curve_table(df, group_cols, score, positive), group_cols)


def downsampled_points(
    points: DataFrame, group_cols: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Merge runs of consecutive thresholds into about ``bins`` points per group.

    With n distinct scores, the first threshold stays a point of its own and every
    ``n // bins`` consecutive ones after it form one point carrying the cumulative counts at the end of the run, so the
    down-sampled curve passes through points of the exact curve, including
    its first and last.  Groups with fewer than ``2 * bins`` scores keep every point.
    """
    grouping = F.floor(F.col("distinct_scores") / F.lit(bins))
    bin_id = F.when(grouping >= 2, F.ceil((F.col("position") - 1) / grouping)).otherwise(
        F.col("position")
    )
    binned = points.withColumn("_bin", bin_id).groupBy(*group_cols, "_bin").agg(
        F.max("threshold").alias("threshold"),
        F.sum("d_tp").alias("d_tp"),
        F.sum("d_fp").alias("d_fp"),
        F.max("tp").alias("tp"),
        F.max("fp").alias("fp"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    return binned.drop("_bin")
