"""Test-set metrics of scored runs: confusion counts, ratios, curves and areas.

The input is one row per scored image (``run_scores``: run_id, path, label,
prediction, probability, raw_prediction).  Everything is a distributed
aggregation keyed by run; no scored row is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.functions.ordered import rank_within
from tessella.functions.curves import (
    areas_from_points,
    curve_areas,
    curve_table,
    downsampled_points,
)

RUN = ["run_id"]


def _element(arr: Column, index: int) -> Column:
    """0-based element of an array column, null when absent."""
    return F.try_element_at(arr, F.lit(index + 1))


def _binary_rows(scores: DataFrame, with_probability: bool) -> DataFrame:
    labelled = scores.where(F.col("label").isin(0, 1))
    if with_probability:
        return labelled.where(F.col("probability").isNotNull())
    return labelled.where(F.col("probability").isNull())


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(scores: DataFrame) -> DataFrame:
    """Per run: all rows, scored rows and TP/TN/FP/FN counted as the training
    log counts them (prediction 1 vs label 1, prediction 0 vs label 0)."""
    pred, label = F.col("prediction"), F.col("label")
    return scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("prediction").alias("scored"),
        F.count_if((pred == 1) & (label == 1)).alias("tp"),
        F.count_if((pred == 0) & (label == 0)).alias("tn"),
        F.count_if((pred == 1) & (label != 1)).alias("fp"),
        F.count_if((pred == 0) & (label != 0)).alias("fn"),
    )


def ratios_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from confusion counts; 0 for a 0 divisor."""
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    precision = _safe_ratio(tp, tp + fp)
    recall = _safe_ratio(tp, tp + fn)
    return counts.select(
        "run_id",
        _safe_ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _safe_ratio(precision * recall * 2.0, precision + recall).alias("f1"),
    )


def classification_ratios(scores: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 per run, class 1 positive."""
    return ratios_from_counts(confusion_counts(scores))


def _all_runs(scores: DataFrame) -> DataFrame:
    return scores.select("run_id").distinct()


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Exact ROC area per run from class 1's probability; null without both classes."""
    rows = _binary_rows(scores, True)
    areas = curve_areas(rows, RUN, _element(F.col("probability"), 1), F.col("label") == 1)
    return _all_runs(scores).join(areas, RUN, "left").select(
        "run_id",
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        "auroc",
    )


def _both_classes(rows: DataFrame) -> DataFrame:
    classes = F.explode(F.array(F.lit(0), F.lit(1))).alias("positive_class")
    return rows.select("*", classes)


def area_under_pr(scores: DataFrame) -> DataFrame:
    """Exact precision-recall area per run for each class taken as positive."""
    rows = _both_classes(_binary_rows(scores, True))
    score = F.try_element_at(F.col("probability"), F.col("positive_class") + 1)
    areas = curve_areas(
        rows, ["run_id", "positive_class"], score, F.col("label") == F.col("positive_class")
    )
    keys = _both_classes(_all_runs(scores))
    return keys.join(areas, ["run_id", "positive_class"], "left").select(
        "run_id", F.col("positive_class").cast("int").alias("positive_class"), "aupr"
    )


def margin_areas(scores: DataFrame) -> DataFrame:
    """ROC and class-1 PR areas ranked by the raw margin, for rows without probabilities."""
    rows = _binary_rows(scores, False)
    areas = curve_areas(rows, RUN, _element(F.col("raw_prediction"), 1), F.col("label") == 1)
    return areas.select(
        "run_id",
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        "auroc",
        F.col("aupr").alias("aupr_class1"),
    )


def curve_points(scores: DataFrame) -> DataFrame:
    """The ROC and PR curves per run, one row per distinct class-1 probability."""
    rows = _binary_rows(scores, True)
    points = curve_table(rows, RUN, _element(F.col("probability"), 1), F.col("label") == 1)
    return points.select(
        "run_id",
        "threshold",
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"),
        F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias(
            "precision"
        ),
    )


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Rows per (run, true class, predicted class), any number of classes."""
    return (
        scores.where(F.col("prediction").isNotNull())
        .groupBy("run_id", "label", "prediction")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def approx_area_under_roc(scores: DataFrame, bins: int = 1000) -> DataFrame:
    """ROC area from a curve down-sampled to about ``bins`` points per run."""
    rows = _binary_rows(scores, True)
    points = curve_table(rows, RUN, _element(F.col("probability"), 1), F.col("label") == 1)
    areas = areas_from_points(downsampled_points(points, RUN, bins), RUN)
    return _all_runs(scores).join(areas, RUN, "left").select(
        "run_id",
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.col("auroc").alias("auroc_approx"),
    )


def approx_area_under_pr(scores: DataFrame, bins: int = 1000) -> DataFrame:
    """Class-0 precision-recall area from a curve down-sampled to about ``bins`` points."""
    rows = _binary_rows(scores, True)
    points = curve_table(rows, RUN, _element(F.col("probability"), 0), F.col("label") == 0)
    areas = areas_from_points(downsampled_points(points, RUN, bins), RUN)
    return _all_runs(scores).join(areas, RUN, "left").select(
        "run_id", F.col("aupr").alias("aupr_approx")
    )


def reported_areas(scores: DataFrame) -> DataFrame:
    """``aupr`` (class 0 positive) and ``auroc`` per run as the run log reports
    them: 0 for both when no row of the run has a probability."""
    rows = _binary_rows(scores, True)
    class0 = curve_areas(rows, RUN, _element(F.col("probability"), 0), F.col("label") == 0)
    class1 = curve_areas(rows, RUN, _element(F.col("probability"), 1), F.col("label") == 1)
    has_prob = scores.groupBy("run_id").agg(
        F.count("probability").alias("_with_probability")
    )
    joined = (
        has_prob.join(class0.select("run_id", F.col("aupr").alias("_aupr0")), RUN, "left")
        .join(class1.select("run_id", F.col("auroc").alias("_auroc")), RUN, "left")
    )
    none = F.col("_with_probability") == 0
    return joined.select(
        "run_id",
        F.when(none, F.lit(0.0)).otherwise(F.col("_aupr0")).alias("aupr"),
        F.when(none, F.lit(0.0)).otherwise(F.col("_auroc")).alias("auroc"),
    )


def name_list(col: Column) -> Column:
    """Split a blank-separated name list, dropping empty pieces, keeping order."""
    return F.filter(F.split(F.coalesce(F.trim(col), F.lit("")), "\\s+"), lambda x: x != "")


def evaluate_runs(scores: DataFrame, search_runs: DataFrame) -> DataFrame:
    """The six test metrics of every scored run with its split weights and name lists."""
    ratios = classification_ratios(scores)
    areas = reported_areas(scores)
    settings = search_runs.select(
        "run_id",
        "train_ratio",
        "test_ratio",
        F.when(F.col("featurizer_names").isNotNull(), name_list(F.col("featurizer_names"))).alias(
            "featurizers"
        ),
        F.when(F.col("classifier_names").isNotNull(), name_list(F.col("classifier_names"))).alias(
            "classifiers"
        ),
    )
    return (
        ratios.join(areas, RUN)
        .join(settings, RUN, "left")
        .select(
            "run_id", "accuracy", "precision", "recall", "f1", "aupr", "auroc",
            "train_ratio", "test_ratio", "featurizers", "classifiers",
        )
    )


def run_leaderboard(scores: DataFrame, search_runs: DataFrame) -> DataFrame:
    """Scored runs ranked by test ROC area (margin area for runs without
    probabilities), nulls last, ties by run_id; one row per run."""
    prob = area_under_roc(scores).select("run_id", F.col("auroc").alias("_prob_auroc"))
    margin = margin_areas(scores).select("run_id", F.col("auroc").alias("_margin_auroc"))
    with_prob = scores.groupBy("run_id").agg(F.count_if(F.col("probability").isNotNull()).alias("_n"))
    ratios = classification_ratios(scores).select("run_id", "accuracy")
    joined = (
        with_prob.join(prob, RUN, "left")
        .join(margin, RUN, "left")
        .join(ratios, RUN)
        .join(search_runs.select("run_id", "corpus", "classifier_names"), RUN, "left")
        .withColumn(
            "auroc",
            F.when(F.col("_n") > 0, F.col("_prob_auroc")).otherwise(F.col("_margin_auroc")),
        )
    )
    keyed = joined.select(
        "run_id", "corpus", "classifier_names", "auroc", "accuracy",
        F.lit(0).alias("_all"),
        F.col("auroc").isNull().cast("int").alias("_null_last"),
        (-F.col("auroc")).alias("_desc_auroc"),
    )
    ranked = rank_within(keyed, ["_all"], ["_null_last", "_desc_auroc", "run_id"])
    return ranked.select("run_id", "corpus", "classifier_names", "auroc", "accuracy", "rank")


# Reference SQL (DuckDB, over ``run_scores`` and ``search_runs``) for the
# metrics above; tests compare the operators with it.

CONFUSION_COUNTS_SQL = """
SELECT run_id, CAST(count(*) AS BIGINT) AS row_count, CAST(count(prediction) AS BIGINT) AS scored,
    CAST(count_if(prediction = 1 AND label = 1) AS BIGINT) AS tp,
    CAST(count_if(prediction = 0 AND label = 0) AS BIGINT) AS tn,
    CAST(count_if(prediction = 1 AND label <> 1) AS BIGINT) AS fp,
    CAST(count_if(prediction = 0 AND label <> 0) AS BIGINT) AS fn
FROM run_scores GROUP BY run_id
"""

CLASSIFICATION_RATIOS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
p AS (
    SELECT run_id, tp, tn, fp, fn,
        CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / CAST(tp + tn + fp + fn AS DOUBLE) END AS accuracy,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / CAST(tp + fp AS DOUBLE) END AS precision,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / CAST(tp + fn AS DOUBLE) END AS recall
    FROM c
)
SELECT run_id, accuracy, precision, recall,
    CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM p
"""


def _curve_sql(rows: str, keys: str) -> str:
    """DuckDB curve table over ``rows`` (keys..., s, pos): cumulative counts per distinct score."""
    return f"""
g AS (
    SELECT {keys}, s, CAST(count_if(pos) AS DOUBLE) AS dtp, CAST(count_if(NOT pos) AS DOUBLE) AS dfp
    FROM ({rows}) WHERE s IS NOT NULL GROUP BY {keys}, s
),
c AS (
    SELECT {keys}, s, dtp, dfp,
        sum(dtp) OVER (PARTITION BY {keys} ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
        sum(dfp) OVER (PARTITION BY {keys} ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
        sum(dtp) OVER (PARTITION BY {keys}) AS P,
        sum(dfp) OVER (PARTITION BY {keys}) AS N
    FROM g
),
a AS (
    SELECT {keys}, max(P) AS P, max(N) AS N,
        sum(CASE WHEN P > 0 AND N > 0 THEN (dfp / N) * ((2 * tp - dtp) / P) / 2.0 END) AS auroc,
        sum(CASE WHEN P > 0 AND N > 0 THEN (dtp / P) * (tp / (tp + fp)
            + CASE WHEN tp - dtp + fp - dfp = 0 THEN tp / (tp + fp)
                   ELSE (tp - dtp) / (tp - dtp + fp - dfp) END) / 2.0 END) AS aupr
    FROM c GROUP BY {keys}
)"""


AREA_UNDER_ROC_SQL = f"""
WITH {_curve_sql("SELECT run_id, probability[2] AS s, label = 1 AS pos FROM run_scores WHERE label IN (0, 1) AND probability IS NOT NULL", "run_id")}
SELECT runs.run_id, CAST(coalesce(P, 0) AS BIGINT) AS positives,
    CAST(coalesce(N, 0) AS BIGINT) AS negatives, CASE WHEN auroc IS NOT NULL THEN least(greatest(auroc, 0.0), 1.0) END AS auroc
FROM (SELECT DISTINCT run_id FROM run_scores) runs LEFT JOIN a USING (run_id)
"""

AREA_UNDER_PR_SQL = f"""
WITH {_curve_sql("SELECT run_id, positive_class, probability[positive_class + 1] AS s, label = positive_class AS pos FROM run_scores, (SELECT unnest([0, 1]) AS positive_class) WHERE label IN (0, 1) AND probability IS NOT NULL", "run_id, positive_class")}
SELECT runs.run_id, CAST(runs.positive_class AS INTEGER) AS positive_class,
    CASE WHEN aupr IS NOT NULL THEN least(greatest(aupr, 0.0), 1.0) END AS aupr
FROM (SELECT DISTINCT run_id, positive_class FROM run_scores, (SELECT unnest([0, 1]) AS positive_class)) runs
LEFT JOIN a USING (run_id, positive_class)
"""

MARGIN_AREAS_SQL = f"""
WITH {_curve_sql("SELECT run_id, raw_prediction[2] AS s, label = 1 AS pos FROM run_scores WHERE label IN (0, 1) AND probability IS NULL", "run_id")}
SELECT run_id, CAST(P AS BIGINT) AS positives, CAST(N AS BIGINT) AS negatives,
    CASE WHEN auroc IS NOT NULL THEN least(greatest(auroc, 0.0), 1.0) END AS auroc, CASE WHEN aupr IS NOT NULL THEN least(greatest(aupr, 0.0), 1.0) END AS aupr_class1
FROM a
"""

CURVE_POINTS_SQL = f"""
WITH {_curve_sql("SELECT run_id, probability[2] AS s, label = 1 AS pos FROM run_scores WHERE label IN (0, 1) AND probability IS NOT NULL", "run_id")}
SELECT run_id, s AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
    CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr,
    tp / (tp + fp) AS precision
FROM c
"""

CONFUSION_MATRIX_SQL = """
SELECT run_id, label, prediction, CAST(count(*) AS BIGINT) AS row_count
FROM run_scores WHERE prediction IS NOT NULL GROUP BY run_id, label, prediction
"""

_PROB_CURVE_ROWS = (
    "SELECT run_id, probability[2] AS s, label = 1 AS pos FROM run_scores "
    "WHERE label IN (0, 1) AND probability IS NOT NULL"
)


def _downsampled_sql(rows: str, bins: int) -> str:
    """Curve points merged into runs of ``n // bins`` consecutive thresholds."""
    return f"""
g AS (
    SELECT run_id, s, CAST(count_if(pos) AS DOUBLE) AS dtp, CAST(count_if(NOT pos) AS DOUBLE) AS dfp
    FROM ({rows}) WHERE s IS NOT NULL GROUP BY run_id, s
),
n AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY s DESC) AS position,
        count(*) OVER (PARTITION BY run_id) AS distinct_scores
    FROM g
),
b AS (
    SELECT run_id,
        CASE WHEN floor(distinct_scores / {bins}) >= 2 THEN ceil((position - 1) / floor(distinct_scores / {bins}))
             ELSE position END AS bin,
        sum(dtp) AS dtp, sum(dfp) AS dfp
    FROM n GROUP BY 1, 2
),
c AS (
    SELECT run_id, bin, dtp, dfp,
        sum(dtp) OVER (PARTITION BY run_id ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
        sum(dfp) OVER (PARTITION BY run_id ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
        sum(dtp) OVER (PARTITION BY run_id) AS P,
        sum(dfp) OVER (PARTITION BY run_id) AS N
    FROM b
),
a AS (
    SELECT run_id, max(P) AS P, max(N) AS N,
        sum(CASE WHEN P > 0 AND N > 0 THEN (dfp / N) * ((2 * tp - dtp) / P) / 2.0 END) AS auroc,
        sum(CASE WHEN P > 0 AND N > 0 THEN (dtp / P) * (tp / (tp + fp)
            + CASE WHEN tp - dtp + fp - dfp = 0 THEN tp / (tp + fp)
                   ELSE (tp - dtp) / (tp - dtp + fp - dfp) END) / 2.0 END) AS aupr
    FROM c GROUP BY run_id
)"""


APPROX_AREA_UNDER_ROC_SQL = f"""
WITH {_downsampled_sql(_PROB_CURVE_ROWS, 1000)}
SELECT runs.run_id, CAST(coalesce(P, 0) AS BIGINT) AS positives, CAST(coalesce(N, 0) AS BIGINT) AS negatives,
    CASE WHEN auroc IS NOT NULL THEN least(greatest(auroc, 0.0), 1.0) END AS auroc_approx
FROM (SELECT DISTINCT run_id FROM run_scores) runs LEFT JOIN a USING (run_id)
"""

APPROX_AREA_UNDER_PR_SQL = f"""
WITH {_downsampled_sql("SELECT run_id, probability[1] AS s, label = 0 AS pos FROM run_scores WHERE label IN (0, 1) AND probability IS NOT NULL", 1000)}
SELECT runs.run_id, CASE WHEN aupr IS NOT NULL THEN least(greatest(aupr, 0.0), 1.0) END AS aupr_approx
FROM (SELECT DISTINCT run_id FROM run_scores) runs LEFT JOIN a USING (run_id)
"""

EVALUATION_SQL = f"""
WITH ratios AS ({CLASSIFICATION_RATIOS_SQL}),
pr AS ({AREA_UNDER_PR_SQL}),
roc AS ({AREA_UNDER_ROC_SQL}),
has AS (SELECT run_id, count(probability) AS n FROM run_scores GROUP BY run_id)
SELECT ratios.run_id, accuracy, precision, recall, f1,
    CASE WHEN has.n = 0 THEN 0.0 ELSE pr.aupr END AS aupr,
    CASE WHEN has.n = 0 THEN 0.0 ELSE roc.auroc END AS auroc,
    s.train_ratio, s.test_ratio,
    CASE WHEN s.featurizer_names IS NOT NULL THEN list_filter(string_split_regex(trim(s.featurizer_names), '\\s+'), lambda x: x <> '') END AS featurizers,
    CASE WHEN s.classifier_names IS NOT NULL THEN list_filter(string_split_regex(trim(s.classifier_names), '\\s+'), lambda x: x <> '') END AS classifiers
FROM ratios JOIN has USING (run_id)
LEFT JOIN pr ON pr.run_id = ratios.run_id AND pr.positive_class = 0
LEFT JOIN roc ON roc.run_id = ratios.run_id
LEFT JOIN search_runs s ON s.run_id = ratios.run_id
"""

LEADERBOARD_SQL = f"""
WITH roc AS ({AREA_UNDER_ROC_SQL}),
margin AS ({MARGIN_AREAS_SQL}),
ratios AS ({CLASSIFICATION_RATIOS_SQL}),
has AS (SELECT run_id, count(probability) AS n FROM run_scores GROUP BY run_id),
j AS (
    SELECT has.run_id, s.corpus, s.classifier_names,
        CASE WHEN has.n > 0 THEN roc.auroc ELSE margin.auroc END AS auroc, ratios.accuracy
    FROM has JOIN ratios USING (run_id)
    LEFT JOIN roc ON roc.run_id = has.run_id
    LEFT JOIN margin ON margin.run_id = has.run_id
    LEFT JOIN search_runs s ON s.run_id = has.run_id
)
SELECT run_id, corpus, classifier_names, auroc, accuracy,
    CAST(row_number() OVER (ORDER BY auroc DESC NULLS LAST, run_id) AS INTEGER) AS rank
FROM j
"""
