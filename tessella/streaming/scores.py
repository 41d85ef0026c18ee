"""Metrics of scored runs, kept current while the scored rows stream in."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessella.functions import score_digest
from tessella.functions.score_digest import LIGHT, curve_areas_of, merge_nodes, positions
from tessella.plans.evaluation import confusion_counts, ratios_from_counts
from tessella.plans.snapshots import GenerationTable
from tessella.session import cut_lineage

# Ship the digest with the functions by value, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(score_digest)

SCORES_SCHEMA = (
    "run_id bigint, path string, label int, prediction double, probability array<double>, raw_prediction array<double>"
)
METRICS_SCHEMA = (
    "run_id bigint, row_count bigint, scored bigint, accuracy double, precision double, recall double, "
    "f1 double, aupr double, auroc double"
)
COUNTS = ["row_count", "scored", "tp", "tn", "fp", "fn", "with_probability"]
COUNTS_SCHEMA = "run_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS)
NODES_SCHEMA = "run_id bigint, positive_class int, start bigint, level int, positives bigint, negatives bigint"
CURVE = ["run_id", "positive_class"]
# Digests of so many tasks are merged at once, before those of a run come together.
TASKS_PER_MERGE = 32


def scores_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Scored rows from the Parquet files dropped into ``folder``."""
    return spark.readStream.schema(SCORES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _digest_rows(scores: DataFrame, light: float) -> DataFrame:
    """The rows that have a probability, as nodes; each task merges its own first."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict = {}
        for rows in batches:
            rows = rows.assign(start=positions(rows["score"].to_numpy()).view("int64"), level=0)
            for curve, own in rows.groupby(CURVE):
                parts = [known[curve], own] if curve in known else [own]
                known[curve] = merge_nodes(pd.concat(parts)[["start", "level", "positives", "negatives"]], light)
        for (run_id, positive_class), nodes in known.items():
            yield nodes.assign(run_id=run_id, positive_class=positive_class)

    classes = F.explode(F.array(F.lit(0), F.lit(1))).alias("positive_class")
    rows = scores.where(F.col("label").isin(0, 1) & F.col("probability").isNotNull()).select("*", classes)
    is_positive = F.col("label") == F.col("positive_class")
    points = rows.select(
        *CURVE,
        F.try_element_at("probability", F.col("positive_class") + 1).alias("score"),
        is_positive.cast("bigint").alias("positives"),
        (~is_positive).cast("bigint").alias("negatives"),
    )
    return points.where("score is not null").mapInPandas(digest, NODES_SCHEMA)


def _merge_digests(nodes: DataFrame, light: float, *more_keys: str) -> DataFrame:
    def merge(own: pd.DataFrame) -> pd.DataFrame:
        first = own.iloc[0]
        return merge_nodes(own, light).assign(run_id=first["run_id"], positive_class=first["positive_class"])

    return nodes.groupBy(*CURVE, *more_keys).applyInPandas(merge, NODES_SCHEMA)


def _areas(nodes: DataFrame) -> DataFrame:
    """``aupr`` with class 0 as the positive one and ``auroc``, for each run."""

    def measure(own: pd.DataFrame) -> pd.DataFrame:
        roc, pr = curve_areas_of(own)
        first = own.iloc[0]
        row = {"run_id": first["run_id"], "positive_class": first["positive_class"], "roc": roc, "pr": pr}
        return pd.DataFrame([row])

    areas = nodes.groupBy(*CURVE).applyInPandas(measure, "run_id bigint, positive_class int, roc double, pr double")
    return areas.groupBy("run_id").agg(
        F.max(F.when(F.col("positive_class") == 0, F.col("pr"))).alias("aupr"),
        F.max(F.when(F.col("positive_class") == 1, F.col("roc"))).alias("auroc"),
    )


def _metrics(counts: DataFrame, nodes: DataFrame) -> DataFrame:
    known = counts.join(ratios_from_counts(counts), "run_id").join(_areas(nodes), "run_id", "left")
    none = F.col("with_probability") == 0
    return known.select(
        "run_id", "row_count", "scored", "accuracy", "precision", "recall", "f1",
        *[F.when(none, F.lit(0.0)).otherwise(F.col(c)).alias(c) for c in ("aupr", "auroc")],
    )


def stream_run_metrics(stream: DataFrame, state_dir: str, checkpoint: str, light: float = LIGHT) -> StreamingQuery:
    """After each batch, the six metrics of every run over all its rows so far.

    Counts are exact.  The curve areas come from a digest of the scores (see
    ``tessella.functions.score_digest``) and are within 0.01 of the exact ones.  A
    run's digest grows with the logarithm of its rows, and earlier rows are never
    read again.  Every row counts, repeated ones too; a batch that is replayed
    after a stop is not counted twice.  A run without any probability has areas of
    0; one whose rows with a probability lack a class has none.
    """
    table = GenerationTable(stream.sparkSession, state_dir)

    def update(batch: DataFrame, epoch: int) -> None:
        batch_id = f"epoch-{epoch}"
        if batch_id in table.merged_batches():
            return
        with_probability = batch.groupBy("run_id").agg(F.count("probability").alias("with_probability"))
        fresh = confusion_counts(batch).join(with_probability, "run_id").select("run_id", *COUNTS)
        counts = table.read("counts", COUNTS_SCHEMA).unionByName(fresh)
        counts = counts.groupBy("run_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
        by_task = _digest_rows(batch, light).withColumn("tasks", F.floor(F.spark_partition_id() / TASKS_PER_MERGE))
        digests = _merge_digests(by_task, light, "tasks")
        nodes = cut_lineage(_merge_digests(table.read("nodes", NODES_SCHEMA).unionByName(digests), light))
        table.commit({"counts": counts, "nodes": nodes, "metrics": _metrics(counts, nodes)}, [batch_id])

    return (
        stream.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_metrics(spark: SparkSession, state_dir: str) -> DataFrame:
    """The metrics after the last finished batch, one row for each run."""
    return GenerationTable(spark, state_dir).read("metrics", METRICS_SCHEMA)
