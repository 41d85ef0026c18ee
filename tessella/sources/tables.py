"""Reading the input tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read, each stored as ``<base>/<name>.parquet``.
TABLES = ("image_files", "search_runs", "saved_models", "predict_runs", "run_scores", "embeddings")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored below ``base_dir``."""
    return spark.read.parquet(posixpath.join(base_dir, f"{name}.parquet"))
