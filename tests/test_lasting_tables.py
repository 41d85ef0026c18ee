"""Tables that jobs add to or hand on: the evaluation log and the accepted images."""

import os

from pyspark.sql import functions as F

from tessella import entrypoints
from tessella.functions.curves import downsampled_points
from tessella.operators import corpus
from tessella.plans import jobs
from tessella.sources.tables import read_table


def test_every_evaluation_adds_to_one_log(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    path = os.path.join(entrypoints._state_dir(spark, "evaluate", base), "run_log")
    runs = entrypoints.evaluate_job(spark, base).count()
    once = spark.read.parquet(path).count()
    entrypoints.evaluate_job(spark, base)
    assert runs > 0 and spark.read.parquet(path).count() == once + runs


def test_valid_images_go_on_and_others_are_set_aside(spark, data_dir, tmp_path):
    listing = read_table(spark, os.path.join(data_dir, "sf0.001"), "image_files")
    accepted = jobs.quarantine_job(listing, str(tmp_path / "quarantine"), str(tmp_path / "accepted"))
    valid = {r.path for r in corpus.read_images(listing).where("valid").collect()}
    assert {r.path for r in accepted.collect()} == valid
    aside = {r.path for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()}
    assert aside and not aside & valid


def test_fewer_curve_points_keep_the_first_and_the_last(spark):
    n = 45
    points = spark.range(1, n + 1).select(
        F.lit(1).alias("run"), F.col("id").alias("position"), F.lit(n).alias("distinct_scores"),
        (1 - F.col("id") / 100).alias("threshold"), F.lit(1).alias("d_tp"), F.lit(1).alias("d_fp"),
        F.col("id").alias("tp"), F.col("id").alias("fp"), F.lit(n).alias("P"), F.lit(n).alias("N"),
    )
    kept = sorted(r.tp for r in downsampled_points(points, ["run"], bins=10).collect())
    assert kept == [1, *range(5, n, 4), n]
