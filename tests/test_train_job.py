"""The training job: resumable run log, and each run's logged metrics are the
metrics of its own saved winner on its own test rows."""

import math
import os

from pyspark.sql import functions as F

from tessella.plans import jobs
from tessella.plans.search import candidate_counts, training_pool, validate_search_runs
from tessella.sinks import files
from tessella.sources.tables import read_table


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_images_that_a_run_never_saw_are_scored_by_its_own_winner(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    listing = read_table(spark, base, "image_files")
    all_runs = read_table(spark, base, "search_runs")
    one = (
        candidate_counts(all_runs, listing).where("candidates > 0").orderBy("fits", "run_id").limit(1).select("run_id")
    )
    # Two runs that save to the same path, and one that trains on every image.
    run = all_runs.join(one, "run_id", "left_semi").withColumn("images_num", F.lit(5))
    runs = run.withColumn("run_id", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3)).cast("array<bigint>")))
    runs = runs.withColumn("images_num", F.when(F.col("run_id") == 3, 0).otherwise(F.col("images_num")))
    state = str(tmp_path / "state")
    named = jobs.train_predict_job(runs, listing, state, str(tmp_path), n=2, model_store=str(tmp_path / "m")).collect()
    trained_on = {(r.run_id, r.path) for r in training_pool(runs, listing).collect()}
    assert {r.run_id for r in named} == {1, 2} and not trained_on & {(r.run_id, r.path) for r in named}
    assert all(r.label == r.path.split("/")[-2] for r in named)
    for run_id in (1, 2):
        lines = (tmp_path / f"run_{run_id}.csv").read_text().splitlines()
        assert lines[0] == "label,prediction" and len(lines) == 1 + sum(r.run_id == run_id for r in named)
