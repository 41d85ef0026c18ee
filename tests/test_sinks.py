"""Writers: one CSV per key with a single header, replaced on rerun; versioned model saves."""

import glob
import os
import tempfile

from tessella.sinks import files


def test_one_csv_per_key_with_one_header(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(
        [(k, f"c{k}", float(i % 2)) for k in (1, 2) for i in range(50)], "k int, label string, prediction double"
    ).repartition(4)
    targets = {1: f"{out}/run_a_with5images.csv", 2: f"{out}/run_b_with5images.csv", 3: f"{out}/run_c_with0images.csv"}
    for _ in range(2):
        files.export_csv_per_key(df, "k", targets, ["label", "prediction"])
    # the local file system keeps hidden checksum files beside each file; readers skip them
    visible = sorted(n for n in os.listdir(out) if not n.startswith("."))
    assert visible == sorted(os.path.basename(t) for t in targets.values())
    lines = open(targets[1]).read().splitlines()
    assert lines[0] == "label,prediction" and len(lines) == 51 and lines.count("label,prediction") == 1
    assert open(targets[3]).read().splitlines() == ["label,prediction"]


def test_model_versions(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/Grid2_LogisticRegression"
    train = spark.createDataFrame([(Vectors.dense([float(i)]), float(i > 2)) for i in range(6)], ["features", "label"])
    model = LogisticRegression(maxIter=5).fit(train)
    first = files.save_versioned_model(spark, model, root, {"family": "LogisticRegression"})
    second = files.save_versioned_model(spark, model, root, {"family": "LogisticRegression"})
    os.makedirs(os.path.join(root, "v-999999999999999-half"))  # made up for the test: a save without its manifest
    assert files.current_model_version(spark, root) == second != first
    assert glob.glob(os.path.join(second, "model", "metadata", "part-*"))
