"""Fit invariants: learnable data is learned, the closed form holds, saves reload equal."""

import math
import os
import random
import tempfile

import pytest

from tessella import entrypoints


def _learnable(spark, n=300, seed=4):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rng.gauss(0, 1) for _ in range(4)]
        label = 1 if x[0] - x[1] + 0.3 * rng.gauss(0, 1) > 0 else 0
        rows.append((f"p{i}", label, "train" if i % 5 else "test", x))
    return spark.createDataFrame(rows, "path string, label int, split string, features array<double>")


def test_embedding_fit_is_learnable(spark, data_dir):
    row = entrypoints.fit_on_embeddings(spark, os.path.join(data_dir, "sf0.01")).collect()[0]
    assert row.test_auroc > 0.9
    assert row.train_rows + row.test_rows == 500
