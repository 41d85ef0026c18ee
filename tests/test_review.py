"""Images under the wrong class are found by classifiers that never saw them."""

import datetime as dt

import numpy as np

from png_builder import make_png
from tessella.plans.review import review_labels_job

ROOT = "file:/mnt/corpora/"


def test_misfiled_images_are_suspects(spark, tmp_path):
    """Dark and bright images, two of them misfiled; a corpus of one class takes no part."""
    rng = np.random.default_rng(2)
    now = dt.datetime(2026, 1, 1)
    misfiled = {f"{ROOT}farm/dark/07", f"{ROOT}farm/light/11"}
    rows = []
    for i in range(30):
        for name, level in (("dark", 40), ("light", 200)):
            path = f"{ROOT}farm/{name}/{i:02}"
            level = 240 - level if path in misfiled else level
            pixels = rng.integers(level - 30, level + 30, (8, 8, 1)).astype(np.uint8)
            rows.append((path, now, 1, make_png(pixels), now))
    rows.append((f"{ROOT}single/dark/00", now, 1, rows[0][3], now))
    rows.append((f"{ROOT}farm/dark/broken", now, 1, b"not an image", now))
    schema = "path string, modification_time timestamp, length long, content binary, arrived_at timestamp"
    target = str(tmp_path / "suspects")
    found = {r.path: r for r in review_labels_job(spark.createDataFrame(rows, schema), target).collect()}
    assert len(found) == 60
    assert {path for path, r in found.items() if r.suspect} == misfiled
    assert all(0 <= r.doubt <= 1 and r.suspect == (r.likely_class != r.given_class) for r in found.values())
    assert {r.path for r in spark.read.parquet(target).collect()} == misfiled
