"""Folders of image files read as a listing."""

import pytest

from tessella.operators import corpus
from tessella.sources.listing import import_folders, read_folders

from png_builder import make_png, random_pixels


def test_class_folders_become_a_corpus(spark, tmp_path):
    for class_name, seeds in {"healthy": (1, 2, 3), "rust": (4, 5)}.items():
        (tmp_path / "fields" / class_name).mkdir(parents=True)
        for seed in seeds:
            (tmp_path / "fields" / class_name / f"{seed}.png").write_bytes(make_png(random_pixels(seed, 4, 4, 3)))
    (tmp_path / "fields" / "rust" / "notes.txt").write_text("not an image")
    (tmp_path / "fields" / "rust" / "none.png").write_bytes(b"")

    listing = read_folders(spark, str(tmp_path))
    found = corpus.class_counts(listing, prefix=f"file:{tmp_path}/").collect()
    assert {(r.corpus, r.class_name): (r.files, r.images, r.invalid) for r in found} == {
        (f"file:{tmp_path}/fields", "healthy"): (3, 3, 0),
        (f"file:{tmp_path}/fields", "rust"): (3, 2, 1),
    }


@pytest.fixture
def small_partitions(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2m")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _many_files(folder):
    (folder / "fields" / "healthy").mkdir(parents=True)
    for i in range(60):
        (folder / "fields" / "healthy" / f"{i}.png").write_bytes(make_png(random_pixels(i, 4, 4, 3)))
    return str(folder)


def test_many_small_files_are_listed_by_few_tasks(spark, tmp_path, small_partitions):
    listing = import_folders(spark, _many_files(tmp_path / "found"), str(tmp_path / "listing"))
    assert listing.count() == 60 and len(list((tmp_path / "listing").glob("part-*"))) < 20
    assert spark.conf.get("spark.sql.files.openCostInBytes") != "65536"
