"""Files with equal contents, and a folder of images that becomes a listing."""

import datetime as dt
import hashlib

from tessella.functions.hashing import HASH_RANGE
from tessella.operators import copies, corpus
from tessella.sinks.files import write_files
from tessella.sources.listing import import_folders

from oracle_support import duck, duck_rows, spark_rows
from png_builder import make_png, random_pixels

ROOT = "file:/mnt/corpora/leafscan"
SCHEMA = "path string, modification_time timestamp, length bigint, content binary, arrived_at timestamp"


def side(class_name, file_name):
    digest = hashlib.md5(f"1234:{class_name}/{file_name}".encode()).hexdigest()
    return "train" if int(digest[:8], 16) / HASH_RANGE < 0.8 else "test"


def test_leaks_and_conflicts(spark):
    names = [f"{i}.png" for i in range(60)]
    train = [n for n in names if side("rust", n) == "train"]
    test = [n for n in names if side("rust", n) == "test"]
    pixels = [make_png(random_pixels(i, 4, 4, 1)) for i in range(4)]
    files = {
        # On both sides of the split.
        f"{ROOT}/rust/{train[0]}": pixels[0], f"{ROOT}/rust/{test[0]}": pixels[0],
        # Not an image, so it can't leak.
        f"{ROOT}/rust/{train[1]}": b"note", f"{ROOT}/rust/{test[1]}": b"note",
        # Two classes that differ by case.
        f"{ROOT}/Rust/{next(n for n in names if side('Rust', n) == 'train')}": pixels[1], f"{ROOT}/rust/{train[2]}": pixels[1],
        # Two corpora neither conflict nor leak.
        "file:/mnt/corpora/other/spots/a.png": pixels[2], f"{ROOT}/rust/{test[2]}": pixels[2],
        f"{ROOT}/rust/{train[3]}": pixels[3], f"{ROOT}/rust/_hidden.png": pixels[3],
    }
    now = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(p, now, len(c), c, now) for p, c in files.items()]
    # A repeated row and a replaced version are no copies.
    rows += [rows[-2], (f"{ROOT}/rust/{train[3]}", now - dt.timedelta(1), 4, b"note", now)]
    report = {r.content_md5: r for r in copies.duplicate_content_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = {pixels[0]: (1, False, True), b"note": (1, False, False), pixels[1]: (2, True, False), pixels[2]: (2, False, False)}
    assert {k: (r.classes, r.conflicting, r.leaks) for k, r in report.items()} == {
        hashlib.md5(c).hexdigest(): flags for c, flags in expected.items()
    }
    for content in expected:
        row = report[hashlib.md5(content).hexdigest()]
        assert (row.files, row.length) == (2, len(content)) and row.paths == sorted(p for p, c in files.items() if c == content)


def test_report_matches_reference_sql(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        listing = spark.read.parquet(f"{data_dir}/{scale}/image_files.parquet")
        cols, got = spark_rows(copies.duplicate_content_report(listing).drop("leaks"))
        assert got == duck_rows(duck(f"{data_dir}/{scale}"), copies.DUPLICATE_CONTENT_SQL, cols)


def test_names_on_disk_are_kept(spark, tmp_path):
    names = ["a b.png", "50%20+1.png", "été #1?.png", "[x]{y}*.png"]
    images = [(f"fields/leaf  rust /{n}", make_png(random_pixels(i, 4, 4, 3))) for i, n in enumerate(names)]
    others = [("fields/top.png", b"x"), ("fields/rust/old/n.png", b"x"), ("fields/rust/.h.png", b"x"), ("fields/rust/none.png", b"")]
    written = write_files(spark.createDataFrame([*images, *others], "path string, content binary"), str(tmp_path / "in"))
    assert written == 8
    listing = import_folders(spark, str(tmp_path / "in"), str(tmp_path / "image_files.parquet"))
    assert listing.columns == ["path", "modification_time", "length", "content", "arrived_at"]
    found = {r.path: (r.class_name, r.file_name, r.length) for r in corpus.list_corpus(listing).collect()}
    assert found == {
        f"file:/mnt/corpora/{path}": ("leaf  rust ", path.split("/")[-1], len(content)) for path, content in images
    }
