"""Corpus operators on a small listing built here, with the awkward rows a real listing has."""

import datetime as dt

import pytest

from tessella.operators import corpus, selection
from tessella.sources.listing import current_versions

from png_builder import make_png, random_pixels

SCHEMA = "path string, modification_time timestamp, length bigint, content binary, arrived_at timestamp"
ROOT = "file:/mnt/corpora/leafscan"


def t(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def png(seed, channels=1, size=8):
    return make_png(random_pixels(seed, size, size, channels))


@pytest.fixture(scope="module")
def listing(spark):
    good = png(1)
    rows = [
        (f"{ROOT}/healthy/a.png", t(1), None, good, t(1, 1)),
        (f"{ROOT}/healthy/a.png", t(1), None, good, t(1, 1)),          # repeated row
        (f"{ROOT}/healthy/b.PNG", t(2), None, png(2, 3), t(2, 1)),     # upper-case extension, RGB
        (f"{ROOT}/healthy/c.png", t(3), None, png(3), t(3, 1)),
        (f"{ROOT}/healthy/c.png", t(5), None, b"", t(5, 1)),           # rewritten empty
        (f"{ROOT}/healthy/d.png", t(4), None, png(4), t(4, 1)),
        (f"{ROOT}/healthy/d.png", t(4), None, png(5), t(4, 1)),        # same times, other bytes
        (f"{ROOT}/healthy/e.png", t(9), None, png(6), t(9, 1)),
        (f"{ROOT}/healthy/e.png", t(2), None, b"not an image", t(20)),  # late older version
        (f"{ROOT}/diseased/x.png", t(1), None, png(7, 4), t(1, 2)),    # RGBA
        (f"{ROOT}/diseased/y.png", t(1), None, png(8)[:40], t(1, 2)),  # truncated
        (f"{ROOT}/diseased/z.png", t(1), None, b"\xff\xd8\xff\xe0 jpeg", t(1, 2)),
        (f"{ROOT}/diseased /w.png", t(1), None, good, t(1, 2)),        # class with trailing blank
        (f"{ROOT}/Diseased/v.png", t(1), None, good, t(1, 2)),         # case variant
        (f"{ROOT}/diseased/_tmp.png", t(1), None, good, t(1, 2)),      # hidden
        (f"{ROOT}/diseased/.x.png", t(1), None, good, t(1, 2)),        # hidden
        (f"{ROOT}/_SUCCESS", t(1), None, b"", t(1, 2)),                # root file
        (f"{ROOT}/diseased/extra/n.png", t(1), None, good, t(1, 2)),   # nested
        ("file:/elsewhere/healthy/q.png", t(1), None, good, t(1, 2)),  # outside the corpora
    ]
    rows = [(p, m, len(c), c, a) for p, m, _, c, a in rows]
    return spark.createDataFrame(rows, SCHEMA)


def test_current_version_rules(listing):
    cur = {r.path: r for r in current_versions(listing).collect()}
    assert cur[f"{ROOT}/healthy/c.png"].length == 0
    assert cur[f"{ROOT}/healthy/d.png"].content == max(png(4), png(5))
    assert cur[f"{ROOT}/healthy/e.png"].content == png(6)


def test_list_and_exclusions(listing):
    files = {r.path: r for r in corpus.list_corpus(listing).collect()}
    assert set(files) == {
        f"{ROOT}/healthy/a.png", f"{ROOT}/healthy/b.PNG", f"{ROOT}/healthy/d.png",
        f"{ROOT}/healthy/e.png", f"{ROOT}/diseased/x.png", f"{ROOT}/diseased/y.png",
        f"{ROOT}/diseased/z.png", f"{ROOT}/diseased /w.png", f"{ROOT}/Diseased/v.png",
    }
    assert files[f"{ROOT}/diseased /w.png"].class_name == "diseased "
    reasons = {r.path: (r.reason, r.corpus) for r in corpus.excluded_files(listing).collect()}
    assert reasons == {
        f"{ROOT}/healthy/c.png": ("empty", ROOT),
        f"{ROOT}/diseased/_tmp.png": ("hidden", ROOT),
        f"{ROOT}/diseased/.x.png": ("hidden", ROOT),
        f"{ROOT}/_SUCCESS": ("root_file", ROOT),
        f"{ROOT}/diseased/extra/n.png": ("nested", ROOT),
        "file:/elsewhere/healthy/q.png": ("outside_corpus", None),
    }


def test_images_quarantine_and_counts(listing):
    images = {r.path: r for r in corpus.read_images(listing).collect()}
    assert (images[f"{ROOT}/healthy/b.PNG"].n_channels, images[f"{ROOT}/healthy/b.PNG"].mode) == (3, 16)
    assert (images[f"{ROOT}/diseased/x.png"].n_channels, images[f"{ROOT}/diseased/x.png"].mode) == (4, 24)
    assert images[f"{ROOT}/diseased/y.png"].valid is False and images[f"{ROOT}/diseased/y.png"].height == -1
    quarantine = {r.path: r.reason for r in corpus.quarantine_invalid_images(listing).collect()}
    assert quarantine == {
        f"{ROOT}/diseased/y.png": "truncated",
        f"{ROOT}/diseased/z.png": "not_image",
        f"{ROOT}/healthy/c.png": "empty",
    }
    counts = {(r.class_name): (r.files, r.images, r.invalid) for r in corpus.class_counts(listing).collect()}
    assert counts == {"healthy": (4, 4, 0), "diseased": (3, 1, 2), "diseased ": (1, 1, 0), "Diseased": (1, 1, 0)}
    labels = {r.class_name: (r.label, r.n_classes) for r in corpus.index_labels(listing).collect()}
    assert labels == {"Diseased": (0, 4), "diseased": (1, 4), "diseased ": (2, 4), "healthy": (3, 4)}


def test_cap_and_holdout_never_overlap(listing):
    for m in (1, 2, 3):
        cap = {r.path for r in selection.cap_per_class(listing, ROOT, m).collect()}
        hold = {r.path for r in selection.holdout_per_class(listing, ROOT, m, 5).collect()}
        assert not cap & hold
    all_files = selection.cap_per_class(listing, ROOT, 0).collect()
    ranks = {r.path: r.rank for r in all_files}
    assert ranks[f"{ROOT}/healthy/e.png"] == 4  # c.png is empty, so not a corpus file
    assert ranks[f"{ROOT}/diseased/x.png"] == 1
    assert f"{ROOT}/diseased/y.png" not in ranks  # invalid files take a rank but are not kept
    assert selection.cap_per_class(listing, ROOT, -1).count() == 0


def test_split_does_not_depend_on_partitioning(listing):
    a = {r.path: r.split for r in selection.split_per_class(listing, ROOT, 0, 0.5, 0.5).collect()}
    b = {r.path: r.split for r in selection.split_per_class(listing.repartition(5), ROOT, 0, 5.0, 5.0).collect()}
    assert a == b and set(a.values()) <= {"train", "test"}
