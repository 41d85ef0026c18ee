"""Near copies of images: links and groups against brute force."""

import datetime as dt

import numpy as np
import pytest

from png_builder import make_png
from tessella.functions.png import gradient_bits, grey_levels
from tessella.operators.likeness import alike_bits, split_without_leaks

ROOT = "file:/mnt/corpora/"


def distance(a, b):
    return ((a ^ b) & (2**64 - 1)).bit_count()


@pytest.mark.parametrize("most", [0, 1, 4])
def test_links_are_those_of_a_full_comparison(spark, most):
    """Random bits with neighbours 1 to 6 flips away, signs and a second corpus included."""
    rng = np.random.default_rng(5)
    rows = []
    for start in rng.integers(-(2**63), 2**63, 40):
        for flips in range(7):
            mask = sum(1 << int(i) for i in rng.choice(64, flips, replace=False))
            value = (int(start) ^ mask) & (2**64 - 1)
            rows.append((f"c{flips % 2}", value - 2**64 if value >= 2**63 else value))
    found = {tuple(r) for r in alike_bits(spark.createDataFrame(rows, "corpus string, bits long"), most).collect()}
    assert found == {(c, a, b) for c, a in rows for d, b in rows if c == d and a < b and distance(a, b) <= most}


def test_near_copies_stay_on_one_side(spark):
    """Darker copies, exact copies under another class, a plain image and a broken file."""
    rng = np.random.default_rng(9)
    images = {}
    for i in range(30):
        pixels = np.kron(rng.integers(0, 256, (9, 10, 3)), np.ones((3, 3, 1))).astype(np.uint8)
        images[f"{ROOT}farm/a/{i:02}"] = pixels
        images[f"{ROOT}farm/b/{i:02}"] = pixels - pixels // 10
        images[f"{ROOT}other/a/{i:02}"] = pixels
    images[f"{ROOT}farm/a/plain"] = np.full((1, 1, 1), 7, np.uint8)
    now = dt.datetime(2026, 1, 1)
    rows = [(path, now, 1, make_png(pixels), now) for path, pixels in images.items()]
    rows.append((f"{ROOT}farm/a/broken", now, 1, b"not an image", now))
    listing = spark.createDataFrame(
        rows + rows[:5], "path string, modification_time timestamp, length long, content binary, arrived_at timestamp"
    )
    found = {r.path: r for r in split_without_leaks(listing).collect()}
    bits = {path: gradient_bits(grey_levels(pixels)) for path, pixels in images.items()}
    group = {path: path for path in images}
    for _ in images:
        before = dict(group)
        for a in images:
            near = [b for b in images if a.split("/")[3] == b.split("/")[3] and distance(bits[a], bits[b]) <= 4]
            group[a] = min(group[b] for b in near)
        if group == before:
            break
    assert {path: r.group_path for path, r in found.items()} == group
    sides = {(r.group_path, r.split) for r in found.values()}
    assert len(sides) == len(set(group.values())) and {s for _, s in sides} == {"train", "test"}


def test_an_empty_listing_has_no_rows(spark):
    schema = "path string, modification_time timestamp, length long, content binary, arrived_at timestamp"
    assert split_without_leaks(spark.createDataFrame([], schema)).isEmpty()
