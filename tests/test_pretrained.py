"""Network features through ONNX, checked with a stand-in network whose output is known."""

import os
import tempfile

import pytest

from tessella.functions.png import block_means, decode_png, grey_levels
from tessella.operators import pretrained

from onnx_builder import block_mean_network
from png_builder import make_png, random_pixels


def test_stand_in_network_gives_block_means(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    model_file = os.path.join(folder, "stand_in.onnx")
    with open(model_file, "wb") as f:
        f.write(block_mean_network())
    images = [make_png(random_pixels(seed, 8, 8, ch)) for seed, ch in [(1, 1), (2, 3), (3, 4)]]
    # made up for the test: bytes that are not an image
    rows = [(f"p{i}", b) for i, b in enumerate(images)] + [("bad", b"not an image")]
    df = spark.createDataFrame(rows, "path string, content binary")
    spec = pretrained.NetworkSpec("StandInPool", 8, 8, channels=1, layout="NCHW", scale=1 / 255,
                                  mean=(0.0,), std=(1.0,))
    got = {r.path: r for r in pretrained.featurize_with_network(df, model_file, spec).collect()}
    assert set(got) == {"p0", "p1", "p2"}
    for i, data in enumerate(images):
        want = block_means(grey_levels(decode_png(data)), 4)
        assert got[f"p{i}"].features == pytest.approx(want, abs=1e-6)
        assert got[f"p{i}"].backbone == "StandInPool"


def test_presets_need_their_network_files():
    with pytest.raises(ValueError):
        pretrained.preset("vgg16", None)
    spec, _ = pretrained.preset("inception_v3", "/models/inception_v3.onnx")
    assert (spec.height, spec.width, spec.name) == (299, 299, "InceptionV3")


def test_resize_keeps_constant_images_constant():
    import numpy as np

    image = np.full((10, 7, 3), 42.0)
    assert np.allclose(pretrained._resize(image, 224, 224), 42.0)
