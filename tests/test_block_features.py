"""Block features of a whole batch of files, worked out without a copy of it as Python objects."""

import tracemalloc

import pyarrow as pa

from png_builder import make_png, random_pixels
from tessella.functions import images
from tessella.functions.png import block_means, decode_png, grey_levels


def _features(batch):
    return images._block_features_udf((2, 4)).func(pa.array(batch, pa.binary()))


def test_features_of_a_batch_equal_those_of_its_images():
    # The finer grid has cells without pixels in the smaller image.
    small, large = (make_png(random_pixels(1, n, n, 1)) for n in (3, 8))
    want = [[block_means(grey_levels(decode_png(b)), g) for g in (2, 4)] for b in (small, large)]
    assert None in want[0][1]
    assert _features([small, None, b"not an image", large]).to_pylist() == [want[0], None, None, want[1]]
    assert _features([]).to_pylist() == []


def test_features_of_a_batch_take_little_memory():
    batch = [make_png(random_pixels(1, 8, 8, 1))] * 3000
    tracemalloc.start()
    found = _features(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 3000
    # 20 numbers as Python objects would take over 800 bytes for each image.
    assert peak < 500 * 3000
