"""PNG validity and decoding: every filter, every accepted layout, damaged files rejected."""

import numpy as np
import pytest

from tessella.functions.png import block_means, decode_png, grey_levels, inspect_png

from png_builder import SIGNATURE, chunk, make_png, random_pixels


@pytest.mark.parametrize("channels,mode", [(1, 0), (3, 16), (4, 24)])
@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)])
def test_decodes_every_filter_and_layout(channels, mode, filters):
    pixels = random_pixels(7, 9, 11, channels)
    data = make_png(pixels, filters, idat_parts=3)
    assert np.array_equal(decode_png(data), pixels)
    assert inspect_png(data) == (True, 9, 11, channels, mode)


def _damaged():
    good = make_png(random_pixels(1, 8, 8, 3))
    header = good[8:33]
    idat_start = 33
    return {
        "truncated": good[: len(good) - 20],
        "bad_crc": good[:-4] + b"\x00\x00\x00\x00",
        "trailing_bytes": good + b"junk",
        "no_end_marker": good[:-12],
        "not_png": b"\xff\xd8\xff\xe0" + b"\x00" * 40,
        "empty": b"",
        "sixteen_bit": make_png(random_pixels(2, 4, 4, 1).astype(np.uint8), depth=16),
        "palette": make_png(random_pixels(3, 4, 4, 1), colour=3),
        "interlaced": make_png(random_pixels(4, 4, 4, 3), interlace=1),
        "header_only": SIGNATURE + header,
        "bad_filter_byte": SIGNATURE + header + chunk(
            b"IDAT", __import__("zlib").compress(bytes([9] + [0] * 24) * 8)
        ) + chunk(b"IEND", b""),
        "short_image_data": SIGNATURE + header + chunk(
            b"IDAT", __import__("zlib").compress(b"\x00" * 10)
        ) + chunk(b"IEND", b""),
        "cut_compressed_stream": good[:idat_start] + chunk(b"IDAT", good[idat_start + 8 : idat_start + 20]) + chunk(b"IEND", b""),
    }


@pytest.mark.parametrize("name", sorted(_damaged()))
def test_rejects_damaged_or_other_kinds(name):
    assert inspect_png(_damaged()[name]) == (False, -1, -1, -1, -1)


def test_grey_is_mean_of_rgb_and_alpha_is_ignored():
    pixels = np.array([[[10, 20, 30, 40]]], dtype=np.uint8)
    assert grey_levels(pixels)[0, 0] == pytest.approx(20.0)


def test_block_means_match_brute_force():
    grey = random_pixels(5, 13, 10, 1)[:, :, 0].astype(float)
    for g in (2, 4):
        got = block_means(grey, g)
        for cell in range(g * g):
            br, bc = divmod(cell, g)
            vals = [grey[r, c] for r in range(13) for c in range(10) if r * g // 13 == br and c * g // 10 == bc]
            assert got[cell] == pytest.approx(sum(vals) / len(vals) / 255.0)
