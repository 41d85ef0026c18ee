"""A small PNG writer for tests: any filter per row, and ways to damage the file."""

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
COLOUR_TYPES = {1: 0, 3: 2, 4: 6}


def chunk(kind: bytes, body: bytes, crc: int | None = None) -> bytes:
    value = zlib.crc32(kind + body) & 0xFFFFFFFF if crc is None else crc
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", value)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def filter_rows(pixels: np.ndarray, filters) -> bytes:
    h, w, ch = pixels.shape
    rows = pixels.reshape(h, w * ch).astype(int)
    out = bytearray()
    prev = [0] * (w * ch)
    for r in range(h):
        kind = filters[r % len(filters)]
        line = rows[r].tolist()
        out.append(kind)
        for i, x in enumerate(line):
            left = line[i - ch] if i >= ch else 0
            up = prev[i]
            upleft = prev[i - ch] if i >= ch else 0
            pred = [0, left, up, (left + up) // 2, _paeth(left, up, upleft)][kind]
            out.append((x - pred) % 256)
        prev = line
    return bytes(out)


def make_png(pixels: np.ndarray, filters=(0,), depth: int = 8, colour: int | None = None,
             interlace: int = 0, idat_parts: int = 1) -> bytes:
    h, w, ch = pixels.shape
    colour = COLOUR_TYPES[ch] if colour is None else colour
    header = struct.pack(">IIBBBBB", w, h, depth, colour, 0, 0, interlace)
    data = zlib.compress(filter_rows(pixels, filters))
    step = max(1, len(data) // idat_parts + 1)
    idats = b"".join(chunk(b"IDAT", data[i : i + step]) for i in range(0, len(data), step))
    return SIGNATURE + chunk(b"IHDR", header) + idats + chunk(b"IEND", b"")


def random_pixels(seed: int, h: int, w: int, ch: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 256, size=(h, w, ch), dtype=np.uint8)
