"""Strict PNG decoding, a small per-image helper used inside Arrow-batched UDFs.

Only complete, well-formed 8-bit grey, RGB and RGBA PNG files count as images:
every chunk must be whole with a correct CRC, the first chunk is the header,
the last is the end marker with nothing after it, the compressed data must be
a complete zlib stream of exactly the expected size and every scanline filter
must be one of the five defined ones.  Anything else is not an image.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# The eight bytes every PNG file starts with.
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Accepted PNG colour types and their channel counts: grey, RGB, RGBA.
CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 6: 4}

# Image type codes reported per channel count (OpenCV's CV_8UC1, CV_8UC3, CV_8UC4),
# the values Spark's image source uses in its ``mode`` field.
MODE_BY_CHANNELS = {1: 0, 3: 16, 4: 24}

INVALID = (False, -1, -1, -1, -1)


class NotAnImage(ValueError):
    """The bytes are not an accepted PNG image."""


def _chunks(data: bytes):
    if not data.startswith(PNG_SIGNATURE):
        raise NotAnImage("signature")
    pos = len(PNG_SIGNATURE)
    end = len(data)
    while True:
        if pos + 8 > end:
            raise NotAnImage("truncated chunk header")
        length, kind = struct.unpack(">I4s", data[pos : pos + 8])
        body_end = pos + 8 + length
        if body_end + 4 > end:
            raise NotAnImage("truncated chunk")
        body = data[pos + 8 : body_end]
        (crc,) = struct.unpack(">I", data[body_end : body_end + 4])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise NotAnImage("checksum")
        yield kind, body
        pos = body_end + 4
        if kind == b"IEND":
            if pos != end:
                raise NotAnImage("data after end marker")
            return


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: bytes, height: int, width: int, channels: int) -> np.ndarray:
    stride = width * channels
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    previous = np.zeros(stride, dtype=np.uint8)
    for r in range(height):
        kind = int(rows[r, 0])
        line = rows[r, 1:]
        if kind == 0:
            current = line.copy()
        elif kind == 1:
            current = (
                np.cumsum(line.reshape(width, channels).astype(np.int64), axis=0) % 256
            ).astype(np.uint8).reshape(stride)
        elif kind == 2:
            current = (line.astype(np.int64) + previous) % 256
            current = current.astype(np.uint8)
        elif kind in (3, 4):
            cur = [0] * stride
            prev = previous.tolist()
            src = line.tolist()
            for i in range(stride):
                left = cur[i - channels] if i >= channels else 0
                up = prev[i]
                if kind == 3:
                    pred = (left + up) >> 1
                else:
                    pred = _paeth(left, up, prev[i - channels] if i >= channels else 0)
                cur[i] = (src[i] + pred) & 0xFF
            current = np.array(cur, dtype=np.uint8)
        else:
            raise NotAnImage("filter type")
        out[r] = current
        previous = current
    return out.reshape(height, width, channels)


def decode_png(data: bytes) -> np.ndarray:
    """Decode PNG bytes to a ``(height, width, channels)`` uint8 array, or raise."""
    chunks = list(_chunks(bytes(data)))
    if not chunks or chunks[0][0] != b"IHDR" or len(chunks[0][1]) != 13:
        raise NotAnImage("header")
    width, height, depth, colour, compression, filtering, interlace = struct.unpack(
        ">IIBBBBB", chunks[0][1]
    )
    channels = CHANNELS_BY_COLOUR_TYPE.get(colour)
    if (
        width == 0
        or height == 0
        or depth != 8
        or channels is None
        or compression != 0
        or filtering != 0
        or interlace != 0
    ):
        raise NotAnImage("unsupported kind")
    if any(kind == b"IHDR" for kind, _ in chunks[1:]):
        raise NotAnImage("second header")
    compressed = b"".join(body for kind, body in chunks if kind == b"IDAT")
    if not compressed:
        raise NotAnImage("no image data")
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(compressed)
        raw += inflater.flush()
    except zlib.error as exc:
        raise NotAnImage("compressed data") from exc
    if not inflater.eof or inflater.unused_data:
        raise NotAnImage("compressed data")
    if len(raw) != height * (width * channels + 1):
        raise NotAnImage("image size")
    return _unfilter(raw, height, width, channels)


def inspect_png(data: bytes | None) -> tuple[bool, int, int, int, int]:
    """``(valid, height, width, n_channels, mode)``; -1 everywhere when not an image."""
    if data is None:
        return INVALID
    try:
        pixels = decode_png(data)
    except NotAnImage:
        return INVALID
    height, width, channels = pixels.shape
    return True, height, width, channels, MODE_BY_CHANNELS[channels]


def grey_levels(pixels: np.ndarray) -> np.ndarray:
    """Grey level per pixel: the value itself, or the mean of red, green and blue."""
    if pixels.shape[2] == 1:
        return pixels[:, :, 0].astype(np.float64)
    return pixels[:, :, :3].astype(np.float64).sum(axis=2) / 3.0


def block_means(grey: np.ndarray, grid: int) -> list[float | None]:
    """Mean grey level / 255 of each cell of a ``grid`` x ``grid`` partition.

    Pixel (r, c) of an h x w image falls in cell (r*grid // h, c*grid // w);
    cells are numbered row by row.  A cell without pixels gives None.
    """
    height, width = grey.shape
    rows = (np.arange(height) * grid) // height
    cols = (np.arange(width) * grid) // width
    cell = (rows[:, None] * grid + cols[None, :]).ravel()
    sums = np.bincount(cell, weights=grey.ravel(), minlength=grid * grid)
    counts = np.bincount(cell, minlength=grid * grid)
    return [float(s / n / 255.0) if n else None for s, n in zip(sums, counts)]


def gradient_bits(grey: np.ndarray) -> int:
    """Where the grey level rises from left to right, on a grid of 8 x 9 pixels.

    The 64 bits form a signed number, the top left one being the highest.  They
    hardly change when an image is darkened, resized or stored anew."""
    height, width = grey.shape
    rows = (2 * np.arange(8) + 1) * height // 16
    cols = (2 * np.arange(9) + 1) * width // 18
    picked = grey[np.ix_(rows, cols)]
    rises = np.packbits(picked[:, :-1] < picked[:, 1:])
    return int.from_bytes(rises.tobytes(), "big", signed=True)
