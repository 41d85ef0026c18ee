"""Arrow-batched UDFs over file bytes: image validity, layout and block features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf, pandas_udf

from tessella.functions import png
from tessella.functions.png import NotAnImage, block_means, decode_png, gradient_bits, grey_levels, inspect_png

# Ship the decoder with the UDFs by value, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(png)

IMAGE_INFO_TYPE = T.StructType(
    [
        T.StructField("valid", T.BooleanType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
    ]
)
FEATURES_TYPE = T.ArrayType(T.ArrayType(T.DoubleType()))


@pandas_udf(IMAGE_INFO_TYPE)
def _image_info(content: pd.Series) -> pd.DataFrame:
    rows = [inspect_png(None if b is None else bytes(b)) for b in content]
    return pd.DataFrame(rows, columns=["valid", "height", "width", "n_channels", "mode"])


def image_info(content: Column) -> Column:
    """Struct ``valid, height, width, n_channels, mode`` of PNG bytes (-1s when invalid)."""
    return _image_info(content)


def _block_features_udf(grids: tuple[int, ...]):
    cells = np.array([g * g for g in grids])

    @arrow_udf(FEATURES_TYPE)
    def features(content: pa.Array) -> pa.Array:
        # Means go straight into one table of numbers: a task holds a batch's bytes once.
        means = np.full((len(content), cells.sum()), np.nan)
        found = np.zeros(len(content), dtype=bool)
        for i, b in enumerate(content):
            try:
                grey = grey_levels(decode_png(b.as_py()))
            except (NotAnImage, TypeError):
                continue
            means[i] = np.array([m for g in grids for m in block_means(grey, g)], dtype=np.float64)
            found[i] = True
        values = means[found].ravel()
        grid_ends = np.concatenate([[0], np.cumsum(np.tile(cells, found.sum()))]).astype(np.int32)
        row_ends = np.concatenate([[0], np.cumsum(found * len(grids))]).astype(np.int32)
        per_grid = pa.ListArray.from_arrays(grid_ends, pa.array(values, mask=np.isnan(values)))
        return pa.ListArray.from_arrays(row_ends, per_grid, mask=pa.array(~found))

    return features


_UDFS: dict[tuple[int, ...], object] = {}


def block_features(content: Column, grids: Sequence[int]) -> Column:
    """For each grid size G, the G*G block means of grey level / 255; null if not an image.

    All grids come from one decode of the bytes.
    """
    key = tuple(int(g) for g in grids)
    if key not in _UDFS:
        _UDFS[key] = _block_features_udf(key)
    return _UDFS[key](content)


@pandas_udf(T.LongType())
def _image_bits(content: pd.Series) -> pd.Series:
    out = []
    for b in content:
        try:
            out.append(gradient_bits(grey_levels(decode_png(bytes(b)))))
        except (NotAnImage, TypeError):
            out.append(None)
    return pd.Series(out, dtype="Int64")


def image_bits(content: Column) -> Column:
    """64 bits that copies of an image share but for a few (see ``gradient_bits``);
    null if not an image."""
    return _image_bits(content)


@pandas_udf(FEATURES_TYPE)
def _pixel_features(data: pd.Series, height: pd.Series, width: pd.Series, grids: pd.Series) -> pd.Series:
    out = []
    for samples, h, w, sizes in zip(data, height, width, grids):
        grey = grey_levels(np.frombuffer(samples, np.uint8).reshape(h, w, -1))
        out.append([block_means(grey, int(g)) for g in sizes])
    return pd.Series(out, dtype=object)


def pixel_features(image: Column, grids: Sequence[int]) -> Column:
    """As ``block_features``, for an image that Spark's own image source has decoded."""
    sizes = F.array(*[F.lit(int(g)) for g in grids])
    return _pixel_features(image["data"], image["height"], image["width"], sizes)
