"""Whitening of embeddings by polarised covariances.

The variance of a sum of two dimensions is the sum of their variances and twice
their covariance.  So squares are all that is summed over the vectors: of every
dimension and of every sum of two dimensions.  The sums are taken over whole
numbers and are exact, in any order and on any number of tasks; the covariances
follow by subtraction without any loss.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.session import work_path

STEPS = 64
SHIFT = 1_000_000
COMPONENTS = 16
# Entries further from zero count as this one; it keeps whole numbers within 64 bits.
LARGEST_ENTRY = float(2**44)
_LIMB = 26
_BLOCK_ROWS = 1024

WHITENED = "component int, n long, deviation long, whitened double, explained double"


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def whole_numbers(vector: Column) -> Column:
    """Each entry in steps of 1/64, rounded down and shifted to be positive."""

    def number(entry: Column) -> Column:
        held = F.least(F.greatest(entry.cast("double"), F.lit(-LARGEST_ENTRY)), F.lit(LARGEST_ENTRY))
        return F.floor(held * STEPS) + SHIFT

    return F.transform(vector, number)


def _matrix(vectors: pd.Series, exact_beyond: int = 1) -> np.ndarray:
    """Rows of 64-bit numbers; of Python's unbounded ones where multiples by
    ``exact_beyond`` could pass 52 bits."""
    rows = np.array(vectors.tolist(), np.int64)
    if rows.size and int(np.abs(rows).max()) * exact_beyond >= 2**50:
        return rows.astype(object)
    return rows


def square_sums(rows: np.ndarray) -> np.ndarray:
    """Each column's exact sum of squares, as Python's unbounded numbers.  Rows
    of 64-bit numbers must stay within 52 bits."""
    if rows.dtype == object:
        return (rows * rows).sum(axis=0)
    total = np.zeros(rows.shape[1], object)
    for begin in range(0, len(rows), _BLOCK_ROWS):
        block = rows[begin : begin + _BLOCK_ROWS]
        high, low = block >> _LIMB, block & (2**_LIMB - 1)
        for left, right, shift in ((high, high, 2 * _LIMB), (high, low, _LIMB + 1), (low, low, 0)):
            total += np.einsum("ij,ij->j", left, right).astype(object) << shift
    return total


def _exact_sum(parts: DataFrame, *keys: str) -> list:
    return parts.groupBy(*keys).agg(F.sum("total").alias("total")).collect()


@dataclass(frozen=True)
class Whitening:
    """``rows`` distinct vectors with their ``sums`` by dimension; the columns of
    ``directions`` are unit eigenvectors of their covariance, by falling
    ``variances``, and ``explained`` are these as shares of the whole variance."""

    rows: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: pd.Series) -> np.ndarray:
        """``rows`` times each vector less the sums: whole numbers of mean zero."""
        return _matrix(vectors, self.rows) * self.rows - np.array(self.sums)

    def project(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.rows).astype(np.float64) @ self.directions / np.sqrt(self.variances)


def _dimension_sums(fit_list: DataFrame) -> dict[int, int]:
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + _matrix(batch["x"]).astype(object).sum(axis=0)
        if np.ndim(total):
            yield pd.DataFrame({"i": range(len(total)), "total": map(Decimal, total)})

    return {r.i: int(r.total) for r in _exact_sum(fit_list.mapInPandas(add, "i int, total decimal(38,0)"), "i")}


def _covariances(fit_list: DataFrame, rows: int, sums: tuple[int, ...]) -> np.ndarray:
    size = len(sums)
    centre = Whitening(rows, sums, *[np.empty(0)] * 3).centred

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        alone, paired = np.zeros(size, object), [np.zeros(size - 1 - i, object) for i in range(size)]
        seen = 0
        for batch in batches:
            if not len(batch):
                continue
            seen += len(batch)
            # One dimension in a row keeps sums of two of them fast.
            values = np.asfortranarray(centre(batch["x"]))
            alone += square_sums(values)
            for i in range(size - 1):
                paired[i] += square_sums(values[:, i + 1 :] + values[:, i : i + 1])
        if seen:
            pairs = [(i, i, Decimal(t)) for i, t in enumerate(alone)]
            pairs += [(i, i + 1 + k, Decimal(t)) for i in range(size) for k, t in enumerate(paired[i])]
            yield pd.DataFrame(pairs, columns=["i", "j", "total"])

    total = {(r.i, r.j): int(r.total) for r in _exact_sum(fit_list.mapInPandas(add, "i int, j int, total decimal(38,0)"), "i", "j")}
    found = np.empty((size, size))
    for (i, j), squares in total.items():
        # Division of unbounded whole numbers is rounded once.
        if i == j:
            found[i, i] = squares / rows**3
        else:
            found[i, j] = found[j, i] = (squares - total[i, i] - total[j, j]) / (2 * rows**3)
    return found


def _identity_error(fit_list: DataFrame, whitening: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = whitening.project(whitening.centred(batch["x"]))
                means = values.mean(axis=0)
                products = (values - means).T @ (values - means)
                i, j = np.indices(products.shape).reshape(2, -1)
                yield pd.DataFrame(
                    {"i": i, "j": j, "rows": len(values), "a": means[i], "b": means[j], "product": products.ravel()}
                )

    parts = fit_list.mapInPandas(moments, "i int, j int, rows long, a double, b double, product double")
    rows = F.sum("rows")
    centred = F.sum(F.col("product") + F.col("rows") * F.col("a") * F.col("b"))
    between = F.sum(F.col("rows") * F.col("a")) * F.sum(F.col("rows") * F.col("b")) / rows
    covariance = parts.groupBy("i", "j").agg(((centred - between) / rows).alias("covariance"))
    error = F.abs(F.col("covariance") - (F.col("i") == F.col("j")).cast("double"))
    return covariance.agg(F.max(error)).first()[0]


def fit(vectors: DataFrame, components: int) -> tuple[Whitening, float] | None:
    """The whitening of the distinct vectors in column ``x`` and its error; None
    where they do not vary.  They are written to the shared work folder once."""
    spark = vectors.sparkSession
    path = work_path(spark, "whitening", uuid.uuid4().hex)
    vectors.select("x").distinct().write.parquet(path)
    fit_list = spark.read.parquet(path)
    rows = fit_list.count()
    found = _dimension_sums(fit_list)
    sums = tuple(found[i] for i in range(len(found)))
    if rows < 2:
        return None
    covariances = _covariances(fit_list, rows, sums)
    variances, directions = np.linalg.eigh(covariances)
    variances, directions = variances[::-1], directions[:, ::-1]
    varied = int((variances > variances[0] * len(sums) * np.finfo(float).eps).sum())
    kept = slice(0, min(components, varied))
    whitening = Whitening(
        rows, sums, directions[:, kept], variances[kept], variances[kept] / np.trace(covariances)
    )
    return whitening, _identity_error(fit_list, whitening)


def whiten(table: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``key``, then ``WHITENED`` and ``identity_error``: each vector's places on
    the first principal axes, scaled to variance 1, one row for each axis.

    Axes are fitted on distinct vectors, so copies don't weigh more.  Vectors that
    are null, empty or hold a null or non-finite entry are left out, and so are
    those whose length is not the most frequent one (the longer, if tied).  Axes
    without variance are left out: a table of equal vectors, or an empty one,
    gives no rows.  ``deviation`` is null where 64 bits can't hold it.  Other columns play no part.
    """
    schema = f"`{key}` {table.schema[key].dataType.simpleString()}, {WHITENED}, identity_error double"
    rows = table.where(usable(F.col(vector))).select(F.col(key), whole_numbers(F.col(vector)).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    length = lengths.first()
    if length is None:
        return table.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("x") == length.length)
    fitted = fit(rows, components)
    if fitted is None:
        return table.sparkSession.createDataFrame([], schema)
    whitening, error = fitted
    count = len(whitening.variances)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            centred = whitening.centred(batch["x"])
            deviations = square_sums(np.ascontiguousarray(centred.T))
            yield pd.DataFrame(
                {
                    key: batch[key].repeat(count).to_numpy(),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch)),
                    "n": whitening.rows,
                    "deviation": pd.array([d if d < 2**63 else None for d in deviations], "Int64").repeat(count),
                    "whitened": whitening.project(centred).ravel(),
                    "explained": np.tile(whitening.explained, len(batch)),
                    "identity_error": error,
                }
            )

    return rows.mapInPandas(place, schema)
