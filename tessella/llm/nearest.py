"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are turned at random, projected, shifted and put in the order of a
Hilbert curve, several times over.  Near vectors are often near on one of the
curves, so each query is compared with the blocks of vectors around its place on
every curve, and the nearest found on any of them are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tessella.functions.ordered import rank_within
from tessella.session import cut_lineage

# Vectors in a block, which one task compares with its queries at a time.
BLOCK_ROWS = 1024
# Parts that a vector's copies are first gathered in.
SALTS = 64


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each row of ``cells`` (coordinates of
    ``bits`` bits), as unsigned 64-bit integers."""
    x = cells.astype(np.uint64).T.copy()
    one, top = np.uint64(1), 1 << (bits - 1)
    for q in (np.uint64(top >> k) for k in range(bits - 1)):
        low = q - one
        for row in x:
            is_set = (row & q) > 0
            swapped = np.where(is_set, np.uint64(0), (x[0] ^ row) & low)
            x[0] ^= np.where(is_set, low, swapped)
            row ^= swapped
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turned = np.zeros(x.shape[1], np.uint64)
    for q in (np.uint64(top >> k) for k in range(bits - 1)):
        turned ^= np.where((x[-1] & q) > 0, q - one, np.uint64(0))
    x ^= turned
    keys = np.zeros(x.shape[1], np.uint64)
    for bit in reversed(range(bits)):
        for row in x:
            keys = (keys << one) | ((row >> np.uint64(bit)) & one)
    return keys


@F.pandas_udf(BinaryType())
def _packed(vectors: pd.Series) -> pd.Series:
    """Eight bytes a component; null for vectors that take no part."""

    def pack(vector: np.ndarray | None) -> bytes | None:
        if vector is None:
            return None
        values = np.asarray(vector, np.float64) + 0.0
        return values.tobytes() if np.isfinite(values).all() and values.any() else None

    return pd.Series([pack(v) for v in vectors], dtype=object)


def _distinct_vectors(usable: DataFrame, keep: int) -> DataFrame:
    """``vector, ids``: each distinct vector with the ``keep`` smallest ids that
    have it.  Copies are gathered in parts first, however many there are."""
    def smallest(ids: Column) -> Column:
        return F.slice(F.sort_array(ids), 1, keep)

    parts = usable.groupBy("vector", F.pmod("id", F.lit(SALTS)).alias("part")).agg(
        smallest(F.collect_set("id")).alias("ids")
    )
    return parts.groupBy("vector").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids"))


def _moments(vectors: DataFrame, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and variance of each component."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch["vector"]), np.float64).reshape(-1, dims)
            yield pd.DataFrame({"k": np.arange(dims), "n": len(x), "s": x.sum(0), "q": (x**2).sum(0)})

    sums = vectors.select("vector").mapInPandas(add, "k int, n long, s double, q double")
    rows = sums.groupBy("k").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q")).orderBy("k").collect()
    mean = np.array([r.s / r.n for r in rows])
    return mean, np.maximum(np.array([r.q / r.n for r in rows]) - mean**2, 1e-12)


def nearest(
    embeddings: DataFrame,
    is_query: str,
    k: int = 10,
    curves: int = 16,
    projected: int = 16,
    reach: float = 0.03,
    seed: int = 7,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for
    each row of ``embeddings(vec_id, embedding)`` that meets ``is_query``, by
    Euclidean distance, ties to the smaller vec_id.  A query never finds itself.

    On each curve a query meets the vectors up to ``reach`` of all rows before
    and after it, in whole blocks.  Equal vectors are placed and compared once.
    Null, zero and non-finite vectors take no part, nor do rows without a vec_id
    or vectors of another length than most.  Where a vec_id repeats with
    different vectors, one of them counts.
    """
    usable = embeddings.select(F.col("vec_id").cast("long").alias("id"), _packed("embedding").alias("vector"))
    usable = usable.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    usable = cut_lineage(usable)
    lengths = usable.groupBy(F.octet_length("vector").alias("size")).count().orderBy(F.desc("count"), "size").head(1)
    spark = embeddings.sparkSession
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = lengths[0]["size"] // 8
    usable = usable.where(F.octet_length("vector") == dims * 8)
    # A query loses itself, so one more than k are kept throughout.
    most = k + 1
    queries = usable.withColumnRenamed("id", "vec_id").where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    distinct = _distinct_vectors(usable, most)
    distinct = cut_lineage(
        distinct.join(queries.select("vector", F.lit(True).alias("asked")).distinct(), "vector", "left")
    )
    total = distinct.count()
    mean, variance = _moments(distinct, dims)
    width = min(projected, dims)
    bits = min(62 // width, 16)
    random = np.random.default_rng(seed)
    turns = [np.linalg.qr(random.normal(size=(dims, dims)))[0][:, :width] for _ in range(curves)]
    shifts = random.uniform(0, 1, (curves, width))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch["vector"]), np.float64).reshape(-1, dims) - mean
            for curve, (turn, shift) in enumerate(zip(turns, shifts)):
                # Three standard deviations to each side fill half of the cube; the shift moves them in it.
                spread = 6 * np.sqrt(variance @ turn**2)
                cells = np.clip((x @ turn / spread + 0.5 + shift) / 2, 0, 1 - 1e-9) * (1 << bits)
                keys = hilbert_keys(cells, bits).astype(np.int64)
                yield batch.assign(curve=curve, key=keys)

    placed = distinct.mapInPandas(place, "vector binary, ids array<long>, asked boolean, curve int, key long")
    ranked = rank_within(placed, ["curve"], ["key", "vector"], "place")
    ranked = cut_lineage(ranked.withColumn("block", F.floor((F.col("place") - 1) / BLOCK_ROWS)).drop("key", "place"))
    blocks = math.ceil(reach * total / BLOCK_ROWS)
    around = F.sequence(F.col("block") - blocks, F.col("block") + blocks)
    asking = ranked.where("asked").select("curve", F.explode(around).alias("block"), "vector")

    def compare(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        x = np.frombuffer(b"".join(own["vector"]), np.float64).reshape(-1, dims)
        first = own["ids"].map(lambda ids: ids[0]).to_numpy() if len(own) else None
        found = []
        for vector in asked["vector"] if len(own) else []:
            scores = np.sqrt(((x - np.frombuffer(vector, np.float64)) ** 2).sum(axis=1))
            best = np.lexsort((first, scores))[:most]
            found += [(vector, scores[i], own["ids"].iat[i]) for i in best]
        return pd.DataFrame(found, columns=["vector", "score", "ids"])

    found = (
        ranked.select("curve", "block", "vector", "ids")
        .groupBy("curve", "block")
        .cogroup(asking.groupBy("curve", "block"))
        .applyInPandas(compare, "vector binary, score double, ids array<long>")
    )
    each = F.transform("ids", lambda i: F.struct(F.col("score"), i.alias("vec_id")))
    near = found.groupBy("vector").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(each)))).alias("near"))
    near = near.select("vector", F.slice("near", 1, most).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return (
        queries.join(near, "vector")
        .select("query_id", F.posexplode(others).alias("place", "n"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "n.vec_id", "n.score")
    )
