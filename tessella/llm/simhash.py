"""Near-duplicate documents by SimHash fingerprints compared exactly.

A document's 64-bit fingerprint has a bit set where more than half of its
shingles' hashes have it set.  Distinct fingerprints are laid out in tiles by
their number of set bits.  Two tiles are compared, all against all, only if
these numbers differ by no more than the allowed distance, so no link is
missed and none is guessed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.functions.components import components
from tessella.llm.columns import free_name
from tessella.session import cut_lineage

HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
# Fingerprints in a tile, about.
TILE_ROWS = 16_384
# Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 1_000_000


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; zero if it has no words.  Letters A-Z are
    lower-cased and words are cut at ASCII white space."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    begins = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[words - 1 :] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for k in range(0, len(ends), HASHES_AT_ONCE):
        spans = zip(begins[k : k + HASHES_AT_ONCE], ends[k : k + HASHES_AT_ONCE])
        hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` as a column of signed 64-bit integers."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(t, words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return prints(text)


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_links(left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of two tiles that lie within
    ``max_bits`` of each other, directly or through others.

    A fingerprint that has been reached is not compared again, so a group of
    copies gives as many links as members, not as many as pairs.
    """
    sides = [left, right]
    links: list[tuple[int, int]] = []
    while len(sides[0]) and len(sides[1]):
        first, sides[0] = sides[0][0], sides[0][1:]
        reached = [(first, 1)]
        while reached:
            one, other = reached.pop()
            near = np.bitwise_count(sides[other] ^ one) <= max_bits
            if near.any():
                found = sides[other][near]
                sides[other] = sides[other][~near]
                links += [(int(one), int(f)) for f in found]
                reached += [(f, 1 - other) for f in found]
    return links


def _near_in_tile(tile: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    links: list[tuple[int, int]] = []
    while len(tile):
        reached, tile = [tile[0]], tile[1:]
        while reached:
            one = reached.pop()
            near = np.bitwise_count(tile ^ one) <= max_bits
            if near.any():
                found, tile = tile[near], tile[~near]
                links += [(int(one), int(f)) for f in found]
                reached += list(found)
    return links


def _tiles(prints: DataFrame, tile_rows: int) -> DataFrame:
    """Distinct fingerprints in rows of about ``tile_rows``: ``bits, tile,
    members`` (eight bytes each)."""
    counted = prints.select("fingerprint", F.bit_count("fingerprint").alias("bits"))
    # At most 65 rows.
    sizes = counted.groupBy("bits").agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    placed = counted.join(F.broadcast(sizes), "bits").withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    )
    return placed.groupBy("bits", "tile").agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a, b`` that connect the distinct ``fingerprint`` values at most
    ``max_bits`` apart."""
    spark = prints.sparkSession
    tiles = cut_lineage(_tiles(prints, tile_rows))
    right = tiles.select(
        F.col("bits").alias("near_bits"), F.col("tile").alias("right_tile"), F.col("members").alias("right")
    )
    pairs = (
        tiles.withColumn("near_bits", F.explode(F.sequence("bits", F.col("bits") + max_bits)))
        .join(right, "near_bits")
        .where((F.col("near_bits") > F.col("bits")) | (F.col("right_tile") >= F.col("tile")))
    )
    same = (F.col("near_bits") == F.col("bits")) & (F.col("right_tile") == F.col("tile"))
    tasks = 4 * max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                left = np.asarray(row.members, np.int64).view(np.uint64)
                if row.same:
                    links = _near_in_tile(left, max_bits)
                else:
                    links = near_links(left, np.asarray(row.right, np.int64).view(np.uint64), max_bits)
                ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
                yield pd.DataFrame(ends, columns=["a", "b"])

    return (
        pairs.select("members", "right", same.alias("same"))
        .repartition(tasks)
        .mapInPandas(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row per row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; the component is the smallest doc_id that links reach.  Texts
    without words, null ones included, have the fingerprint zero and are linked
    like any other.  Rows without a doc_id are linked too but never name a
    component; one of such rows only has a null component.
    """
    prints = cut_lineage(
        docs.select(F.col("doc_id").cast("long"), fingerprint(F.col("text"), words).alias("fingerprint"))
    )
    firsts = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = components(fingerprint_links(firsts, max_bits))
    members = firsts.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )
    members = cut_lineage(members)
    smallest = members.groupBy("group").agg(F.min("first").alias("component_id"))
    named = cut_lineage(members.join(smallest, "group").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the smallest doc_id of each group of near-duplicates only.
    Repeated rows of a doc_id become one; rows without a doc_id stay."""
    found = near_duplicates(docs, words, max_bits)
    copies = found.where("doc_id <> component_id").select("doc_id").distinct()
    row = free_name(docs, "_row")
    nameless = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return (
        docs.join(copies, "doc_id", "left_anti")
        .withColumn(row, nameless)
        .dropDuplicates(["doc_id", row])
        .select(docs.columns)
    )
