"""Document fingerprints made of spot signatures.

Common words are spread evenly over running text and rare in menus and
notices.  Each of them anchors a signature: itself and the chain of content
words that follows.  A fingerprint is the set of a text's signatures; two texts
are as like as these sets' Jaccard index.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import compress
from operator import not_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

# Common words of English, French, German and Spanish.
ANCHORS = frozenset(
    """
    a an and are as at be by for from had has he in is it of on or that the this to was with
    au aux avec dans des du elle en est et il les leur ne ou par pas pour que qui se sur un une
    als auf aus das dem den der die ein eine er für ich im ist mit nicht sich sie und von zu
    al como con de del el ella es la las le lo los no para por se son su una y
    """.split()
)
CHAIN_WORDS = 2
GAP = 4
COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
_WORDS = re.compile(r"\w+")


def signatures(text: str | None, anchors: frozenset[str] = ANCHORS, chain: int = CHAIN_WORDS) -> np.ndarray:
    """The sorted distinct 32-bit hashes of a text's spot signatures.

    The start of the text anchors a chain too, and so does a word with no common
    one among the ``GAP`` up to it, so that lists and tables have signatures.  A chain at the end may be shorter.  Text without
    any word counts as one signature of its own; an empty or null one has none.
    """
    if not text:
        return np.empty(0, np.uint32)
    words = _WORDS.findall(text.lower())
    common = [w in anchors for w in words]
    content = list(compress(words, map(not_, common)))
    if not content:
        return np.array([xxhash.xxh32_intdigest(" ".join(words) or text)], np.uint32)
    chains = content
    for k in range(1, chain):
        chains = [f"{a} {b}" for a, b in zip(chains, [*content[k:], *[""] * k])]
    chains.append("")
    # How many common words there are up to each word, itself included.
    before = np.cumsum(common)
    far = np.concatenate([np.zeros(min(GAP, len(words)), bool), before[GAP:] == before[:-GAP]])
    spots = np.flatnonzero(far | common)
    # The place of the first content word after each anchor.
    after = (spots + 1 - before[spots]).tolist()
    digest = xxhash.xxh32_intdigest
    found = {digest(f"{words[i]} {chains[k]}") for i, k in zip(spots.tolist(), after)}
    found.add(digest(chains[0]))
    return np.array(sorted(found), np.uint32)


def fingerprint_of(text: str | None) -> str:
    """A text's signatures as eight hex digits each, in ascending order."""
    return signatures(text).astype(">u4").tobytes().hex()


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """``fingerprint_of`` each text."""
    return texts.map(fingerprint_of)


def jaccard(one: str, other: str, least: float = 0.0) -> float:
    """The likeness of two fingerprints, from 0 to 1; 0 where it can't reach
    ``least``.  Sets whose lengths differ too much are not compared.  Empty
    fingerprints are like each other."""
    if one == other:
        return 1.0
    a, b = len(one) // 8, len(other) // 8
    if min(a, b) == 0 or min(a, b) < least * max(a, b):
        return 0.0
    left, right = (np.frombuffer(bytes.fromhex(x), ">u4") for x in (one, other))
    shared = len(np.intersect1d(left, right, assume_unique=True))
    found = shared / (a + b - shared)
    return found if found >= least else 0.0


def compare_with_next(docs: DataFrame, edit: Callable[[str, str], str]) -> DataFrame:
    """Each document's fingerprint against that of the next one by doc_id (after
    the last: the first) and of ``edit(text, next text)``, to see what a
    likeness means in a corpus: edited copies should be near, neighbours far.

    Gives ``COMPARED``.  Every text is fingerprinted once, and once edited.  Null
    texts count as empty ones, repeated doc_ids follow each other in any order,
    and a table of one document compares it with itself.

    The documents are dealt into ranges of doc_ids.  The first document of each
    range also goes, as a guest, to the range before it, which ends with it.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    shares = F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], F.lit(100_000))
    least, found = docs.agg(F.min("doc_id"), shares).head()
    if least is None:
        return spark.createDataFrame([], COMPARED)
    # Each range begins with its cut.
    cuts = sorted({least, *found})
    place = sum((F.col("doc_id") >= cut).cast("int") for cut in cuts) - 1
    before = F.when(F.col("place") > 0, F.col("place") - 1).otherwise(len(cuts) - 1)
    own = F.struct(F.col("place").alias("place"), F.lit(0).alias("guest"))
    guest = F.struct(before.cast("int").alias("place"), F.lit(1).alias("guest"))
    seats = F.explode(F.when(F.col("doc_id").isin(cuts), F.array(own, guest)).otherwise(F.array(own)))
    dealt = docs.withColumn("place", place).withColumn("seat", seats).select("doc_id", "text", "seat.*")

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = known = None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                found = fingerprint_of(row.text)
                if held is not None and held.place == row.place:
                    text = edit(held.text, row.text)
                    edited = fingerprint_of(text)
                    digest = sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
                    likenesses = jaccard(known, edited), jaccard(known, found)
                    rows.append((held.doc_id, len(held.text), digest, known, edited, *likenesses))
                held, known = (None, None) if row.guest else (row, found)
            yield pd.DataFrame(rows, columns=[name.split()[0] for name in COMPARED.split(", ")])

    return (
        dealt.repartitionByRange(len(cuts), "place")
        .sortWithinPartitions("place", "guest", "doc_id")
        .mapInPandas(follow, COMPARED)
    )


@F.pandas_udf(DoubleType())
def likeness(ones: pd.Series, others: pd.Series) -> pd.Series:
    """``jaccard`` of two columns of fingerprints."""
    return pd.Series([jaccard(a, b) for a, b in zip(ones, others)], dtype="float64")


def representatives(docs: DataFrame) -> DataFrame:
    """``doc_id, representative`` of every document with a doc_id: the smallest
    doc_id that has the same fingerprint.  ``similar_documents`` gives pairs of
    these, so that a group of copies isn't paired with itself."""
    prints = docs.where("doc_id is not null").select("doc_id", fingerprint("text").alias("fingerprint"))
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("representative"))
    return prints.join(least, "fingerprint").select("doc_id", "representative").distinct()


def similar_documents(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs ``left_id < right_id, likeness`` of distinct fingerprints at least
    ``least`` alike; each stands for its smallest doc_id.
    ``representatives`` says which documents that doc_id stands for.

    Sets can be that alike only if their lengths are within a factor of
    ``least`` and if they share one of their first signatures, rarest first.
    So the fingerprints are partitioned by the band that their length falls in
    and joined with their own and the next band on those signatures alone.
    """
    sets = (
        docs.where("doc_id is not null")
        .groupBy(fingerprint("text").alias("fingerprint"))
        .agg(F.min("doc_id").alias("doc_id"))
        .where("fingerprint <> ''")
        .withColumn("size", (F.length("fingerprint") / 8).cast("int"))
    )
    places = F.sequence(F.lit(0), F.col("size") - 1)
    spots = F.transform(places, lambda k: F.substring("fingerprint", k * 8 + 1, F.lit(8)))
    each = sets.select("doc_id", "size", F.explode(spots).alias("spot"))
    known = each.groupBy("spot").agg(F.count("*").alias("n")).where("n > 1")
    ranked = (
        each.join(known, "spot", "left")
        .groupBy("doc_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "spot"))).alias("spots"))
    )
    # Two sets that alike share a signature among the first size - ceil(least * size) + 1.
    head = F.col("size") - F.ceil(F.col("size") * least).cast("int") + 1
    band = F.floor(F.log(F.col("size").cast("double")) / -F.log(F.lit(least))).cast("int")
    keys = ranked.select(
        "doc_id", "size", band.alias("band"), F.explode(F.slice("spots", F.lit(1), head)).alias("s")
    ).select("doc_id", "size", "band", F.col("s.spot").alias("spot"))
    near = keys.select(
        F.col("doc_id").alias("other"), F.col("size").alias("other_size"),
        F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"), "spot",
    )
    pairs = (
        keys.join(near, ["band", "spot"])
        .where("doc_id < other and least(size, other_size) >= {} * greatest(size, other_size)".format(least))
        .select("doc_id", "other")
        .distinct()
    )
    prints = sets.select("doc_id", "fingerprint")
    return (
        pairs.join(prints, "doc_id")
        .join(prints.select(F.col("doc_id").alias("other"), F.col("fingerprint").alias("other_print")), "other")
        .select(
            F.col("doc_id").alias("left_id"),
            F.col("other").alias("right_id"),
            likeness("fingerprint", "other_print").alias("likeness"),
        )
        .where(F.col("likeness") >= least)
    )
