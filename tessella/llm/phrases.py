"""Phrases whose words occur together far more often than by chance.

Only the longest windows are counted: each word with the words after it, as
columns, padded where its phrase can't go on.  Every shorter phrase is a prefix
of such windows, so one rollup over the columns counts all lengths at once, down
to the single words and the number of all words.

A phrase that occurs ``least`` times is made of twos and threes that do, so a
window ends before the first that don't.  That spares most windows and no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.llm.counting import (
    PACKED_COUNTS,
    follow,
    merged_counts,
    number_words,
    packed_counts,
    place,
    text_slices,
)
from tessella.session import cut_lineage, sized_broadcast

LONGEST = 5
LEAST = 100
BEST = 2000
NO_LANGUAGE = "und"
# Words are looked for on both sides of these, but no phrase crosses them.
STOPS = b".,;:!?\n\x0b\x0c\r"
_STOP = b"."
_ONE_STOP = bytes(ord(_STOP) if byte in STOPS else byte for byte in range(256))
# Bits that say which two or three words in a row may be frequent: a fixed 16 MB
# however many there are.  Where more share a bit, windows are longer than need be;
# counts stay exact.
FILTER_BITS = 2**27
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]


def split_words(texts: pd.Series) -> list[bytes]:
    """The words of texts in order, with a stop between texts and wherever a phrase ends."""
    whole = "\n".join(t for t in texts if isinstance(t, str)).encode("utf-8", "surrogatepass")
    return whole.lower().translate(_ONE_STOP).replace(_STOP, b" " + _STOP + b" ").split()


@dataclass(frozen=True)
class Words:
    """A language's words in order as numbers into ``distinct``; 0 is a stop."""

    language: str
    numbers: np.ndarray
    distinct: np.ndarray
    runs: tuple[np.ndarray, np.ndarray]
    """Hashes of the two and the three words that begin at each place, and the language."""
    whole: tuple[np.ndarray, np.ndarray]
    """Whether these are all words, with no stop between them."""


def _read_words(batches: Iterator[pd.DataFrame]) -> Iterator[Words]:
    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            seed = np.uint64(xxhash.xxh3_64_intdigest(language.encode("utf-8", "surrogatepass")))
            for some in text_slices(texts):
                numbers, distinct, hashes = number_words([_STOP, *split_words(texts.iloc[some])])
                hashes = (hashes + seed)[numbers]
                pairs, is_word = follow(hashes[:-1], hashes[1:]), numbers > 0
                both = is_word[:-1] & is_word[1:]
                runs = pairs, follow(pairs[:-1], hashes[2:])
                yield Words(language, numbers, distinct, runs, (both, both[:-1] & is_word[2:]))


def find_frequent(texts: DataFrame, least: int) -> np.ndarray:
    """A bit for each two or three words in a row that occur ``least`` times in their language."""
    spark = texts.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in _read_words(batches):
            yield packed_counts(np.concatenate([r[w] for r, w in zip(words.runs, words.whole)]), parts)

    def frequent(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = merged_counts(rows)
        bits = np.unique(_bit(rows["part"].iloc[0], keys[counts >= least]))
        byte, begins = np.unique(bits >> 3, return_index=True)
        values = np.bitwise_or.reduceat(np.uint8(1) << (bits & 7).astype(np.uint8), begins) if len(bits) else bits
        return pd.DataFrame({"byte": byte, "bits": values})

    counted = texts.mapInPandas(count, PACKED_COUNTS).groupBy("part").applyInPandas(frequent, "byte long, bits int")
    # At most one row for each byte of a fixed number.
    found = counted.groupBy("byte").agg(F.bit_or("bits").alias("bits")).toPandas()
    filled = np.zeros(FILTER_BITS // 8, np.uint8)
    filled[found["byte"].to_numpy(np.int64)] = found["bits"].to_numpy(np.uint8)
    return filled


def _bit(part: np.ndarray | int, keys: np.ndarray) -> np.ndarray:
    """The bit of runs of words with these 32-bit keys in a part of the hash space."""
    return (keys.astype(np.int64) * 31 + np.asarray(part, np.int64) * 0x9E3779B1) % FILTER_BITS


def count_windows(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``lang``, the five ``WORDS`` and how often this window occurs; words after
    its end are empty."""
    spark = texts.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    shared = spark.sparkContext.broadcast(frequent)

    def is_frequent(hashes: np.ndarray) -> np.ndarray:
        bits = _bit(*place(hashes, parts))
        return (shared.value[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in _read_words(batches):
            numbers = words.numbers
            pairs, triples = (
                np.append(whole & is_frequent(runs), np.zeros(LONGEST, bool)) for runs, whole in zip(words.runs, words.whole)
            )
            columns, reaches = [numbers], pairs[: len(numbers)]
            padded = np.append(numbers, np.zeros(LONGEST, np.int64))
            for k in range(1, LONGEST):
                if k > 1:
                    reaches = reaches & triples[k - 2 : k - 2 + len(numbers)]
                columns.append(np.where(reaches, padded[k : k + len(numbers)], 0))
            yield _distinct_windows(words, [column[numbers > 0] for column in columns])

    schema = ", ".join(["lang string", *(f"{w} string" for w in WORDS), "n long"])
    return texts.mapInPandas(windows, schema).groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))


def _distinct_windows(words: Words, columns: list[np.ndarray]) -> pd.DataFrame:
    """Every window once, with its count; the columns hold numbers of words."""
    alone = columns[1] == 0
    counts = np.bincount(columns[0][alone], minlength=len(words.distinct))
    single = np.flatnonzero(counts)
    longer = np.stack(columns)[:, ~alone]
    longer = longer[:, np.lexsort(longer[::-1])]
    begins = np.flatnonzero(np.append(True, (longer[:, 1:] != longer[:, :-1]).any(axis=0))[: longer.shape[1]])
    texts = np.array([word.decode("utf-8", "surrogatepass") for word in words.distinct], object)
    texts[0] = ""
    windows = np.hstack([np.stack([single, *[np.zeros_like(single)] * (LONGEST - 1)]), longer[:, begins]])
    times = np.append(counts[single], np.diff(np.append(begins, longer.shape[1])))
    return pd.DataFrame({"lang": words.language, **dict(zip(WORDS, texts[windows])), "n": times})


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang, phrase, size, f``: all phrases of up to five words that occur
    ``least`` times, and each language's number of words (size 0)."""
    language = F.coalesce(F.col("lang"), F.lit(NO_LANGUAGE))
    texts = docs.where("text is not null").select(language.alias("lang"), "text")
    windows = count_windows(texts, find_frequent(texts, least))
    counted = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), F.grouping("lang").alias("all_languages"))
    # Columns rolled up are null, those after a window's end are empty.
    is_whole = F.coalesce(F.least(*[F.length(w) for w in WORDS]), F.lit(1)) > 0
    size = sum(F.col(w).isNotNull().cast("int") for w in WORDS)
    return (
        counted.where((F.col("all_languages") == 0) & is_whole)
        .select("lang", F.concat_ws(" ", *WORDS).alias("phrase"), size.alias("size"), "f")
        .where((F.col("size") == 0) | (F.col("f") >= least))
    )


def _times(*factors: Column) -> Column:
    """A product of whole numbers that may pass 64 bits."""
    product = factors[0].cast("decimal(19,0)")
    for factor in factors[1:]:
        product = product * factor.cast("decimal(19,0)")
    return product


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST, share: int = 100) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``best`` phrases
    of two to five words of ``docs(lang, text)`` that occur at least ``least`` times.

    A phrase that occurs ``a`` times is cut into two parts, with ``l`` and ``r``
    occurrences, where these explain it best; its score is 1000 * a * n / (l * r),
    rounded down, for ``n`` words in all.  Phrases inside a longer one that has
    ``share`` percent of their occurrences are left out.  Ties go to the more
    frequent phrase, then to the first by name.

    Null texts have no words; a null language is ``und``.  Repeated rows count
    each time.  Very long texts are read whole.  An empty table gives no rows.
    Columns other than ``lang`` and ``text`` play no part.
    """
    counts = cut_lineage(phrase_counts(docs, least))
    known = counts.where("size > 0").select("lang", "phrase", "f")
    words = F.split("phrase", " ")
    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), words.alias("words"))

    def part(begin: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", begin, length), " ")

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = candidates.select("*", cut).select(
        "lang", "phrase", "a", "k",
        part(F.lit(1), F.col("k")).alias("first"),
        part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"),
    )
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
        .join(sized_broadcast(totals), "lang")
        .withColumn("over", _times(F.col("a") * 1000, F.col("n")))
        .withColumn("under", _times(F.col("l"), F.col("r")))
        .withColumn("score", F.expr("over div under"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )

    lengths = F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")
    begins = F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("begin")
    inside = (
        candidates.where("size > 2")
        .select("words", "size", "lang", "a", lengths)
        .select("*", begins)
        .groupBy("lang", part(F.col("begin"), F.col("length")).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (_times(F.lit(100), F.col("longer")) < _times(F.lit(share), F.col("a")))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= best)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
