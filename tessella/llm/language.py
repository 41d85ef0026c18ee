"""Scoring texts by a language model whose counts lie in a Bloom filter.

The filter holds every run of up to ``order`` words of the training texts.  A
run that occurs often is put in several times, once for each level of its
count's logarithm; its count is read back by probing for one level after the
other until one is missing.  Nothing but bits is kept, so a run of words costs
about two bytes whatever its length.

A word's probability after a history mixes the history's own counts with the
probability after one word less, down to the single word's.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.llm.columns import free_name
from tessella.llm.counting import (
    PACKED_COUNTS,
    follow,
    merged_counts,
    mix,
    number_words,
    packed_counts,
    place,
    text_slices,
)
from tessella.session import cut_lineage

ORDER = 2
# Each level stands for counts this many times those of the level below.
STEP = 1.5
_LEVELS = STEP ** np.arange(128)
# Bits probed for each level.  About one in 2^PROBES runs that are missing seems present.
PROBES = 8
# Runs in one part of the filter, about.
PART_RUNS = 500_000
# The filter passes through the driver in pieces of so many bytes.
PIECE_BYTES = 16 << 20
# Most of the filter that workers hold at once; a larger one is taken over the texts in turns.
BROADCAST_BYTES = 160 << 20
# Words whose exact counts are broadcast, at most; the counts of others are joined.
COMMON_WORDS = 500_000
# The share of a word's probability that a known history decides; the rest is
# left to the history without its first word.
TRUST = 1 / 3
# Added to every word's count, so that an unknown word has a probability.
UNSEEN = 0.1
# Ends every text and stands before its first word.
_END = b""


def split_words(text: str | None) -> list[bytes]:
    """The words between ASCII white space, with A-Z in lower case; null has none."""
    return text.encode("utf-8", "surrogatepass").lower().split() if isinstance(text, str) else []


def _join_texts(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of ``texts`` as numbers, with an end before the first text and
    after each; the places of these ends; and the hash of each number's word."""
    found, ends = [_END], [0]
    for text in texts:
        found += split_words(text)
        ends.append(len(found))
        found.append(_END)
    numbers, _, hashes = number_words(found)
    return numbers, np.array(ends), hashes


def _runs(numbers: np.ndarray, ends: np.ndarray, hashes: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``, the hash of the run that ends at each
    word and whether it lies within one text.  A run may begin with the end that
    stands before its text."""
    single = mix(hashes)[numbers]
    is_end = np.zeros(len(numbers), bool)
    is_end[ends] = True
    runs, within = single, np.ones(len(numbers), bool)
    yield runs, within
    for length in range(2, order + 1):
        runs = np.append(runs[:1], follow(runs[:-1], single[1:]))
        within = np.append(False, within[:-1] & (~is_end[:-1] | (length == 2)))
        yield runs, within


def level_of(counts: np.ndarray) -> np.ndarray:
    """The level of each count; 0 for none."""
    return np.searchsorted(_LEVELS, counts, side="right")


def _count_of_levels() -> np.ndarray:
    """The middle of the counts that each level stands for."""
    least, beyond = np.ceil(_LEVELS[:-1]), np.ceil(_LEVELS[1:])
    return np.concatenate([[0.0], (least + np.maximum(beyond - 1, least)) / 2])


def _spread(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the probes for each key at a level begin, in a range of 2^32, and how
    far apart they are."""
    spread = mix(keys.astype(np.uint64) | np.uint64(level << 32))
    return spread & _LOW, (spread >> np.uint64(32)) | np.uint64(1)


_LOW = np.uint64(0xFFFFFFFF)


def _bit(at: np.ndarray, size: np.ndarray | np.uint64) -> np.ndarray:
    """The bit for a place in the range of 2^32, among ``size`` bits."""
    return ((at * size) >> np.uint64(32)).astype(np.int64)


def _build_part(rows: pd.DataFrame) -> pd.DataFrame:
    """One part of the filter, as large as its runs need."""
    keys, counts = merged_counts(rows)
    levels = level_of(counts)
    size = 8 * math.ceil(int(levels.sum()) * PROBES / math.log(2) / 8)
    filled = np.zeros(size, bool)
    for level in range(1, int(levels.max()) + 1):
        keys, levels = keys[levels >= level], levels[levels >= level]
        at, stride = _spread(keys, level)
        for _ in range(PROBES):
            filled[_bit(at, np.uint64(size))] = True
            at = (at + stride) & _LOW
    return pd.DataFrame({"part": rows["part"].iloc[:1], "bits": [np.packbits(filled, bitorder="little").tobytes()]})


@dataclass(frozen=True)
class FilterPiece:
    """The parts of the filter from ``first`` on, of ``parts`` in all; ``sizes``
    in bits, ``begins`` in bytes."""

    parts: int
    first: int
    sizes: np.ndarray
    begins: np.ndarray
    content: np.ndarray

    def levels(self, runs: np.ndarray) -> np.ndarray:
        """The level of each run's count, 0 where it is missing or not in this piece."""
        found = np.zeros(len(runs), np.uint8)
        part, keys = place(runs, self.parts)
        part -= self.first
        here = np.flatnonzero((part >= 0) & (part < len(self.sizes)))
        here = here[self.sizes[part[here]] > 0]
        level = 1
        while len(here):
            at, stride = _spread(keys[here], level)
            for _ in range(PROBES):
                own = part[here]
                bits = _bit(at, self.sizes[own].astype(np.uint64))
                there = self.content[self.begins[own] + (bits >> 3)] >> (bits & 7).astype(np.uint8) & 1 == 1
                here, at, stride = here[there], at[there], stride[there]
                at = (at + stride) & _LOW
            found[here] = level
            level += 1
        return found


def _find_levels(
    texts: pd.Series, known: pd.Series, pieces: list, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """For each slice of ``texts``: each text's words as numbers and, for each
    length of run and word, the level that the broadcast ``pieces`` or those before them know.
    Both begin with the end before the text.  Also the hash of each number's word."""
    for some in text_slices(texts):
        numbers, ends, hashes = _join_texts(texts.iloc[some])
        rows = np.zeros((order, len(numbers)), np.uint8)
        for row, (runs, within) in zip(rows, _runs(numbers, ends, hashes, order)):
            distinct, places = np.unique(runs, return_inverse=True)
            levels = np.zeros(len(distinct), np.uint8)
            for piece in pieces:
                levels |= piece.value.levels(distinct)
            row[:] = np.where(within, levels[places], 0)
        own_numbers, own_levels = [], []
        for begin, end, before in zip(ends[:-1], ends[1:], known.iloc[some]):
            own = rows[:, begin : end + 1].copy()
            # Longer runs that end there belong to the text before.
            own[1:, 0] = 0
            if before is not None:
                own = np.maximum(own, np.frombuffer(before, np.uint8).reshape(order, -1))
            own_numbers.append(numbers[begin : end + 1])
            own_levels.append(own)
        yield hashes, own_numbers, own_levels


def _levels_udf(pieces: list, order: int):
    """The levels known from broadcast pieces and those before them, as bytes."""

    @F.pandas_udf("binary")
    def levels(texts: pd.Series, known: pd.Series) -> pd.Series:
        found = (own for _, _, rows in _find_levels(texts, known, pieces, order) for own in rows)
        return pd.Series([own.tobytes() for own in found], dtype=object)

    return levels


@dataclass(frozen=True)
class LanguageModel:
    """``tokens`` words and ends of the training texts, ``distinct`` different ones
    with their exact ``counts(word, n)``, and the filter as ``parts`` rows."""

    order: int
    tokens: int
    distinct: int
    counts: DataFrame
    parts: int
    filter: DataFrame

    @property
    def weight(self) -> float:
        """What counts are divided by in a single word's probability."""
        return self.tokens + UNSEEN * (self.distinct + 1)

    def pieces(self, most: int = PIECE_BYTES) -> Iterator[FilterPiece]:
        """The filter in pieces of at most ``most`` bytes (or one part)."""
        sizes = np.zeros(self.parts, np.int64)
        for row in self.filter.select("part", F.octet_length("bits").alias("size")).collect():
            sizes[row.part] = row.size
        first = 0
        while first < self.parts:
            total = np.cumsum(sizes[first:])
            last = first + max(1, int(np.searchsorted(total, most, side="right")))
            own = self.filter.where(F.col("part").between(first, last - 1)).orderBy("part").toPandas()
            content = np.frombuffer(b"".join(own["bits"]), np.uint8)
            begins = np.concatenate([[0], np.cumsum(sizes[first:last])[:-1]])
            yield FilterPiece(self.parts, first, sizes[first:last] * 8, begins, content)
            first = last

    def common_words(self) -> tuple[int, np.ndarray, np.ndarray]:
        """Words that occur at least so often, where these are at most
        ``COMMON_WORDS``: their hashes, ascending, and counts."""
        level = F.floor(F.log(2.0, F.col("n").cast("double"))).cast("int")
        sizes = {r.level: r["count"] for r in self.counts.groupBy(level.alias("level")).count().collect()}
        lowest, total = max(sizes, default=0) + 1, 0
        while lowest > 0 and total + sizes.get(lowest - 1, 0) <= COMMON_WORDS:
            lowest -= 1
            total += sizes.get(lowest, 0)
        rows = self.counts.where(F.col("n") >= 2**lowest).toPandas().sort_values("word")
        return 2**lowest, rows["word"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)

    def score(self, docs: DataFrame, text: str = "text", most: int = BROADCAST_BYTES) -> DataFrame:
        """The other columns of ``docs`` and ``n_tokens``, ``n_known`` (tokens seen in
        training), ``base_score`` and ``score``: the log10 probability of the text
        by single words' exact counts and by the whole model.

        A text's end counts as a token, so null and empty texts have one.  Long
        texts are scored whole, repeated rows each get the same scores, and an
        empty table gives no rows.  Columns of ``docs`` with these names are replaced.

        Workers hold ``most`` bytes of the filter at once.  A larger one is taken over
        the texts in several turns, so the work then grows with its size too.
        """
        spark = docs.sparkSession
        results = ("n_tokens", "n_known", "base_score", "score")
        kept = [c for c in docs.columns if c != text and c.lower() not in results]
        row, found = free_name(docs, "row"), free_name(docs, "found")
        known = free_name(docs, "levels")
        docs = docs.select(*[f"`{c}`" for c in kept], F.col(text)).withColumns(
            {row: F.monotonically_increasing_id(), known: F.lit(None).cast("binary")}
        )
        pieces = [spark.sparkContext.broadcast(piece) for piece in self.pieces(min(most, PIECE_BYTES))]
        turn = max(1, most // PIECE_BYTES)
        while len(pieces) > turn:
            docs = cut_lineage(docs.withColumn(known, _levels_udf(pieces[:turn], self.order)(text, known)))
            pieces = pieces[turn:]
        least, words, counts = self.common_words()
        measure = self._measure_udf(pieces, spark.sparkContext.broadcast((words, counts)))
        scored = cut_lineage(docs.withColumn(found, measure(text, known)).drop(text, known))

        def of(name: str) -> Column:
            return F.col(f"{found}.{name}")

        others = scored.select(F.col(row).alias("row"), F.explode(of("others")).alias("word"))
        rare = others.join(self.counts.where(F.col("n") < least), "word", "left").groupBy("row").agg(
            F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("logs")
        )
        rare = rare.select(F.col("row").alias(row), F.struct("known", "logs").alias(known))
        base = of("logs") + F.coalesce(F.col(f"{known}.logs"), F.lit(0.0)) - of("n_tokens") * math.log10(self.weight)
        return scored.join(rare, row, "left").select(
            *[f"`{c}`" for c in kept],
            of("n_tokens").alias("n_tokens"),
            (of("known") + F.coalesce(F.col(f"{known}.known"), F.lit(0))).alias("n_known"),
            base.alias("base_score"),
            of("score").alias("score"),
        )

    def _measure_udf(self, last_pieces: list, common):
        order, weight = self.order, self.weight
        by_level = _count_of_levels()

        def log_probability(levels: np.ndarray) -> float:
            counts = by_level[levels]
            chance = (counts[0, 1:] + UNSEEN) / weight
            for longer, history in zip(counts[1:], counts):
                history = history[:-1]
                share = np.minimum(longer[1:], history) / np.maximum(history, 1)
                chance = np.where(history > 0, TRUST * share + (1 - TRUST) * chance, chance)
            return float(np.log10(chance).sum())

        @F.pandas_udf("n_tokens long, known long, logs double, others array<long>, score double")
        def measure(texts: pd.Series, known: pd.Series) -> pd.DataFrame:
            words, counts = common.value
            rows = []
            for hashes, numbers, levels in _find_levels(texts, known, last_pieces, order):
                hashes = hashes.view(np.int64)
                places = np.searchsorted(words[:-1], hashes)
                is_common = words[places] == hashes if len(words) else np.zeros(len(hashes), bool)
                logs = np.log10(counts[places] + UNSEEN) if len(words) else np.zeros(len(hashes))
                for own, own_levels in zip(numbers, levels):
                    own = own[1:]
                    found = is_common[own]
                    usual = own[found]
                    score = log_probability(own_levels)
                    rows.append((len(own), len(usual), logs[usual].sum(), hashes[own[~found]], score))
            return pd.DataFrame(rows, columns=["n_tokens", "known", "logs", "others", "score"])

        return measure


def learn(texts: DataFrame, text: str = "text", order: int = ORDER) -> LanguageModel:
    """A model of all words of ``texts``.  Null texts count as empty ones; no
    texts at all give a model that expects nothing."""
    spark = texts.sparkSession
    texts = texts.select(F.col(text).alias("text"))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in text_slices(batch["text"]):
                numbers, _, hashes = _join_texts(batch["text"].iloc[some])
                yield pd.DataFrame({"word": hashes.view(np.int64), "n": np.bincount(numbers[1:], minlength=len(hashes))})

    words = texts.mapInPandas(count_words, "word long, n long").where("n > 0")
    counts = cut_lineage(words.groupBy("word").agg(F.sum("n").alias("n")))
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(tokens * order / PART_RUNS))

    def count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for some in text_slices(batch["text"]):
                for runs, within in _runs(*_join_texts(batch["text"].iloc[some]), order):
                    found.append(runs[1:][within[1:]])
            if found:
                yield packed_counts(np.concatenate(found), parts)

    packed = texts.mapInPandas(count_runs, PACKED_COUNTS)
    built = packed.groupBy("part").applyInPandas(_build_part, "part int, bits binary")
    return LanguageModel(order, tokens, distinct, counts, parts, cut_lineage(built))
