"""Removal of lines that repeat, exactly or but for a few words.

Lines are compared without surrounding blanks and case.  Two lines are near if
they are equal but for some replaced words anywhere, or but for one stretch of
words that has become another, shorter or longer one.  How many words may change
is a parameter; a line must have five words for each.  Lines of few words, such as
those of scripts without blanks, are near if they are one character apart.  Of a
line and its repeats over the whole corpus the earliest stays, by doc_id and then
line number.

Near lines are found without comparing pairs: a line is joined by hashes of what
is left of it without the words that may have changed, and all lines that share
such a hash are near each other.

Only lines that can have a near line emit these variants: if a line is cut into
one more part than words may change, one part stays untouched, so a line whose
parts occur in no other line is left alone.  This holds back nearly all lines and
loses none.
"""

from __future__ import annotations

from itertools import chain, combinations, groupby
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType

from tessella.llm.columns import free_name
from tessella.session import cut_lineage, sized_broadcast

# Lines under this many characters must be equal to count as repeats: in a
# short line one character makes another word.
NEAR_MIN_CHARS = 20
# Words that may differ between a line and its repeat, and how many words a line
# must have for each of them.
CHANGED_WORDS = 2
WORDS_PER_CHANGE = 5
# From two changes on, words cover what one character can do: it may join two words.
CHARACTERS_UP_TO_WORDS = 2 * WORDS_PER_CHANGE
# An odd multiplier, so that it has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
# Odd too: what a changed word counts as, and the factor of the words after a stretch.
CHANGED, AFTER = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xC2B2AE3D27D4EB4F)


def _lines(docs: DataFrame) -> DataFrame:
    """``place(doc_id, line_no), line`` for every line that isn't blank."""
    return (
        docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select(F.struct("doc_id", "line_no").alias("place"), F.lower(F.trim("line")).alias("line"))
        .where("line <> ''")
    )


def _name(line: Column) -> Column:
    """128 bits that stand for a line."""
    return F.struct(F.xxhash64(line), F.xxhash64(line, F.lit(1)))


def _words(line: Column) -> Column:
    return F.split(line, " +")


def _part_keys(words: Column, changed: int) -> Column:
    """Hashes of the parts of which near lines share one.  If a stretch changed
    its length, that is the first or last part, whose size follows from the
    longer line, which has up to ``changed`` words more than this one."""
    size = F.size(words)
    first_size = F.floor(size / (changed + 1)).cast("int")
    keys = []
    for part in (first_size, F.floor((size + changed) / (changed + 1)).cast("int")):
        keys += [
            F.xxhash64(F.lit("first"), part, F.slice(words, F.lit(1), part)),
            F.xxhash64(F.lit("last"), part, F.slice(words, size - part + 1, part)),
        ]
    inner = size - 2 * first_size
    for k in range(changed - 1):
        begin, end = (F.floor(inner * i / (changed - 1)).cast("int") for i in (k, k + 1))
        keys.append(F.xxhash64(F.lit(k), size, F.slice(words, first_size + begin + 1, end - begin)))
    return F.array_distinct(F.array(*keys))


def _half_keys(line: Column) -> Column:
    """Hashes of the halves that a line one edit apart would share.  The halves
    are those of the longer of the two lines, which has as many characters as
    this one or one more."""
    size = F.length(line)
    keys = []
    for longer in (size, size + 1):
        half = F.floor(longer / 2).cast("int")
        keys += [
            F.xxhash64(longer, F.lit("first"), F.substring(line, 1, half)),
            F.xxhash64(longer, F.lit("last"), F.right(line, longer - half)),
        ]
    return F.array(*keys)


def _shared_keys(line: Column, words: Column, changed: int) -> Column:
    """Hashes of which a line shares at least one with every line near it."""
    none = F.array().cast("array<long>")
    by_words = (F.size(words) >= WORDS_PER_CHANGE) & (F.length(line) >= NEAR_MIN_CHARS) & F.lit(changed > 0)
    return F.concat(
        F.when(by_words, _part_keys(words, max(changed, 1))).otherwise(none),
        F.when(_by_characters(line, words, changed), _half_keys(line)).otherwise(none),
    )


def _by_characters(line: Column, words: Column, changed: int) -> Column:
    """Whether a line is compared by characters."""
    return (F.length(line) >= NEAR_MIN_CHARS - 1) & ((F.size(words) <= CHARACTERS_UP_TO_WORDS) | F.lit(changed < 2))


def deletion_variants(line: str) -> np.ndarray:
    """Hashes of the line itself and then of it without its first, second ...
    character.  The hash of characters c0, c1 ... is the sum of ci * BASE^i, so
    that all variants take one pass."""
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.full(len(codes), BASE, np.uint64))
    terms = codes * powers
    before = np.cumsum(terms) - terms
    whole = terms.sum(keepdims=True)
    after = whole - before - terms
    inverse = np.uint64(pow(BASE, -1, 1 << 64))
    return np.concatenate([whole, before + after * inverse]).view(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def _variants(lines: pd.Series) -> pd.Series:
    return lines.map(deletion_variants)


def near_repeats(lines: DataFrame) -> DataFrame:
    """The ``place`` of every line that has an earlier line one edit away.

    ``lines(place, line)`` holds distinct lines with their first place.  Lines
    that are equal but for the character at one spot, or for one character more,
    differ in that character alone, so no variant has more lines than there are
    characters for its spots.
    """
    variants = lines.select("place.*", F.posexplode(_variants("line")).alias("spot", "variant"))
    own = F.struct("doc_id", "line_no")
    same_cut = Window.partitionBy("variant", "spot")
    same_rest = Window.partitionBy("variant")
    near = (
        variants.withColumns(
            {
                # One character less, or one more.
                "whole": F.min(F.when(F.col("spot") == 0, own)).over(same_rest),
                "cut": F.min(F.when(F.col("spot") > 0, own)).over(same_rest),
            }
        )
        # One character replaced.
        .withColumn("replaced", F.min(own).over(same_cut))
        .select(
            own.alias("place"),
            F.explode(
                F.array(F.when(F.col("spot") > 0, F.col("whole")).otherwise(F.col("cut")), "replaced")
            ).alias("other"),
        )
        .where("other < place")
        .distinct()
    )
    others = lines.select(F.col("place").alias("other"), F.col("line").alias("other_line"))
    return (
        near.join(lines, "place")
        .join(others, "other")
        .where(F.levenshtein("line", "other_line", 1).between(0, 1))
        .select("place")
        .distinct()
    )


def may_change(size: int, changed: int) -> int:
    """How many words may change in a line of ``size`` words."""
    return min(changed, size // WORDS_PER_CHANGE)


def stretch_variants(words: np.ndarray, changed: int) -> np.ndarray:
    """Hashes of a line, given as hashes of its words, without each stretch of up
    to as many words as may change.  The gap's place counts, also where nothing
    is left out."""
    codes, size = words.view(np.uint64), len(words)
    powers = np.cumprod(np.full(size, BASE, np.uint64))
    zero = np.zeros(1, np.uint64)
    before = np.concatenate([zero, np.cumsum(codes * powers)])
    after = np.concatenate([np.cumsum((codes * powers[::-1])[::-1])[::-1], zero]) * AFTER
    left_out = range(may_change(size, changed) + 1)
    return np.concatenate([before[: size + 1 - n] + after[n:] for n in left_out]).view(np.int64)


def _changes(words: np.ndarray) -> tuple[np.uint64, np.ndarray]:
    """The hash of a line, and what each word adds to it by being changed."""
    codes = words.view(np.uint64)
    powers = np.cumprod(np.full(len(words), BASE, np.uint64))
    return (codes * powers).sum(), (CHANGED - codes) * powers


def _stretches(size: int, changed: int) -> tuple[int, list[tuple[int, ...]]]:
    """The length of the stretches that a line of ``size`` words is cut into, and
    every choice of stretches that can hold all changed words."""
    length = isqrt(max(size - 1, 0)) + 1
    count, most = -(-size // length), may_change(size, changed)
    return length, [c for n in range(1, most + 1) for c in combinations(range(count), n)] if most > 1 else []


def scattered_rests(words: np.ndarray, changed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every choice of stretches, hashes of the line without them and of the
    first and the last of them."""
    whole, change = _changes(words)
    length, choices = _stretches(len(words), changed)
    if not choices:
        return (np.empty(0, np.int64),) * 3
    own = np.add.reduceat(change, np.arange(0, len(words), length))
    rests = [whole + own[list(some)].sum(axis=1) for _, some in groupby(choices, len)]
    first, last = own[[c[0] for c in choices]], own[[c[-1] for c in choices]]
    return np.concatenate(rests).view(np.int64), first.view(np.int64), last.view(np.int64)


def scattered_variants(words: np.ndarray, chosen: np.ndarray, changed: int) -> np.ndarray:
    """Hashes of a line with two or more words changed, for all words that lie in
    the stretches of one of the ``chosen`` choices and leave none of them out."""
    whole, change = _changes(words)
    length, choices = _stretches(len(words), changed)
    found = [np.empty(0, np.uint64)]
    for choice in (choices[k] for k in chosen):
        places = list(chain.from_iterable(range(c * length, min((c + 1) * length, len(words))) for c in choice))
        for n in range(max(2, len(choice)), may_change(len(words), changed) + 1):
            if n <= len(places):
                some = np.array(list(combinations(places, n)))
                some = some[(np.diff(some // length, axis=1) > 0).sum(axis=1) + 1 == len(choice)]
                found.append(whole + change[some].sum(axis=1))
    return np.concatenate(found).view(np.int64)


def are_near(one: np.ndarray, other: np.ndarray, changed: int) -> bool:
    """Whether two lines, given as hashes of their words, are near."""
    short, long = sorted((one, other), key=len)
    most = may_change(len(long), changed)
    if len(long) - len(short) > most:
        return False
    if len(long) == len(short) and np.count_nonzero(one != other) <= most:
        return True
    same = short == long[: len(short)]
    before = len(short) if same.all() else int(np.argmin(same))
    same = short[::-1] == long[::-1][: len(short)]
    after = len(short) if same.all() else int(np.argmin(same))
    return before + after >= len(long) - most


def near_repeats_by_words(lines: DataFrame, changed: int) -> DataFrame:
    """The ``place`` of every line that has an earlier line near it.

    ``lines(place, words)`` holds distinct lines with their first place and the
    hashes of their words.  Words changed far apart are looked for only in
    stretches outside of which another line is equal, so that a line emits about
    as many variants as it has words, not as many as it has pairs of words.
    """

    @F.pandas_udf(ArrayType(LongType()))
    def stretched(words: pd.Series) -> pd.Series:
        return words.map(lambda w: stretch_variants(w, changed))

    @F.pandas_udf("rest array<long>, first array<long>, last array<long>")
    def rests(words: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scattered_rests(w, changed) for w in words], columns=["rest", "first", "last"])

    @F.pandas_udf(ArrayType(LongType()))
    def scattered(words: pd.Series, chosen: pd.Series) -> pd.Series:
        return pd.Series([scattered_variants(w, c, changed) for w, c in zip(words, chosen)], dtype=object)

    @F.pandas_udf(BooleanType())
    def near(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([are_near(a, b, changed) for a, b in zip(one, other)], dtype=bool)

    choices = cut_lineage(
        lines.withColumn("r", rests("words"))
        .select("place", F.posexplode(F.arrays_zip("r.rest", "r.first", "r.last")).alias("choice", "r"))
        .select("place", "choice", "r.*")
    )
    # Elsewhere no two lines differ in all of the chosen stretches.
    shared = (
        choices.groupBy("rest")
        .agg(*(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("first", "last")))
        .where("min_first < max_first and min_last < max_last")
        .select("rest")
    )
    chosen = choices.join(shared, "rest", "left_semi").groupBy("place").agg(F.collect_list("choice").alias("chosen"))
    variants = lines.select("place", F.explode(stretched("words")).alias("variant")).unionByName(
        lines.join(chosen, "place").select("place", F.explode(scattered("words", "chosen")).alias("variant"))
    )
    pairs = (
        variants.withColumn("other", F.min("place").over(Window.partitionBy("variant")))
        .where("other < place")
        .select("place", "other")
        .distinct()
    )
    others = lines.select(F.col("place").alias("other"), F.col("words").alias("other_words"))
    return (
        pairs.join(lines, "place").join(others, "other").where(near("words", "other_words")).select("place").distinct()
    )


def hashed_lines(lines: DataFrame, changed: int) -> DataFrame:
    """``name, place, parts`` of every line: numbers only, of a few hundred bytes at most."""
    return lines.withColumn("words", _words(F.col("line"))).select(
        _name(F.col("line")).alias("name"),
        "place",
        _shared_keys(F.col("line"), F.col("words"), changed).alias("parts"),
    )


def kept_lines(docs: DataFrame, changed_words: int = CHANGED_WORDS) -> DataFrame:
    """``doc_id, kept``: the numbers, from 0, of each document's lines that stay."""
    lines = _lines(docs)
    # The hashes are made first, so that lines and their words aren't held in memory and sorted with them.
    distinct = cut_lineage(
        hashed_lines(lines, changed_words)
        .groupBy("name")
        .agg(F.min("place").alias("place"), F.first("parts").alias("parts"))
    )
    parts = distinct.select("name", F.explode("parts").alias("part"))
    shared = cut_lineage(
        parts.groupBy("part").count().where("count > 1").select("part")
    )
    near = cut_lineage(parts.join(sized_broadcast(shared), "part", "left_semi").select("name").distinct())
    texts = cut_lineage(
        lines.withColumn("name", _name(F.col("line")))
        .join(sized_broadcast(near), "name", "left_semi")
        .groupBy("name")
        .agg(F.min("place").alias("place"), F.first("line").alias("line"))
        .select("place", "line")
    )
    words = _words(F.col("line"))
    repeats = near_repeats(texts.where(_by_characters(F.col("line"), words, changed_words)))
    if changed_words:
        coded = texts.where((F.length("line") >= NEAR_MIN_CHARS) & (F.size(words) >= WORDS_PER_CHANGE)).select(
            "place", F.transform(words, lambda w: F.xxhash64(w)).alias("words")
        )
        repeats = repeats.unionByName(near_repeats_by_words(coded, changed_words)).distinct()
    return (
        distinct.join(sized_broadcast(cut_lineage(repeats)), "place", "left_anti")
        .groupBy(F.col("place.doc_id").alias("doc_id"))
        .agg(F.collect_list("place.line_no").alias("kept"))
    )


@F.pandas_udf(StringType())
def _without_repeats(texts: pd.Series, kept: pd.Series) -> pd.Series:
    def rest(text: str | None, stay: np.ndarray | None) -> str | None:
        if text is None:
            return None
        stay = set() if stay is None else set(stay.tolist())
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i in stay or not x.strip(" "))

    return pd.Series([rest(t, k) for t, k in zip(texts, kept)], dtype=object)


def drop_repeated_lines(docs: DataFrame, changed_words: int = CHANGED_WORDS) -> DataFrame:
    """``docs`` with every repeated line taken out of ``text``, also where up to
    ``changed_words`` words differ; all rows and other columns stay.

    Blank lines stay where they are, unless nothing else is left: such a text
    becomes empty.  A null text stays null.  Repeated rows of a doc_id are one
    document and keep the same lines.

    The numbers of the lines that stay go to the texts while they are few enough
    to broadcast, so that texts are shuffled only in larger corpora.
    """
    doc, stay = free_name(docs, "_doc"), free_name(docs, "_stay")
    kept = cut_lineage(kept_lines(docs, changed_words)).select(F.col("doc_id").alias(doc), F.col("kept").alias(stay))
    joined = docs.join(sized_broadcast(kept), docs["doc_id"].eqNullSafe(F.col(doc)), "left")
    text = F.when(F.col(stay).isNotNull(), _without_repeats("text", stay)).when(
        F.col("text").isNotNull(), F.lit("")
    )
    return joined.withColumn("text", text).select(docs.columns)
