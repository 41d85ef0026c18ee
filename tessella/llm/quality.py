"""Text quality learnt without labels.

Several simple heuristics each vote on a document: good, poor or no opinion.
Expectation-maximisation over how often each combination of votes occurs
estimates how reliable every heuristic is, and with it the chance that a
combination means a good document.  These chances then train a linear scorer on
hashed word shapes, which judges every document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessella.llm.spots import ANCHORS

GOOD, POOR, NO_OPINION = "g", "p", "-"
# Each heuristic looks at one share of a text's words.  Up to the first value it
# votes for the document, from the second against it; with no first value it can
# only object.
HEURISTICS = {
    "shouted": (None, 0.3),
    "with exclamation marks": (None, 0.2),
    "with odd symbols": (None, 0.2),
    "said twice in a row": (None, 0.15),
    "not common": (0.9, 0.97),
    "not plain": (0.2, 0.4),
    "said before": (0.55, 0.6),
    "said before after the same word": (0.3, 0.5),
}
# The share of good documents that a heuristic may object to.
FALSE_OBJECTIONS = 0.01
_SYMBOLS = re.compile(r"\S*[#$%&*@^~|<>{}\\=_]\S*")
_PLAIN = re.compile(r"(?<!\S)[^\W\d_]+[.,;:?]?(?!\S)")

TERMS = 1024
# Documents that the scorer is trained on at most.
TRAINING_DOCUMENTS = 10_000


def word_shares(text: str) -> list[float]:
    """The share of a text's words that each of ``HEURISTICS`` looks at."""
    words = text.split()
    n = len(words)
    return [
        sum(map(str.isupper, words)) / n,
        text.count("!") / n,
        len(_SYMBOLS.findall(text)) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - sum(map(ANCHORS.__contains__, words)) / n,
        1 - len(_PLAIN.findall(text)) / n,
        1 - len(set(words)) / n,
        1 - (len(set(zip(words, words[1:]))) + 1) / n,
    ]


def votes(text: str | None) -> str:
    """One character per heuristic.  All object to a text without words."""
    if not text or not text.strip():
        return POOR * len(HEURISTICS)
    return "".join(
        POOR if share >= poor else GOOD if good is not None and share <= good else NO_OPINION
        for share, (good, poor) in zip(word_shares(text), HEURISTICS.values())
    )


@dataclass
class VoteModel:
    """``good``: the share of good documents.  ``given``: for each heuristic and
    class (good, poor), how often it votes good, poor or not at all."""

    good: float
    given: np.ndarray

    def chance_good(self, patterns: list[str]) -> np.ndarray:
        seen = _codes(patterns)
        logs = np.log([self.good, 1 - self.good]) + np.log(
            self.given[np.arange(seen.shape[1]), :, seen]
        ).sum(axis=1)
        return 1 / (1 + np.exp(np.clip(logs[:, 1] - logs[:, 0], -500, 500)))

    def accuracy(self) -> np.ndarray:
        """How often each heuristic is right when it votes."""
        right = self.good * self.given[:, 0, 0] + (1 - self.good) * self.given[:, 1, 1]
        return right / (right + self.good * self.given[:, 0, 1] + (1 - self.good) * self.given[:, 1, 0])


def _codes(patterns: list[str]) -> np.ndarray:
    return np.array([[(GOOD + POOR + NO_OPINION).index(v) for v in p] for p in patterns])


def estimate_votes(counts: dict[str, int], rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over the counts of vote patterns.

    It begins with the guess that an objection is right more often than not.
    The heuristics are made to object to hardly any good document, so that rate
    is held to ``FALSE_OBJECTIONS``: otherwise a fault that comes alone would
    pass for a kind of good document, as most heuristics see nothing wrong in it.
    """
    patterns, weights = list(counts), np.array(list(counts.values()), float)
    seen = _codes(patterns)
    good = np.array([0.2 if POOR in p else 0.9 for p in patterns])
    for _ in range(rounds):
        share = np.stack([good, 1 - good]) * weights
        given = np.stack([(share @ (seen == v) + 0.5).T for v in range(3)], axis=-1)
        given /= given.sum(axis=-1, keepdims=True)
        given[:, 0, 1] = np.minimum(given[:, 0, 1], FALSE_OBJECTIONS)
        model = VoteModel(
            float((share[0].sum() + 0.5) / (weights.sum() + 1)), given / given.sum(axis=-1, keepdims=True)
        )
        good = model.chance_good(patterns)
    return model


@lru_cache(maxsize=100_000)
def _term(word: str) -> int:
    """The hashed shape of a word: case, digits and symbols without lengths."""
    shape = re.sub(r"[^\W\d_]+", lambda m: "X" if m[0].isupper() else "x", word)
    return 1 + zlib.crc32(re.sub(r"\d+", "9", shape).encode("utf-8", "surrogatepass")) % (TERMS - 1)


def term_shares(text: str | None) -> np.ndarray:
    """How often each hashed shape occurs among a text's words; the first place
    is for words that repeat the one before."""
    words = (text or "").split()
    shares = np.bincount(list(map(_term, words)), minlength=TERMS).astype(np.float32)
    shares[0] = sum(map(eq, words, words[1:]))
    return shares / max(len(words), 1)


@dataclass
class Scorer:
    weights: np.ndarray
    bias: float
    votes: VoteModel

    def score(self, text: Column) -> Column:
        """The chance, from 0 to 1, that a text is good; 0 for one without words."""
        weights, bias = self.weights, self.bias

        @F.pandas_udf("double")
        def chance(texts: pd.Series) -> pd.Series:
            values = [
                1 / (1 + np.exp(-np.clip(bias + float(term_shares(t) @ weights), -50, 50))) if t and t.strip() else 0.0
                for t in texts
            ]
            return pd.Series(values, dtype="float64")

        return chance(text)


@F.pandas_udf(StringType())
def _votes(texts: pd.Series) -> pd.Series:
    return texts.map(votes)


def sample_texts(docs: DataFrame, most: int) -> DataFrame:
    """The ``text`` of up to ``most`` distinct texts, those with the smallest
    hashes, so that copies count once."""
    hashed = docs.select(F.xxhash64("text").alias("h"), "text")
    last = hashed.select("h").distinct().orderBy("h").limit(most).agg(F.max("h")).first()[0]
    return hashed.where(F.col("h") <= F.lit(last)).groupBy("h").agg(F.first("text").alias("text")).orderBy("h")


def train(docs: DataFrame, sample: int = TRAINING_DOCUMENTS) -> Scorer | None:
    """A scorer for ``docs``; None for an empty table.

    The votes of all documents count.  The linear scorer is fitted on the
    ``sample`` distinct texts with the smallest hashes.
    """
    # At most 3^8 vote patterns.
    counted = docs.select(_votes("text").alias("votes")).groupBy("votes").count().collect()
    if not counted:
        return None
    model = estimate_votes({r["votes"]: r["count"] for r in counted})
    rows = sample_texts(docs, sample)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares = [term_shares(t).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"votes": batch["text"].map(votes), "shares": shares})

    seen = rows.mapInPandas(describe, "votes string, shares binary").toPandas()
    x = np.frombuffer(b"".join(map(bytes, seen["shares"])), np.float32).reshape(-1, TERMS)
    weights, bias = fit_linear(x, model.chance_good(seen["votes"].tolist()))
    return Scorer(weights, bias, model)


def fit_linear(x: np.ndarray, target: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets by Adam over all rows."""
    used = np.flatnonzero(x.any(axis=0))
    rows = np.column_stack([np.ones(len(x), np.float32), x[:, used]])
    target = target.astype(np.float32)
    theta, first, second = np.zeros((3, rows.shape[1]), np.float32)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(rows @ theta, -50, 50))) - target
        slope = error @ rows / len(rows) + 1e-6 * theta
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        theta = theta - 0.5 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(x.shape[1])
    weights[used] = theta[1:]
    return weights, float(theta[0])


def score_documents(docs: DataFrame, sample: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``docs`` with ``quality``, the chance that the text is good.  Null and
    blank texts score 0; repeated rows score alike."""
    scorer = train(docs, sample)
    quality = scorer.score(F.col("text")) if scorer else F.lit(None).cast("double")
    return docs.withColumn("quality", quality)


def keep_good(docs: DataFrame, least: float = 0.5, sample: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The rows of ``docs`` whose text is at least ``least`` likely to be good."""
    scorer = train(docs, sample)
    return docs.where(scorer.score(F.col("text")) >= least) if scorer else docs
