"""Toxicity by a factorization machine over hashed terms.

Besides a weight, every term has a short vector, and each pair of terms in a
text adds the product of their vectors.  So an insult counts for more beside
the mention of a group than the two do apart.  Terms are words and their
beginnings, which inflected forms share.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
FACTORS = 4
# Labelled documents that the model is trained on at most, half of them toxic
# where there are enough.
TRAINING_DOCUMENTS = 6_000
# Slots that all terms are hashed into, which bounds the model's size.
SLOTS = 1 << 18
# A weight or vector stays 0 while the errors it could mend, given all others, are
# within so many standard deviations of chance.
PENALTY = 3.0
# First steps of the training.
WEIGHT_RATE, VECTOR_RATE = 0.2, 0.1
REMEMBERED_WORDS = 200_000


def word_terms(word: str) -> list[int]:
    """The slots of a word and its beginnings."""
    parts = [word, *(f"{word[:k]}-" for k in BEGINNINGS if len(word) >= k)]
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) % SLOTS for p in parts]


def text_terms(text: str | None) -> np.ndarray:
    """The distinct hashed terms of a text."""
    words = set(_WORDS.findall((text or "").lower()))
    return np.array(sorted({t for w in words for t in word_terms(w)}), np.uint32)


@dataclass
class FactorizationMachine:
    """``terms`` in ascending order with a weight and a vector each."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, places: np.ndarray) -> float:
        """The score before squashing of a text that has the terms at ``places``."""
        v = self.vectors[places]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        return self.bias + float(self.weights[places].sum()) + pairs

    def score(self, text: Column) -> Column:
        """The chance, from 0 to 1, that a text is toxic.  A text without known
        terms, such as an empty or null one, gets the share of toxic texts."""
        place = np.full(SLOTS, -1, np.int32)
        place[self.terms] = np.arange(len(self.terms))
        known: dict[str, tuple[int, ...]] = {}

        def places(word: str) -> tuple[int, ...]:
            if word not in known:
                known[word] = tuple(p for p in place[word_terms(word)].tolist() if p >= 0)
            return known[word]

        @F.pandas_udf("double")
        def chance(texts: pd.Series) -> pd.Series:
            values = []
            for text in texts:
                words = set(_WORDS.findall((text or "").lower()))
                found = sorted(set().union(*map(places, words)))
                values.append(1 / (1 + np.exp(-np.clip(self.margin(np.array(found, int)), -50, 50))))
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
            return pd.Series(values, dtype="float64")

        return chance(text)


def fit(texts: list[np.ndarray], toxic: np.ndarray, toxic_share: float, passes: int = 20, seed: int = 3) -> FactorizationMachine:
    """Trains on all terms of the texts by dual averaging with AdaGrad's steps on
    the log loss.  The model holds what the penalty leaves.  ``toxic_share`` is that of all texts,
    which the sample need not have."""
    terms = np.unique(np.concatenate(texts)) if texts else np.empty(0, np.uint32)
    random = np.random.default_rng(seed)
    weights, vectors = np.zeros(len(terms)), np.zeros((len(terms), FACTORS))
    share = np.clip(toxic.mean() if len(toxic) else 0.5, 0.01, 0.99)
    bias = start = float(np.log(share / (1 - share)))
    slopes_w, slopes_v, steps = np.zeros(len(terms)), np.zeros(vectors.shape), 0
    past_w, past_v, past_b = np.full(len(terms), 1e-2), np.full(vectors.shape, 1e-2), 1e-2
    texts_with = np.bincount(np.searchsorted(terms, np.concatenate(texts)), minlength=len(terms)) if texts else 0
    penalty = PENALTY * 0.5 * np.sqrt(texts_with) / max(len(texts), 1)
    batches = []
    for some in np.array_split(random.permutation(len(texts)), max(1, len(texts) // 64)) if len(terms) else []:
        own, at = np.unique(np.concatenate([texts[i] for i in some]), return_inverse=True)
        doc = np.repeat(np.arange(len(some)), [len(texts[i]) for i in some])
        batches.append((np.searchsorted(terms, own), at, doc, toxic[some]))
    for turn in range(passes):
        # First the weights.  Then those that matter are freed of the penalty and get
        # vectors, beside which all other terms may come to matter.
        paired = turn - passes // 2
        if paired == 0:
            matter = weights != 0
            begun = np.where(matter[:, None], random.normal(0, 0.3, vectors.shape), 0)
            vectors = begun.copy()
        for k in random.permutation(len(batches)):
            own, at, doc, label = batches[k]
            w, v = weights[own], vectors[own]
            sums = np.column_stack([np.bincount(doc, f[at], len(label)) for f in v.T])
            squares = np.bincount(doc, (v**2).sum(axis=1)[at], len(label))
            margin = bias + np.bincount(doc, w[at], len(label)) + 0.5 * ((sums**2).sum(axis=1) - squares)
            error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - label) / len(label)
            total = np.bincount(at, error[doc], len(own))
            pulls = np.column_stack([np.bincount(at, (error * f)[doc], len(own)) for f in sums.T])
            past_b += error.sum() ** 2
            past_w[own] += total**2
            if paired < 0:
                steps += 1
                slopes_w[own] += total
                clear = np.maximum(np.abs(slopes_w[own]) - penalty[own] * steps, 0)
                weights[own] = -WEIGHT_RATE * np.sign(slopes_w[own]) * clear / np.sqrt(past_w[own])
            else:
                weights[own] -= matter[own] * WEIGHT_RATE * total / np.sqrt(past_w[own])
                slope_v = pulls - total[:, None] * v
                slopes_v[own] += slope_v
                past_v[own] += slope_v**2
                chance = PENALTY * np.sqrt((paired + 1) * past_v[own])
                clear = np.maximum(np.abs(slopes_v[own]) - chance, 0)
                vectors[own] = begun[own] - VECTOR_RATE * np.sign(slopes_v[own]) * clear / np.sqrt(past_v[own])
            bias -= 0.2 * error.sum() / np.sqrt(past_b)
    told = (weights != 0) | vectors.any(axis=1)
    terms, weights, vectors = terms[told], weights[told], vectors[told]
    real = np.clip(toxic_share, 1e-4, 1 - 1e-4)
    return FactorizationMachine(terms, float(bias - start + np.log(real / (1 - real))), weights, vectors)


def train(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> FactorizationMachine:
    """A model of ``labels(doc_id, toxic)`` for the texts of ``docs``.

    Rows without a label, doc_id or document are left out.  A doc_id labelled
    twice counts as toxic if any of its labels says so.
    """
    marked = (
        labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    toxic = marked.where("toxic = 1").orderBy(order, "doc_id").limit(sample // 2)
    chosen = toxic.unionByName(
        marked.where("toxic = 0").orderBy(order, "doc_id").limit(sample - min(sample // 2, sizes.get(1, 0)))
    )

    @F.pandas_udf("binary")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_terms(t).tobytes())

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", "toxic", terms("text").alias("terms")).dropDuplicates(["doc_id"]).toPandas()
    rows = rows.sort_values("doc_id")
    found = [np.frombuffer(bytes(t), np.uint32) for t in rows["terms"]]
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    return fit(found, rows["toxic"].to_numpy(float), share)


def drop_toxic(docs: DataFrame, labels: DataFrame, from_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score under ``from_score``."""
    return docs.where(train(docs, labels).score(F.col("text")) < from_score)
