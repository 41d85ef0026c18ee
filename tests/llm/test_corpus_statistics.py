"""Language model, phrases and whitening against brute-force versions, on small
tables with nulls, empty texts, ties and repeated rows.  All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessella.llm import language, phrases, whitening

DOCS = "doc_id long, lang string, text string, row string, score string"
CAPITALS = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    usual = ["the", "of", "New York", "new york city", "in", "Über", "a b", "x,y", "and then", ".", "No.", "\t"]

    def text() -> str:
        return " ".join(rng.choice(usual) if rng.random() < 0.7 else f"w{rng.randrange(300)}" for _ in range(rng.randrange(120)))

    rows = [(i, rng.choice(["en", "de", None]), text(), "clash", None) for i in range(300)]
    rows += [(300, "en", None, None, None), (301, "en", "", None, None), (302, "xx", "  \n ", None, None)]
    rows += [(303, "en", rows[0][2] * 200, None, None), rows[5], rows[5], (None, None, "the end", None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def tokens(text):
    return re.findall("[^\x20\x09-\x0d]+", (text or "").translate(CAPITALS)) + [""]


def expected_score(words, runs, total, distinct, order):
    """The probability by exact counts rounded to the filter's levels."""
    by_level = language._count_of_levels()

    def count(run):
        return float(by_level[language.level_of(runs[run])])

    result, words = 0.0, ["", *words]
    for i in range(1, len(words)):
        chance = (count((words[i],)) + 0.1) / (total + 0.1 * (distinct + 1))
        for k in range(1, min(order, i + 1)):
            history = count(tuple(words[i - k : i]))
            if history:
                share = min(count(tuple(words[i - k : i + 1])), history) / history
                chance = language.TRUST * share + (1 - language.TRUST) * chance
        result += math.log10(chance)
    return result


@pytest.mark.parametrize("order", [2, 3])
def test_text_scores_equal_brute_force(docs, monkeypatch, order):
    training = docs.where("doc_id % 4 > 0")
    known, runs = Counter(), Counter()
    for row in training.collect():
        own = tokens(row.text)
        known.update(own)
        for k in range(1, order + 1):
            begun = own if k == 1 else ["", *own]
            runs.update(tuple(begun[i : i + k]) for i in range(len(begun) - k + 1))
    total, distinct = sum(known.values()), len(known)
    monkeypatch.setattr(language, "COMMON_WORDS", 20)
    model = language.learn(training, order=order)
    assert (model.tokens, model.distinct) == (total, distinct)
    texts = {r.doc_id: r.text for r in docs.collect()}
    # A small limit takes the filter over the texts in many turns.
    scored = model.score(docs, most=5000).collect()
    assert len(scored) == docs.count()
    assert scored[0].row is None or scored[0].row == "clash"
    differences = []
    for row in scored:
        own = tokens(texts[row.doc_id])
        base = sum(math.log10((known[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in known for w in own))
        assert row.base_score == pytest.approx(base, rel=1e-9)
        differences.append(abs(row.score / expected_score(own, runs, total, distinct, order) - 1))
    # Now and then the filter takes a missing run for one that occurs once.
    assert np.mean(differences) < 0.01


def test_a_model_of_no_texts_scores_them_all_the_same(docs):
    empty = docs.where("false")
    model = language.learn(empty)
    assert {r.score for r in model.score(docs).collect()} == {0.0}
    assert model.score(empty).count() == 0


def expected_phrases(rows, least, best):
    counts, total = {}, Counter()
    for language_name, text in rows:
        own = counts.setdefault(language_name or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            words = re.findall("[^ \t]+", piece)
            total[language_name or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for name, own in counts.items():
        usual = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        ranked = []
        for p, a in usual.items():
            if any(b >= a and len(q) > len(p) and p in [q[i : i + len(p)] for i in range(5)] for q, b in usual.items()):
                continue
            cuts = [(1000 * a * total[name] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            found.append((name, rank, phrase.decode(), -a, left, right, total[name], -score))
    return sorted(found)


@pytest.mark.parametrize("least, best", [(3, 2000), (20, 7)])
def test_phrases_equal_brute_force(docs, least, best):
    found = phrases.collocations(docs, least, best)
    expected = expected_phrases([(r.lang, r.text) for r in docs.collect()], least, best)
    assert len(expected) > 10
    assert sorted(map(tuple, found.collect())) == expected
    assert phrases.collocations(docs.where("false")).count() == 0


def test_products_pass_64_bits(spark):
    a = F.lit(3_000_000_000_000)
    row = spark.range(1).select(phrases._times(a * 1000, a).alias("over"), phrases._times(a, a).alias("under"))
    assert row.selectExpr("over div under").head()[0] == 1000


def test_whitened_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))
    vectors[:50] = vectors[50:100]
    odd = [None, [], [1.0] * 5, [None] + [0.0] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5]
    rows = [(i, v, "clash") for i, v in enumerate([*vectors.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(3)
    found = whitening.whiten(table, components=4).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 400 * 4 and set(found["n"]) == {350}

    whole = np.floor(vectors * 64).astype(int) + 1_000_000
    distinct = np.unique(whole, axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = ((whole - distinct.mean(axis=0)) @ directions / np.sqrt(variances))[:, :-5:-1]
    np.testing.assert_allclose(np.abs(found["whitened"].to_numpy().reshape(-1, 4)), np.abs(expected), atol=1e-8)
    np.testing.assert_allclose(found["explained"][:4], variances[:-5:-1] / variances.sum(), rtol=1e-9)
    deviations = ((350 * whole - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert found["deviation"].tolist() == deviations.repeat(4).tolist()
    assert found["identity_error"].max() < 1e-9


def test_vectors_without_variance_and_very_large_ones(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    # The second dimension doesn't vary, so there is one axis.
    far = spark.createDataFrame([(1, [1e12, 3.0]), (2, [-1e12, 3.0]), (3, [0.0, 3.0])], schema)
    found = {r.vec_id: r for r in whitening.whiten(far).collect()}
    assert len(found) == 3 and abs(found[1].whitened) == pytest.approx(math.sqrt(1.5)) and found[3].deviation == 0
    assert found[1].deviation is None
