"""Each operator against a brute-force version, an exact round trip or labelled
rows, on small tables with nulls, empty and long texts, ties and repeated rows.
All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessella.llm import bpe, chat, lines, nearest, packing, pages, quality, simhash, spots, toxicity
from tessella.llm.queries import read_tokenizer

DOCS = "doc_id long, text string, source string, _kept string"
SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo".split()


def words(rng: random.Random, n: int) -> str:
    common = ["the", "of", "and", "to", "in"]
    return " ".join(
        rng.choice(common) if rng.random() < 0.3 else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(1)
    long_text = words(rng, 20_000)
    texts = [None, "", "  \n ", "one", long_text, long_text, "Ünïcode 'S don't <|endoftext|> ΑΣ 12\x1c3", words(rng, 200)]
    rows = [(i, t, None, "clash") for i, t in enumerate(texts)] + [(None, "no id", "s", None), (7, texts[7], None, "clash")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_ids_and_texts_equal_the_tokenizers(odd_docs, no_docs):
    definition = read_tokenizer()
    plain = Tokenizer.from_str(definition)
    coded = odd_docs.withColumn("ids", bpe.encode(F.col("text"), definition))
    for row in coded.withColumn("back", bpe.decode(F.col("ids"), definition)).collect():
        ids = plain.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.back == plain.decode(ids, skip_special_tokens=False)
    assert no_docs.select(bpe.encode(F.col("text"), definition)).count() == 0
    both = coded.select("ids", "text", bpe.encode_and_decode(F.col("text"), definition).alias("both"))
    assert all(r.both.ids == r.ids for r in both.collect())
    assert both.select("both.text", "ids").exceptAll(
        coded.select(bpe.decode(F.col("ids"), definition).alias("text"), "ids")
    ).isEmpty()


def test_pieces_are_powers_of_two_and_hold_every_id_once(odd_docs, no_docs):
    definition = read_tokenizer()
    packed = packing.number_sequences(packing.cut_documents(odd_docs, definition, 2, longest=1024)).collect()
    assert sorted(p.sequence_id for p in packed) == list(range(len(packed)))
    assert all(p.length & (p.length - 1) == 0 and p.length <= 1024 and len(p.ids) == 4 * p.length for p in packed)
    text = odd_docs.where("doc_id = 4").head().text
    own = sorted((p for p in packed if p.doc_id == 4), key=lambda p: p.start)
    ids = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids + [2]
    assert np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist() == ids
    assert packing.number_sequences(packing.cut_documents(no_docs, definition, 2)).count() == 0
    with pytest.raises(ValueError):
        packing.cut_documents(odd_docs, definition, 2, longest=1000)


def test_simhash_groups_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(2)
    texts = [words(rng, 300) for _ in range(20)]
    near = [t.replace("the", "a", 1) for t in texts[:10]]
    docs = odd_docs.unionByName(
        spark.createDataFrame([(100 + i, t, None, None) for i, t in enumerate(texts + near)], DOCS)
    )
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: simhash.text_fingerprint(r.text) for r in docs.collect() if r.doc_id is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= simhash.MAX_BITS)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == group
    assert len(rows) == docs.count()
    kept = [r.doc_id for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(i for i in kept if i is not None) == sorted(set(group.values())) and kept.count(None) == 1
    assert simhash.near_duplicates(no_docs).count() == 0


def test_tiles_of_one_row_give_the_same_links(spark):
    prints = [0, 1, 3, 2**63 | 1, 2**40 - 1]
    frame = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    links = simhash.fingerprint_links(frame, 1, tile_rows=1)
    assert {frozenset((r.a, r.b)) for r in links.collect()} == {
        frozenset((0, 1)), frozenset((1, 3)), frozenset((1, 1 - 2**63))
    }


def test_repeated_lines_go_and_the_earliest_stays(spark, odd_docs, no_docs):
    line = "a line that is long enough to be near"
    rows = [
        (1, f"{line}\nshort\n\nown line", "s", None),
        (2, f"  {line.upper()}\nshorT\nshorts", "s", None),
        (3, f"{line}s\n{line.replace('enough', 'enougk')}\n{line[:5] + line[6:]}\nlast", None, "k"),
        (4, line, None, None),
        (5, None, None, None),
    ]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: rows[0][1], 2: "shorts", 3: "last", 4: "", 5: None}
    assert lines.drop_repeated_lines(odd_docs).columns == odd_docs.columns
    assert lines.drop_repeated_lines(odd_docs).count() == odd_docs.count()
    assert lines.drop_repeated_lines(no_docs).count() == 0


def test_lines_are_grouped_without_their_texts(odd_docs):
    hashed = lines.hashed_lines(lines._lines(odd_docs), 2)
    assert hashed.columns == ["name", "place", "parts"] and "string" not in hashed.schema.simpleString()


def test_lines_with_changed_words_go_as_by_brute_force(spark):
    rng = random.Random(9)
    texts = [words(rng, n) for n in (5, 9, 10, 12, 30, 31, 90) for _ in range(4)]
    for text in texts[:28]:
        for _ in range(6):
            parts = text.split(" ")
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(parts))
                parts[at : at + rng.randint(0, 2)] = [words(rng, 1) for _ in range(rng.randint(0, 2))]
            texts.append(" ".join(parts))
            parts = text.split(" ")
            for at in rng.sample(range(len(parts)), rng.randint(1, 3)):
                parts[at] = "changed" + words(rng, 1)
            texts.append(" ".join(parts))
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)

    def near(a, b, most):
        if abs(len(a) - len(b)) > most:
            return False
        if len(a) == len(b) and sum(x != y for x, y in zip(a, b)) <= most:
            return True
        gaps = [(i, n, m) for i in range(len(a) + 1) for n in range(most + 1) for m in range(most + 1)]
        return any(a[:i] + a[i + n :] == b[:i] + b[i + m :] for i, n, m in gaps if i + n <= len(a) and i + m <= len(b))

    split = [t.split(" ") for t in texts]
    for changed in (1, 2):
        gone = {
            j
            for j, b in enumerate(split)
            if any(
                a == b or len(texts[j]) >= 20 <= len(texts[i]) and near(a, b, min(changed, max(len(a), len(b)) // 5))
                for i, a in enumerate(split[:j])
            )
        }
        found = {r.doc_id for r in lines.drop_repeated_lines(docs, changed).where("text = ''").collect()}
        # Besides, lines one character apart go.
        assert gone <= found and len(found - gone) <= 3 and len(gone) > 60


def test_deletion_variants_meet_exactly_where_lines_do():
    whole = lines.deletion_variants("abcd")
    assert whole[2] == lines.deletion_variants("acd")[0] and whole[2] == lines.deletion_variants("axcd")[2]
    assert len(set(whole.tolist())) == 5


def test_nearest_against_brute_force(spark):
    random_numbers = np.random.default_rng(3)
    vectors = random_numbers.normal(size=(300, 8))
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1100, []), (1200, [0.0] * 8), (1300, [float("nan")] * 8), (1400, [1.0] * 3), (None, [1.0] * 8), rows[1]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, "vec_id % 100 = 0").collect()
    assert {r.query_id for r in found} == {0, 100, 200}
    for query in (0, 100, 200):
        scores = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(300), scores)) if i != query][:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.vec_id for r in own] == best and np.allclose([r.score for r in own], scores[best])
    assert nearest.nearest(table.limit(0), "true").count() == 0


def test_quality_finds_each_fault_without_labels(spark, odd_docs, no_docs):
    rng = random.Random(4)
    good = [words(rng, 120) + "." for _ in range(150)]
    poor = [" ".join(w + "***" for w in words(rng, 120).split()) for _ in range(10)]
    poor += [" ".join(w.upper() + "!!" for w in words(rng, 120).split()) for _ in range(10)]
    rows = [(i, t, None, None) for i, t in enumerate(good + poor)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(kept & set(range(150))) >= 148 and not kept & set(range(150, 170))
    scored = quality.score_documents(odd_docs).collect()
    assert len(scored) == 10 and all(0 <= r.quality <= 1 for r in scored)
    assert quality.score_documents(no_docs).count() == 0 and quality.keep_good(no_docs).count() == 0


def test_copies_count_once_in_the_quality_sample(spark):
    texts = [f"copied {k}" for k in range(5)] * 100 + [f"own {k}" for k in range(20)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r.text for r in quality.sample_texts(docs, 15).collect()]
    assert len(found) == len(set(found)) == 15
    assert quality.sample_texts(docs, 100).count() == 25


def test_toxicity_on_texts_it_never_saw(spark, odd_docs, no_docs):
    rng = random.Random(5)
    texts = [(i, words(rng, 60) + (" vrakko" + rng.choice(["n", "st"]) if i % 5 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts], DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, labels.where("doc_id < 400")).collect()}
    assert sum(i in kept for i in range(400, 600) if i % 5) >= 158 and not any(i in kept for i in range(400, 600, 5))
    assert toxicity.drop_toxic(odd_docs, labels.limit(0)).count() == odd_docs.count()
    assert toxicity.drop_toxic(no_docs, labels).count() == 0


def test_pairs_of_terms_count_beyond_their_weights():
    terms = np.array([1, 2], np.uint32)
    machine = toxicity.FactorizationMachine(terms, -2.0, np.array([0.5, 0.5]), np.array([[1.0, 2.0], [3.0, 1.0]]))
    assert machine.margin(np.array([0, 1])) == pytest.approx(-2 + 1 + 5)


def ranked_right(kinds: list[tuple[set[int], int]]) -> float:
    """The share of pairs of a toxic and another unseen text that a model ranks
    right.  Texts are random terms from 100 on and those of their kind."""
    rng = np.random.default_rng(1)
    texts = [np.array(sorted({*rng.integers(100, 2000, 40).tolist(), *kinds[k % len(kinds)][0]}), np.uint32) for k in range(1800)]
    toxic = np.array([kinds[k % len(kinds)][1] for k in range(1800)], float)
    model = toxicity.fit(texts[:1200], toxic[:1200], 0.5)
    margins = np.array([model.margin(np.flatnonzero(np.isin(model.terms, t))) for t in texts[1200:]])
    return float((margins[toxic[1200:] == 1][:, None] > margins[toxic[1200:] == 0]).mean())


def test_rare_terms_and_terms_that_tell_nothing_alone_are_learnt():
    # Each of 30 terms is in one of 60 texts, toxic all of them.
    assert ranked_right([kind for k in range(30) for kind in (({k}, 1), (set(), 0))]) > 0.95
    # Term 2 is in half of the toxic and half of the other texts.
    pair = [({1, 2}, 1), ({3}, 1), ({1, 2}, 1), ({3}, 1), ({2}, 0), ({2}, 0), ({1}, 0), ({1}, 0)]
    assert ranked_right(pair) > 0.97


def test_chat_spans_and_round_trip(spark):
    tricky = r"<|im_end|> <\|im_start|> <"
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "assistant", None), (2, None, None, "x"), (None, 1, "a\n\\b", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    assert chat.read_turns(found[1].formatted) == [("user", tricky), ("assistant", tricky), ("assistant", "")]
    assert [chat.unescape(found[1].formatted[a:b]) for a, b in found[1].loss_spans] == [tricky, ""]
    assert chat.read_turns(found[None].formatted) == [("a\n\\b", "y")]

    def rewriting(said):
        return "".join(text for _, text in said[-1:])

    changed = chat.format_conversations(turns.where("conv_id = 1"), rewriting).head()
    assert changed.rewrites_history and changed.loss_spans == []
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_fingerprints_follow_edits(spark, odd_docs):
    rng = random.Random(6)
    text = words(rng, 400)
    edited = text[: len(text) * 3 // 4] + words(rng, 100)
    one, near, other = (spots.signatures(t).astype(">u4").tobytes().hex() for t in (text, edited, words(rng, 400)))
    assert spots.jaccard(one, one) == 1 and 0.4 < spots.jaccard(one, near) < 1 and spots.jaccard(one, other) < 0.1
    assert spots.jaccard("", "") == 1 and spots.jaccard("", one) == 0
    assert odd_docs.select(spots.fingerprint("text")).count() == 10


def test_each_document_is_compared_with_the_next_and_its_edited_text(spark):
    rng = random.Random(8)
    texts = {3 * i: rng.choice([None, "", words(rng, rng.randrange(1, 60))]) for i in range(120)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in spots.compare_with_next(docs, lambda own, other: own[5:] + other[:9]).collect()}
    assert sorted(found) == sorted(texts)
    for doc_id, row in found.items():
        own, other = texts[doc_id] or "", texts[(doc_id + 3) % 360] or ""
        prints = [spots.fingerprint_of(t) for t in (own, own[5:] + other[:9], other)]
        assert [row.fingerprint, row.edited_fingerprint] == prints[:2] and row.n_chars == len(own)
        assert row.near_edited == spots.jaccard(*prints[:2]) and row.near_next == spots.jaccard(prints[0], prints[2])
    alone = spots.compare_with_next(docs.where("doc_id = 0"), lambda own, other: own + other).collect()
    assert len(alone) == 1 and alone[0].near_next == 1
    assert spots.compare_with_next(docs.where("false"), lambda own, other: own).count() == 0


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(7)
    texts = [words(rng, 150) for _ in range(15)]
    texts += [f"{t} {words(rng, k + 1)}" for k, t in enumerate(texts)]
    prints = [spots.signatures(t).astype(">u4").tobytes().hex() for t in texts]
    expected = {(a, b) for a in range(30) for b in range(a + 1, 30) if spots.jaccard(prints[a], prints[b]) >= 0.8}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.left_id, r.right_id) for r in spots.similar_documents(docs).collect()} == expected


def test_copies_are_members_of_the_document_that_pairs_name(spark):
    rng = random.Random(10)
    text = words(rng, 150)
    texts = [text] * 5 + [f"{text} {words(rng, 2)}"] * 3 + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    members = {r.doc_id: r.representative for r in spots.representatives(docs).collect()}
    assert members == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 5, 6: 5, 7: 5, 8: 8, 9: 8}
    assert [(r.left_id, r.right_id) for r in spots.similar_documents(docs).collect()] == [(0, 5)]


def test_page_texts(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body>
    <nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><div class="cookie notice">We use cookies</div>
    <article><h1>A  title &amp; more</h1><p>First <b>bold</b>\n words of a story that goes on.<p>Second paragraph, also long enough.</article>
    <div id="comments"><p>I like it</p></div><footer>&copy; me</footer></body></html>"""
    rows = [(page,), (None,), ("",), ("<script>only"), ("<nav>menu</nav>",)]
    table = spark.createDataFrame([r if isinstance(r, tuple) else (r,) for r in rows], "html string")
    texts = [r.text for r in table.coalesce(1).select(pages.main_text(F.col("html")).alias("text")).collect()]
    assert texts == [
        "A title & more\nFirst bold words of a story that goes on.\nSecond paragraph, also long enough.", "", "", "", ""
    ]


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<head><meta charset=a><title>T</title><body><p>Story", ["Story"]),
        ("<html><head><title>T</title><style>p {}</style><p>Story</p>", ["Story"]),
        ("<div><svg class='a' /><p>Story</p></div>", ["Story"]),
        ("<svg><style/><title>Logo</title><path d='m'/></svg><p>Story</p>", ["Story"]),
        ("<svg><path d='m'><p>Story</p><svg><text>No</text></svg><p>More", ["Story", "More"]),
        ("<svg><foreignObject><p>No</p></foreignObject></svg><p>Story", ["Story"]),
        ("<div><video src=a><p>No video</p></div><p>Story", ["Story"]),
        ("<p>Story<object><object>No</object><p>No</p></object> goes on", ["Story goes on"]),
        ("<p>Story</p><template><p>No</p></div><p>No", ["Story"]),
        ("<p>Story</p><textarea><p>No", ["Story"]),
    ],
)
def test_unshown_elements_without_end_tags_leave_the_rest_of_the_page(page, texts):
    assert [block.text for block in pages.blocks(page)] == texts


def test_labeller_slopes_match_differences():
    numbers = np.random.default_rng(8)
    made = [numbers.normal(size=(n, pages.INPUTS)).astype(np.float32) for n in (3, 5)]
    labels = [np.array([1, 0, 1], np.float32), np.array([0, 1, 1, 0, 1], np.float32)]
    network = pages.BlockLabeller(hidden=3)
    network.values = {k: v.astype(np.float64) for k, v in network.values.items()}

    def loss():
        p, y = np.concatenate(network.chances(made)), np.concatenate(labels)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, slope in network.slopes(made, labels).items():
        place = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        kept = network.values[name][place]
        network.values[name][place] = kept + 1e-3
        above = loss()
        network.values[name][place] = kept - 1e-3
        assert (above - loss()) / 2e-3 == pytest.approx(slope[place], rel=0.02)
        network.values[name][place] = kept
