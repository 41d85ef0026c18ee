"""The main text of web pages, chosen by a small recurrent network.

A page becomes the sequence of its text blocks.  Each block is described by the
elements it lies in and by hashed words.  A bidirectional LSTM reads the whole
sequence from both ends and says of every block whether it belongs to the
article.  The network is trained on made-up pages, whose markup follows common
habits and whose words mean nothing.
"""

from __future__ import annotations

import html
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_ELEMENTS = frozenset(
    """
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section
    select summary table tbody td tfoot th thead tr ul
    """.split()
)
_ATTRIBUTES = r"[^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*"
_TAG = rf"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES})>|<[!?/][^>]*>"
# What these hold is never shown as text of the page.  It isn't read as markup, so
# without an end tag they go on to the end of the page.
_UNREAD = "title|script|style|noscript|iframe|textarea"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_UNREAD})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|{_TAG}", re.DOTALL | re.IGNORECASE
)
# Not shown either, but read as markup.
_UNSHOWN = frozenset("template svg math object canvas audio video".split())
# Drawings and formulas have markup of their own, where every element may close
# itself; elements of pages end them, except within these.
_DRAWN = frozenset(["svg", "math"])
_DRAWN_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style)\b{_ATTRIBUTES}(?<!/)>.*?</\1\s*>|{_TAG}", re.DOTALL | re.IGNORECASE
)
_HOLD_PAGE_ELEMENTS = frozenset("foreignobject desc title annotation-xml".split())
_ENDED_BY_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_ENDED_BY_THEIR_LIKE = frozenset("li dd dt tr td th option".split())
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[a-z]+")

# Pages whose blocks are held in memory together.
PAGES_AT_ONCE = 1000
PATH_TERMS, WORD_TERMS, OTHER = 96, 24, 4
INPUTS = PATH_TERMS + WORD_TERMS + OTHER


@dataclass(slots=True)
class Block:
    """A run of text without block elements in it: the names of the elements
    around it with their classes and ids, and how much of it is link text."""

    path: tuple[str, ...]
    text: str
    linked: float


def _end_of_unshown(source: str, name: str, at: int) -> int:
    """Where an element of ``_UNSHOWN`` ends whose start tag ends at ``at``.
    Without an end tag it ends with the element around it, a drawing or formula
    also at the next block element, and a template with the page."""
    drawn = name in _DRAWN
    depth, holders = 1, 0
    opened: Counter[str] = Counter()
    for tag in (_DRAWN_MARKUP if drawn else _MARKUP).finditer(source, at):
        _, closes, other, attributes = tag.groups()
        other = other.lower() if other else ""
        if drawn and not closes and attributes and attributes.endswith("/"):
            continue
        if other == name:
            depth += -1 if closes else 1
            if not depth:
                return tag.end()
        elif drawn and other in _HOLD_PAGE_ELEMENTS:
            holders += -1 if closes else 1
        elif other in BLOCK_ELEMENTS and name != "template":
            if not opened[other] if closes else drawn and holders <= 0:
                return tag.start()
            opened[other] += -1 if closes else 1
    return len(source)


def _tags(source: str) -> Iterator[tuple[int, int, str | None, str, str | None]]:
    """Begin, end, slash of an end tag, name and attributes of every tag.  What
    isn't shown counts as part of its tag."""
    at: int | None = 0
    while at is not None:
        begin_at, at = at, None
        for tag in _MARKUP.finditer(source, begin_at):
            begin, end = tag.span()
            _, closes, name, attributes = tag.groups()
            name = name.lower() if name else ""
            if name in _UNSHOWN and not closes and not (name in _DRAWN and attributes.endswith("/")):
                at = _end_of_unshown(source, name, end)
                yield begin, at, closes, name, attributes
                break
            yield begin, end, closes, name, attributes


def blocks(source: str | None) -> list[Block]:
    """The text blocks of a page in page order.  Character references are
    decoded and white space becomes single blanks; blocks without text are left
    out.  Elements that are never closed end with the one around them."""
    source = source or ""
    found: list[Block] = []
    # Open elements, each with the names of all those around it and its own.
    path: list[tuple[str, tuple[str, ...]]] = [("", ())]
    parts: list[str] = []
    in_link = linked = at = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(path[-1][1], text, min(1.0, linked / len(text))))

    for begin, end, closes, name, attributes in _tags(source):
        if begin > at:
            parts.append(source[at:begin])
            linked += (begin - at) * in_link
        at = end
        if name in BLOCK_ELEMENTS:
            if parts:
                end_block()
                parts.clear()
            in_link = linked = 0
            if closes:
                for k in range(len(path) - 1, 0, -1):
                    if path[k][0] == name:
                        del path[k:]
                        break
            elif name != "hr":
                # A paragraph, heading or item ends where the next block or item begins.
                if path[-1][0] in _ENDED_BY_BLOCKS or path[-1][0] == name and name in _ENDED_BY_THEIR_LIKE:
                    path.pop()
                own = [f"<{name}>"]
                if attributes:
                    named = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes))
                    own += _NAME_PARTS.findall(named.lower())
                around = path[-1][1]
                path.append((name, (*around, *(n for n in own if n not in around))))
        elif name == "a":
            in_link = 0 if closes else 1
        elif name == "br":
            parts.append(" ")
    parts.append(source[at:])
    end_block()
    return found


class _Places(dict):
    """Remembers the hashed place of each term, up to a number of terms."""

    def __init__(self, size: int) -> None:
        self.size = size

    def __missing__(self, term: str) -> int:
        if len(self) > 500_000:
            self.clear()
        place = self[term] = zlib.crc32(term.encode("utf-8", "surrogatepass")) % self.size
        return place


_PATH_PLACES, _WORD_PLACES = _Places(PATH_TERMS), _Places(WORD_TERMS)


@lru_cache(maxsize=50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_TERMS, np.float32)
    vector[[_PATH_PLACES[name] for name in path]] = 1
    return vector


def describe(page: list[Block]) -> np.ndarray:
    """One row of ``INPUTS`` numbers per block."""
    words = [block.text.lower().split() for block in page]
    sizes = np.array([len(w) for w in words])
    places = np.fromiter(map(_WORD_PLACES.__getitem__, chain.from_iterable(words)), int, sizes.sum())
    at = np.repeat(np.arange(len(page)) * WORD_TERMS, sizes) + places
    shares = np.bincount(at, minlength=len(page) * WORD_TERMS).reshape(len(page), -1) / sizes[:, None]
    other = [(1.0, block.linked, block.text[-1] in ".!?") for block in page]
    return np.column_stack(
        [np.array([_path_vector(block.path) for block in page]), shares, np.log1p(sizes) / 5, other]
    ).astype(np.float32)


class BlockLabeller:
    """A bidirectional LSTM with one logistic output per block."""

    def __init__(self, hidden: int = 12, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        self.hidden = hidden
        self.values: dict[str, np.ndarray] = {}
        for way in "fb":
            self.values[f"x{way}"] = random.normal(0, 0.15, (INPUTS, 4 * hidden)).astype(np.float32)
            self.values[f"h{way}"] = random.normal(0, 0.2, (hidden, 4 * hidden)).astype(np.float32)
        self.values["out"] = random.normal(0, 0.2, (2 * hidden, 1)).astype(np.float32)
        self.values["bias"] = np.zeros(1, np.float32)

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str) -> tuple[np.ndarray, list[tuple]]:
        """States after each step of x (steps, pages, inputs), read in one direction."""
        size = self.hidden
        inputs = x.reshape(-1, INPUTS) @ self.values[f"x{way}"]
        inputs = inputs.reshape(*x.shape[:2], 4 * size)
        h = c = np.zeros((x.shape[1], size), np.float32)
        states, steps = np.zeros((*x.shape[:2], size), np.float32), []
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            gates = inputs[t] + h @ self.values[f"h{way}"]
            let = 1 / (1 + np.exp(-np.clip(gates[:, : 3 * size], -30, 30)))
            enter, keep, show = let[:, :size], let[:, size : 2 * size], let[:, 2 * size :]
            new = np.tanh(gates[:, 3 * size :])
            before = h, c
            c = (keep * c + enter * new) * mask[t]
            h = show * np.tanh(c) * mask[t]
            states[t] = h
            steps.append((t, enter, keep, show, new, *before, c))
        return states, steps

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, how likely each of its blocks is part of the article."""
        x, mask = _side_by_side(pages)
        states = np.concatenate([self._read(x, mask, way)[0] for way in "fb"], axis=2)
        out = 1 / (1 + np.exp(-np.clip(states @ self.values["out"] + self.values["bias"], -30, 30)))
        return [out[: len(page), k, 0] for k, page in enumerate(pages)]

    def slopes(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss by back-propagation through time."""
        x, mask = _side_by_side(pages)
        target = _side_by_side([y[:, None] for y in labels])[0]
        read = {way: self._read(x, mask, way) for way in "fb"}
        states = np.concatenate([read[way][0] for way in "fb"], axis=2)
        out = 1 / (1 + np.exp(-(states @ self.values["out"] + self.values["bias"])))
        error = (out - target) * mask / mask.sum()
        size = self.hidden
        slopes = {
            "out": states.reshape(-1, 2 * size).T @ error.reshape(-1, 1),
            "bias": error.sum(keepdims=True).reshape(1),
        }
        back = error @ self.values["out"].T
        for k, way in enumerate("fb"):
            gates = np.zeros((*x.shape[:2], 4 * size), np.float32)
            recurrent = np.zeros_like(self.values[f"h{way}"])
            dh = dc = np.zeros((x.shape[1], size), np.float32)
            for t, enter, keep, show, new, h0, c0, c in reversed(read[way][1]):
                dh = (dh + back[t, :, k * size : (k + 1) * size]) * mask[t]
                squashed = np.tanh(c)
                dc = (dc + dh * show * (1 - squashed**2)) * mask[t]
                gates[t] = np.concatenate(
                    [
                        dc * new * enter * (1 - enter),
                        dc * c0 * keep * (1 - keep),
                        dh * squashed * show * (1 - show),
                        dc * enter * (1 - new**2),
                    ],
                    axis=1,
                )
                recurrent += h0.T @ gates[t]
                dh, dc = gates[t] @ self.values[f"h{way}"].T, dc * keep
            slopes[f"x{way}"] = x.reshape(-1, INPUTS).T @ gates.reshape(-1, 4 * size)
            slopes[f"h{way}"] = recurrent
        return slopes

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], passes: int, seed: int = 5) -> None:
        """Adam over batches of 32 pages."""
        random, step = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.values.items()}
        second = {k: np.zeros_like(v) for k, v in self.values.items()}
        for turn in range(passes):
            rate = 0.02 * (1 - turn / passes) + 0.001
            for some in np.array_split(random.permutation(len(pages)), max(1, len(pages) // 32)):
                step += 1
                for k, slope in self.slopes([pages[i] for i in some], [labels[i] for i in some]).items():
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.99 * second[k] + 0.01 * slope**2
                    move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                    self.values[k] = (self.values[k] - rate * move).astype(np.float32)


def _side_by_side(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of different lengths as (steps, pages, inputs), and 1 where one has a step."""
    steps = max(map(len, pages))
    x = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros((steps, len(pages), 1), np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k] = page
        mask[: len(page), k] = 1
    return x, mask


# Habits of web markup that the made-up training pages follow: names of elements
# that hold an article, and of those that hold anything else.
_ARTICLE = ["<article>", "<main>", "content", "post", "entry", "story", "article", "body", "text", "main"]
_OTHER = """
    <nav> <footer> <aside> <form> <menu> <header> <dialog> <select> nav menu navbar footer sidebar widget ad ads
    advert banner promo sponsored cookie consent notice notification popup modal comments comment reply respond
    form newsletter subscribe signup share social related recommended breadcrumb pagination header masthead
    copyright login search toolbar tags
""".split()


def _made_up_page(random: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A page with its labels, 1 for blocks of the article.  Its words are random letters."""

    def pick(names: list[str]) -> str:
        return names[int(random.integers(len(names)))]

    def words(low: int, high: int) -> str:
        n = int(random.integers(low, high))
        return " ".join("".join(map(chr, random.integers(97, 123, random.integers(2, 9)))) for _ in range(n))

    page: list[Block] = []
    labels: list[int] = []

    def other(around: tuple[str, ...]) -> None:
        own = (*around, *{pick(_OTHER) for _ in range(int(random.integers(1, 3)))})
        links = random.random() < 0.5
        for _ in range(int(random.integers(1, 7))):
            if links:
                block = Block((*own, "<ul>", "<li>"), words(1, 4), 1.0)
            else:
                block = Block((*own, pick(["<p>", "<div>", "<div>"])), words(1, 40) + pick([".", ""]), 0.0)
            page.append(block)
            labels.append(0)

    outside = ("<html>", "<body>", *(["<div>", pick(["wrapper", "page", "container", "site"])] * (random.random() < 0.4)))
    for _ in range(int(random.integers(0, 4))):
        other(outside)
    named = {pick(_ARTICLE) for _ in range(int(random.integers(1, 3)))} if random.random() < 0.95 else set()
    inside = (*outside, *named, *(["<div>"] if random.random() < 0.4 else []))
    if random.random() < 0.8:
        page.append(Block((*inside, pick(["<h1>", "<h1>", "<h2>"])), words(1, 14) + pick(["", "."]), 0.0))
        labels.append(1)
    for _ in range(int(random.integers(1, 25))):
        if random.random() < 0.04:
            other(inside)
            continue
        kind = pick(["<p>"] * 12 + ["<h2>", "<h3>", "<li>", "<blockquote>", "<pre>", "<td>", "<div>"])
        short = random.random() < 0.25
        text = words(1, 5) if short else words(5, 90)
        page.append(Block((*inside, kind), text + pick([".", ".", ""]), float(random.random() < 0.03)))
        labels.append(1)
    for _ in range(int(random.integers(0, 4))):
        other(outside)
    return page, np.array(labels, np.float32)


@lru_cache(maxsize=2)
def trained_labeller(pages: int = 800, passes: int = 6, seed: int = 11) -> BlockLabeller:
    """The labeller, trained once per process on ``pages`` made-up pages."""
    random = np.random.default_rng(seed)
    made = [_made_up_page(random) for _ in range(pages)]
    labeller = BlockLabeller()
    labeller.train([describe(page) for page, _ in made], [labels for _, labels in made], passes)
    return labeller


def main_text(source: Column, labeller: BlockLabeller | None = None) -> Column:
    """The article of a page's HTML: its blocks, one a line.  A null or empty
    page, or one without an article, gives an empty text."""
    labeller = labeller or trained_labeller()

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def read(sources: pd.Series) -> list[str]:
            found = [blocks(s) for s in sources]
            texts = [""] * len(found)
            # Pages of like length are read side by side, up to so many blocks at once.
            order = sorted((k for k in range(len(found)) if found[k]), key=lambda k: len(found[k]))
            while order:
                n = max(1, min(len(order), 128, 20_000 // len(found[order[-1]])))
                some, order = order[-n:], order[:-n]
                for k, chances in zip(some, labeller.chances([describe(found[k]) for k in some])):
                    texts[k] = "\n".join(b.text for b, c in zip(found[k], chances) if c >= 0.5)
            return texts

        for sources in batches:
            parts = (read(sources[k : k + PAGES_AT_ONCE]) for k in range(0, len(sources), PAGES_AT_ONCE))
            yield pd.Series(list(chain.from_iterable(parts)), dtype=object)

    return text(source)
