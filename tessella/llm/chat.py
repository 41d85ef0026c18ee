"""Chat training texts with exact loss spans, for any template.

A template is a function from a conversation's turns to one string and is
treated as a black box: the turns are rendered again with one more turn each
time, and what the output gained is the new turn's span.  A template that
changes what it has already written is detected, since its spans would lie.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>"
# Control strings inside texts get a backslash after the "<"; so do those that
# already have some, which makes the change reversible.
_CONTROL = re.compile(r"<(\\*)(?=\|im_(?:start|end)\|>)")
_ESCAPED = re.compile(r"<(\\*)\\(?=\|im_(?:start|end)\|>)")


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return _CONTROL.sub(r"<\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def _one_line(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def _role_from_line(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], line)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between marks, its role on a line of its own."""
    return "".join(f"{START}{_one_line(escape(role))}\n{escape(text)}{END}\n" for role, text in turns)


def turn_spans(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int]], bool]:
    """The rendered conversation, the span that each turn added to it, and
    whether the template rewrote history.

    Only what two successive outputs have in common counts as settled, so a
    rewritten turn's span begins where the outputs part.
    """
    before, spans, rewrites = template([]), [], False
    for k in range(len(turns)):
        after = template(turns[: k + 1])
        same = len(before)
        if not after.startswith(before):
            rewrites, same = True, _common(before, after)
        spans.append((same, len(after)))
        before = after
    return before, spans, rewrites


def _common(a: str, b: str) -> int:
    """How many characters two strings share from the start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def text_span(turns: list[Turn], k: int, span: tuple[int, int], template: Template) -> tuple[int, int]:
    """Where turn ``k``'s own text lies in its span: between what the template
    writes before and after every text.  Found by rendering the turn with two
    other texts."""
    role = turns[k][0]
    one, two = (template([*turns[:k], (role, probe)]) for probe in ("a", "b"))
    begin = _common(one, two)
    tail = len(one) - begin - 1
    return begin, span[1] - tail


def format_conversations(
    turns: DataFrame, template: Template = marked_turns, learn_from: str = "assistant"
) -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, formatted, spans`` (begin
    and end of each turn), ``loss_spans`` (of the texts of ``learn_from``) and
    ``rewrites_history``.

    ``turns(conv_id, turn, role, text)`` is read in the order of turn, then
    role and text where turns tie; a null turn comes first and null roles and
    texts are empty.  Repeated rows are repeated turns.  A conversation that
    the template rewrites has no loss spans, as none would be sure.
    """

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, said in zip(batch["conv_id"], batch["said"]):
                own = [(t["role"], t["text"]) for t in said]
                rendered, spans, rewrites = turn_spans(own, template)
                loss = [
                    text_span(own, k, spans[k], template)
                    for k, (role, _) in enumerate(own)
                    if role == learn_from and not rewrites
                ]
                rows.append((None if pd.isna(conv_id) else int(conv_id), len(own), rendered, spans, loss, rewrites))
            names = ["conv_id", "n_turns", "formatted", "spans", "loss_spans", "rewrites_history"]
            yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})

    said = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return (
        turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list(said)).alias("said"))
        .mapInPandas(
            render,
            "conv_id long, n_turns long, formatted string, spans array<array<long>>, "
            "loss_spans array<array<long>>, rewrites_history boolean",
        )
    )


_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a text that ``marked_turns`` wrote."""
    return [(unescape(_role_from_line(role)), unescape(text)) for role, text in _TURN.findall(formatted)]
