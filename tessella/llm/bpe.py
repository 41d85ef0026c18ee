"""Byte-pair encoding and decoding of whole documents.

Documents stay where they are read: each task builds the table of the distinct
words in its rows, encodes every one of them once and joins the ids back by
position; decoding joins ids to their pieces in the same way.  Nothing is
shuffled, so the work grows with the text alone and no word is ever hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessella.llm.counting import text_slices
from tessella.llm.words import word_encoder


def encode(text: Column, tokenizer: str) -> Column:
    """The ids of ``text`` as binary, four little-endian bytes each.

    ``tokenizer`` is the content of a tokenizers JSON file.  Null and empty
    texts have no ids.  No truncation, padding or special tokens are added.
    """

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = word_encoder(tokenizer)
        for texts in batches:
            yield pd.Series(encoder.encode(texts.tolist()), dtype=object)

    return ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of ``encode``'s ids: their pieces joined by blanks.  Null ids
    give an empty text."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = word_encoder(tokenizer)
        for some in batches:
            yield pd.Series([encoder.decode(i or b"") for i in some], dtype=object)

    return text(ids)


def encode_and_decode(text: Column, tokenizer: str) -> Column:
    """``encode``'s ids and the text that ``decode`` makes of them, as a struct
    ``ids, text``.  One worker does both, a few texts at a time."""

    @F.pandas_udf("ids binary, text string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for texts in batches:
            for some in text_slices(texts):
                ids = encoder.encode(texts.iloc[some].tolist())
                yield pd.DataFrame({"ids": ids, "text": map(encoder.decode, ids)}, dtype=object)

    return both(text)


def count_ids(ids: Column) -> Column:
    return F.octet_length(ids).cast("long") / 4
