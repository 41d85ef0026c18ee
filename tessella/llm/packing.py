"""Training sequences without padding, cut by powers of two.

A document of n tokens is cut into the powers of two that add up to n, none
above the longest sequence.  Each piece is a sequence of its own, and
sequences of one length form a bucket to draw batches from.  No sequence
crosses documents and none is padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.words import ID_TYPE, word_encoder
from tessella.session import cut_lineage

# Documents whose pieces are held in memory together.
ROWS_AT_ONCE = 500
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """The cut of a document: as many longest pieces as fit, then the binary
    digits of the rest, longest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1
    ]


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 4096) -> DataFrame:
    """One row per piece of each document: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``ids`` (four little-endian bytes each)
    and ``doc_tokens``.

    Every document ends with ``end_id``, so a null or empty text gives one
    piece of one id.  Repeated rows are cut like any other.  ``longest`` must
    be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    end = np.array([end_id], ID_TYPE).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for batch in (b[k : k + ROWS_AT_ONCE] for b in batches for k in range(0, len(b), ROWS_AT_ONCE)):
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"].tolist())):
                ids, start = ids + end, 0
                doc_id, tokens = None if pd.isna(doc_id) else int(doc_id), len(ids) // 4
                for length in piece_lengths(tokens, longest):
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, piece, tokens))
                    start += length
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def number_sequences(pieces: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: each piece is a sequence of its own,
    and ``length`` names its bucket.

    The pieces are checkpointed first, so that the numbers, from 0 without
    gaps, stay the same when a task runs again.
    """
    fixed = cut_lineage(pieces).withColumn("_row", F.monotonically_increasing_id())
    fixed = fixed.withColumn("_part", F.shiftright("_row", 33))
    # One row per partition.
    sizes = sorted(map(tuple, fixed.groupBy("_part").count().collect()))
    begins = accumulate((n for _, n in sizes), initial=0)
    starts = pieces.sparkSession.createDataFrame(
        [(part, begin) for (part, _), begin in zip(sizes, begins)], "_part long, _begin long"
    )
    number = F.col("_begin") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        fixed.join(F.broadcast(starts), "_part")
        .withColumns({"sequence_id": number, "offset": F.lit(0).cast("long")})
        .drop("_row", "_part", "_begin")
    )
