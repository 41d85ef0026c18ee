"""Each operator applied to its whole table, with production settings.

Every function takes (spark, folder of the input tables) and returns one row per
query, document, conversation, page or piece; long results such as ids and
texts are given as digests.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import (
    bpe,
    chat,
    language,
    lines,
    nearest,
    packing,
    pages,
    phrases,
    quality,
    simhash,
    spots,
    toxicity,
    whitening,
)
from tessella.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# Ends a document in packed sequences.
END_ID = 2
TOXIC_FROM = 0.3


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The content of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest(read_table(spark, tables, "embeddings"), "vec_id % 100 = 0")


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that an earlier one has, with the number
    of lines before and after."""
    docs = read_table(spark, tables, "documents").withColumn("text_before", F.col("text"))

    def count(text: str) -> Column:
        return F.when(F.col(text) != "", F.size(F.split(text, "\n"))).otherwise(0)

    return lines.drop_repeated_lines(docs).select(
        "doc_id", "text", count("text_before").alias("lines_before"), count("text").alias("lines_after")
    )


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    both = bpe.encode_and_decode(F.col("text"), read_tokenizer())
    return read_table(spark, tables, "documents").select("doc_id", both.alias("coded")).select(
        "doc_id",
        F.floor(bpe.count_ids(F.col("coded.ids"))).alias("n_tokens"),
        _sha256(F.col("coded.ids")).alias("ids_sha256"),
        _sha256(F.col("coded.text")).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The chance that each document is good, and whether it is kept."""
    scored = quality.score_documents(read_table(spark, tables, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns and the
    text that a model learns from."""

    @F.pandas_udf("turns string, loss string")
    def read_back(formatted: pd.Series, loss_spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, loss_spans):
            said = "".join(f"{role}\n{own}\n" for role, own in chat.read_turns(text))
            rows.append((said, "".join(chat.unescape(text[begin:end]) for begin, end in spans)))
        return pd.DataFrame(rows, columns=["turns", "loss"])

    formatted = chat.format_conversations(turns)
    return formatted.withColumn("back", read_back("formatted", "loss_spans")).select(
        "conv_id",
        "n_turns",
        _sha256(F.col("back.turns")).alias("turns_sha256"),
        F.length("back.loss").cast("long").alias("loss_chars"),
        _sha256(F.col("back.loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "rewrites_history",
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the group of near-copies it is in."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"))
    return found.withColumn("fingerprint", simhash.as_hex(F.col("fingerprint")))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document with the sequence it fills."""
    pieces = packing.cut_documents(read_table(spark, tables, "documents"), read_tokenizer(), END_ID)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.number_sequences(digests).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity by a model that never saw the labels of a fixed
    quarter of the doc_ids."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, read_table(spark, tables, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    found = read_table(spark, tables, "pages").select("page_id", "url", pages.main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def scored_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The probability of every document by a language model that never saw a
    fixed tenth of the doc_ids."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = language.learn(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def common_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables, "documents"))


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's places on the first whitened axes."""
    return whitening.whiten(read_table(spark, tables, "embeddings"))
