"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of the input tables) and returns the
documents it keeps.  Between stages the documents are written as Parquet and
read again, so a lost executor costs the current stage's work at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessella.llm import lines, packing, quality, simhash, toxicity
from tessella.llm.queries import END_ID, TOXIC_FROM, read_tokenizer
from tessella.session import work_path
from tessella.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality scorer accepts."""
    return quality.keep_good(docs)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels, accepts."""
    return toxicity.drop_toxic(docs, read_table(spark, tables, "labels"), TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, each line only where it is first."""
    return lines.drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.keep_one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences with their ids."""
    return packing.number_sequences(packing.cut_documents(docs, read_tokenizer(), END_ID))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
