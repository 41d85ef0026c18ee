"""Files of the corpora with equal contents, and what they spoil."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.functions.images import image_info
from tessella.operators.selection import split_column
from tessella.sources.listing import CORPORA_PREFIX, chosen_files, corpus_files


def duplicate_content_report(
    listing: DataFrame, train: float = 0.8, test: float = 0.2, prefix: str = CORPORA_PREFIX
) -> DataFrame:
    """Groups of two or more corpus files whose contents are equal byte for byte.

    ``conflicting``: one corpus files the content under several of its classes.
    ``leaks``: it is a valid image, and the standard split by ``train`` and
    ``test`` puts copies within one corpus on both sides.  Older versions of a
    path and repeated listing rows are not copies.

    Files meet by length and digest, so no bytes are moved, and one file of each
    group is decoded.  A content with very many copies is counted by partial
    sums; only the list of its paths is put together in one place.
    """
    current = corpus_files(listing, prefix).select(
        "path", "corpus", "class_name", "file_name", "length",
        F.md5("content").alias("content_md5"),
        # Told apart by the stronger digest; MD5 is what people look files up by.
        F.sha2("content", 256).alias("digest"),
        split_column(train, test).alias("split"),
    )
    per_corpus = current.groupBy("digest", "content_md5", "length", "corpus").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("class_name").alias("classes"),
        (F.min("split") != F.max("split")).alias("on_both_sides"),
        F.collect_list("path").alias("paths"),
    )
    groups = per_corpus.groupBy("digest", "content_md5", "length").agg(
        F.sum("files").alias("files"),
        F.sum("classes").alias("classes"),
        F.bool_or(F.col("classes") > 1).alias("conflicting"),
        F.bool_or("on_both_sides").alias("on_both_sides"),
        F.array_sort(F.flatten(F.collect_list("paths"))).alias("paths"),
    ).where("files > 1")
    one_of_each = groups.where("on_both_sides").select("digest", F.col("paths")[0].alias("path"))
    checked = chosen_files(listing, one_of_each, prefix).select("path", image_info(F.col("content"))["valid"].alias("valid"))
    valid = one_of_each.join(checked, "path").select("digest", "valid")
    return groups.join(valid, "digest", "left").select(
        "content_md5", "length", "files", "classes", "conflicting",
        F.coalesce(F.col("on_both_sides") & F.col("valid"), F.lit(False)).alias("leaks"),
        "paths",
    )


# Reference SQL (DuckDB, over ``image_files``) for all but the check that a leaking
# content is a valid image.
DUPLICATE_CONTENT_SQL = """
WITH cur AS (
    SELECT path, content, length, split_part(path, '/', 4) AS root_name,
        string_split(path, '/')[5:] AS parts
    FROM (SELECT *, row_number() OVER (
            PARTITION BY path ORDER BY modification_time DESC, arrived_at DESC, content DESC) AS rn FROM image_files)
    WHERE rn = 1 AND regexp_matches(path, '^file:/mnt/corpora/[^/]+/')
),
files AS (
    SELECT *, parts[1] AS class_name, parts[2] AS file_name FROM cur
    WHERE len(parts) = 2 AND length > 0 AND NOT (starts_with(parts[2], '_') OR starts_with(parts[2], '.'))
),
classed AS (SELECT *, count(*) OVER (PARTITION BY content) AS copies FROM files),
per_corpus AS (SELECT content, root_name, count(DISTINCT class_name) AS n FROM classed GROUP BY ALL)
SELECT md5(c.content) AS content_md5, any_value(c.length) AS length, count(*) AS files,
    CAST(any_value(p.classes) AS BIGINT) AS classes, any_value(p.conflicting) AS conflicting,
    list(c.path ORDER BY c.path) AS paths
FROM classed c
JOIN (SELECT content, sum(n) AS classes, bool_or(n > 1) AS conflicting FROM per_corpus GROUP BY 1) p ON c.content = p.content
WHERE copies > 1 GROUP BY c.content
"""
