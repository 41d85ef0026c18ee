"""Corpus operators: which files form each corpus, which are images, per-class summaries.

Every operator takes the listing DataFrame (``image_files``) and resolves the
current version of each path first.  Class and file names are kept exactly as
written: case, blanks and Unicode are never folded, so 'rust' and 'Rust' are
two classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessella.functions.images import image_info
from tessella.functions.png import PNG_SIGNATURE
from tessella.sources.listing import (
    CORPORA_PREFIX,
    LISTING_COLUMNS,
    content_digest,
    corpus_files,
    corpus_names,
    current_names,
    current_versions,
    with_shape,
)

# Seconds after its modification time beyond which a listing row counts as late (3 days).
LATE_AFTER_SECONDS = 259_200


def list_corpus(listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """One row per corpus file, current version: path, corpus, class_name,
    file_name, modification_time, length.  Image validity plays no part."""
    return corpus_names(listing, prefix).select(
        "path", "corpus", "class_name", "file_name", "modification_time", "length"
    )


def decoded_files(listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Corpus files with ``valid, height, width, n_channels, mode`` from their bytes."""
    files = corpus_files(listing, prefix)
    return files.withColumn("_info", image_info(F.col("content"))).select(
        *files.columns,
        *[F.col(f"_info.{c}").alias(c) for c in ("valid", "height", "width", "n_channels", "mode")],
    )


def read_images(listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Decode each corpus file into its dimensions and channel layout.

    A file is a valid image when it is one complete, well-formed 8-bit grey,
    RGB or RGBA PNG; otherwise ``valid`` is false and the other fields are -1.
    The file name's extension plays no part.
    """
    return decoded_files(listing, prefix).select(
        "path", "corpus", "class_name", "file_name", "valid", "height", "width",
        "n_channels", "mode",
    )


def valid_images(listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Corpus files that are valid images, with their bytes and layout."""
    return decoded_files(listing, prefix).where(F.col("valid"))


def quarantine_invalid_images(listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Files shaped and named like corpus files whose current content is empty
    or not a valid image, with the reason: 'empty', 'truncated' (starts with
    the PNG signature but does not decode) or 'not_image'."""
    shaped = with_shape(current_versions(listing), prefix)
    candidates = shaped.where(
        F.col("reason").isNull() | (F.col("reason") == "empty")
    )
    info = candidates.withColumn(
        "_valid",
        F.when(F.col("length") == 0, F.lit(False)).otherwise(
            image_info(F.col("content")).getField("valid")
        ),
    )
    signature = F.lit(PNG_SIGNATURE)
    reason = (
        F.when(F.col("length") == 0, F.lit("empty"))
        .when(F.substring(F.col("content"), 1, len(PNG_SIGNATURE)) == signature, F.lit("truncated"))
        .otherwise(F.lit("not_image"))
    )
    return info.where(~F.col("_valid")).select(
        "path", "corpus", "class_name", "file_name",
        reason.alias("reason"),
        "length",
        F.substring(F.col("content"), 1, 8).alias("first_bytes"),
    )


def class_counts(listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Per (corpus, class_name): corpus files, valid images and invalid files."""
    images = read_images(listing, prefix)
    return images.groupBy("corpus", "class_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("valid")).alias("images"),
        F.count_if(~F.col("valid")).alias("invalid"),
    )


def listing_versions(listing: DataFrame) -> DataFrame:
    """Per listed path: listing rows, distinct versions, repeated rows, first
    and last arrival, latest modification and rows that arrived late."""
    late = (
        F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("modification_time"))
        > LATE_AFTER_SECONDS * 1_000_000
    )
    keys = [
        F.col(c) if c != "content" else content_digest(F.col("content")).alias("_digest")
        for c in LISTING_COLUMNS
    ]
    distinct_rows = listing.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.first(late).alias("_late")
    )
    return distinct_rows.groupBy("path").agg(
        F.sum("_n").alias("row_count"),
        F.count_distinct("modification_time", "_digest").alias("versions"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeats"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
        F.max("modification_time").alias("latest_modification"),
        F.sum(F.when(F.col("_late"), F.col("_n")).otherwise(F.lit(0))).alias("late_rows"),
    )


def corpus_profile(listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Valid images per (corpus, class, height, width, channels) with byte counts."""
    images = valid_images(listing, prefix)
    return images.groupBy("corpus", "class_name", "height", "width", "n_channels").agg(
        F.count(F.lit(1)).alias("images"),
        F.sum("length").alias("bytes"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )


def index_labels(listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Number each corpus's classes 0..K-1 in code-point order of their names.

    Labels depend only on the set of class names (valid files or not).  The
    class table is tiny next to the files, so numbering it in one window per
    corpus is cheap.
    """
    classes = list_corpus(listing, prefix).select("corpus", "class_name").distinct()
    by_name = Window.partitionBy("corpus").orderBy("class_name")
    whole = Window.partitionBy("corpus")
    return classes.select(
        "corpus",
        "class_name",
        (F.row_number().over(by_name) - 1).cast("int").alias("label"),
        F.count(F.lit(1)).over(whole).cast("int").alias("n_classes"),
    )


def name_labels(listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Each valid image labelled with its class directory name as text."""
    return valid_images(listing, prefix).select(
        "path", "corpus", "class_name", "file_name", F.col("class_name").alias("label")
    )


def excluded_files(listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Listed paths that are not corpus files, with the first reason that applies:
    'outside_corpus', 'root_file', 'nested', 'hidden' or 'empty'."""
    shaped = with_shape(current_names(listing), prefix)
    return shaped.where(F.col("reason").isNotNull()).select(
        "path", "corpus", "reason", "length"
    )


# Reference SQL (DuckDB, over the listing registered as ``image_files``) for
# the corpus operators above; tests compare the operators with it.

CURRENT_VERSIONS_SQL_CTE = """
cur AS (
    SELECT path, modification_time, length, content, arrived_at FROM (
        SELECT *, row_number() OVER (
            PARTITION BY path ORDER BY modification_time DESC, arrived_at DESC, content DESC
        ) AS rn
        FROM image_files
    ) WHERE rn = 1
),
shaped AS (
    SELECT *,
        regexp_matches(path, '^file:/mnt/corpora/[^/]+/') AS inside,
        regexp_extract(path, '^file:/mnt/corpora/([^/]+)/', 1) AS root_name,
        string_split(substr(path, length('file:/mnt/corpora/' || regexp_extract(path, '^file:/mnt/corpora/([^/]+)/', 1)) + 2), '/') AS parts
    FROM cur
)"""

CORPUS_FILES_SQL = f"""
WITH {CURRENT_VERSIONS_SQL_CTE}
SELECT path, 'file:/mnt/corpora/' || root_name AS corpus, parts[1] AS class_name,
       parts[2] AS file_name, modification_time, length
FROM shaped
WHERE inside AND len(parts) = 2
  AND NOT (starts_with(parts[2], '_') OR starts_with(parts[2], '.'))
  AND length > 0
"""

EXCLUDED_FILES_SQL = f"""
WITH {CURRENT_VERSIONS_SQL_CTE},
r AS (
    SELECT path, CASE WHEN inside THEN 'file:/mnt/corpora/' || root_name END AS corpus,
        CASE
            WHEN NOT inside THEN 'outside_corpus'
            WHEN len(parts) = 1 THEN 'root_file'
            WHEN len(parts) > 2 THEN 'nested'
            WHEN starts_with(parts[2], '_') OR starts_with(parts[2], '.') THEN 'hidden'
            WHEN length = 0 THEN 'empty'
        END AS reason,
        length
    FROM shaped
)
SELECT path, corpus, reason, length FROM r WHERE reason IS NOT NULL
"""

CLASS_LABELS_SQL = f"""
WITH files AS ({CORPUS_FILES_SQL}),
classes AS (SELECT DISTINCT corpus, class_name FROM files)
SELECT corpus, class_name,
    CAST(row_number() OVER (PARTITION BY corpus ORDER BY class_name) - 1 AS INTEGER) AS label,
    CAST(count(*) OVER (PARTITION BY corpus) AS INTEGER) AS n_classes
FROM classes
"""

LISTING_VERSIONS_SQL = """
WITH v AS (
    SELECT path, count(*) AS versions
    FROM (SELECT DISTINCT path, modification_time, content FROM image_files) GROUP BY path
),
d AS (
    SELECT path, count(*) AS distinct_rows
    FROM (SELECT DISTINCT path, modification_time, length, content, arrived_at FROM image_files)
    GROUP BY path
),
b AS (
    SELECT path, count(*) AS row_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
        max(modification_time) AS latest_modification,
        count_if(epoch_us(arrived_at) - epoch_us(modification_time) > 259200000000) AS late_rows
    FROM image_files GROUP BY path
)
SELECT b.path, CAST(row_count AS BIGINT) AS row_count, CAST(versions AS BIGINT) AS versions,
    CAST(row_count - distinct_rows AS BIGINT) AS repeats, first_seen, last_seen,
    latest_modification, CAST(late_rows AS BIGINT) AS late_rows
FROM b JOIN v USING (path) JOIN d USING (path)
"""
