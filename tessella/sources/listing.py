"""The corpus listing: current versions of paths and the shape of each path.

The listing (``image_files``) has one row per time a file was seen:
``path, modification_time, length, content, arrived_at``.  Paths are
rewritten, listed again, and arrive late, so every job first resolves the
current version of each path.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Where corpus roots live: a root is this prefix followed by one name.
CORPORA_PREFIX = "file:/mnt/corpora/"

VERSION_ORDER = ("modification_time", "arrived_at", "content")
LISTING_COLUMNS = ("path", "modification_time", "length", "content", "arrived_at")

# What opening a file counts as when files are dealt to tasks.  Spark's 4 MB leave
# each task a few dozen images, so that a large folder takes more tasks than the
# session can keep track of.
OPEN_COST_BYTES = 64 << 10


def small_file_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose tasks read small files by the thousand."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.files.openCostInBytes", OPEN_COST_BYTES)
    return session


def read_folders(spark: SparkSession, folder: str) -> DataFrame:
    """The listing of all files now below ``folder``, which holds corpora as
    ``<corpus>/<class>/<file>``.

    Append it to a kept listing, or use it as it is with ``folder`` as the
    ``prefix`` of the jobs, written as in the listing's paths and ending in '/'.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    now = F.lit(datetime.now(timezone.utc))
    return found.select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content", now.alias("arrived_at")
    )


def place_below(spark: SparkSession, folder: str, path: Column) -> Column:
    """The part of a found file's ``path`` below ``folder``, with names as they are on disk."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    without_store = F.regexp_replace(path, "^[^:/]+:(//[^/]*)?", "")
    return F.substring(without_store, F.lit(len(root.rstrip("/")) + 2), F.length(path))


def import_folders(spark: SparkSession, folder: str, target: str, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Write the listing of all files below ``folder`` to the Parquet table
    ``target`` and read it back.

    A file's path becomes ``prefix`` and its place below ``folder``, with names as
    they are on disk, so the jobs treat the folder like any other corpus."""
    place = place_below(spark, folder, F.col("path"))
    found = read_folders(small_file_session(spark), folder)
    found.withColumn("path", F.concat(F.lit(prefix), place)).write.parquet(target)
    return spark.read.parquet(target)


def content_digest(content: Column) -> Column:
    """SHA-256 of the file bytes: versions are told apart by digest, so
    counting distinct versions shuffles 32 bytes per version, not the file."""
    return F.sha2(content, 256)


def current_versions(listing: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per path: its version with the greatest modification_time,
    then arrived_at, then content in byte order.

    ``max`` over a struct is a partial aggregate, so repeated rows and older
    versions are dropped on the map side before the shuffle by path.
    ``with_versions`` adds ``versions``: distinct (modification_time, content) pairs.
    """
    latest = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER], F.col("length"))).alias("_v")
    aggs = [latest]
    if with_versions:
        aggs.append(F.count_distinct("modification_time", content_digest(F.col("content"))).alias("versions"))
    out = listing.groupBy("path").agg(*aggs)
    cols = [
        F.col("path"),
        F.col("_v.modification_time").alias("modification_time"),
        F.col("_v.length").alias("length"),
        F.col("_v.content").alias("content"),
        F.col("_v.arrived_at").alias("arrived_at"),
    ]
    if with_versions:
        cols.append(F.col("versions"))
    return out.select(*cols)


def current_names(listing: DataFrame) -> DataFrame:
    """``path, modification_time, arrived_at, length`` of the current versions,
    without moving any file's bytes.

    Bytes decide only between versions with both times equal.  They are read for
    the paths where such versions differ in length, if there are any."""
    times = ("modification_time", "arrived_at")
    found = listing.groupBy("path").agg(
        F.max(F.struct(*times, F.col("length"))).alias("_long"),
        F.max(F.struct(*times, (-F.col("length")).alias("length"))).alias("_short"),
    )
    is_tied = F.col("_long.length") != -F.col("_short.length")
    names = found.select("path", *[F.col(f"_long.{c}").alias(c) for c in (*times, "length")], is_tied.alias("_tied"))
    tied = names.where("_tied").select("path")
    if tied.isEmpty():
        return names.drop("_tied")
    resolved = current_versions(listing.join(tied, "path", "left_semi"))
    return names.where("not _tied").drop("_tied").unionByName(resolved.drop("content"))


def _root_pattern(prefix: str) -> str:
    return "(?s)^\\Q" + prefix + "\\E([^/]+)/(.*)$"


def path_shape(path: Column, prefix: str = CORPORA_PREFIX) -> dict[str, Column]:
    """Columns describing a path: ``corpus`` (root, or null outside the
    corpora), ``class_name`` and ``file_name`` (for root/class/file paths) and
    ``shape``: 'outside_corpus', 'root_file', 'nested' or 'class_file'.
    """
    pattern = _root_pattern(prefix)
    inside = path.rlike(pattern)
    name = F.regexp_extract(path, pattern, 1)
    rest = F.regexp_extract(path, pattern, 2)
    parts = F.split(rest, "/", -1)
    n = F.size(parts)
    shape = (
        F.when(~inside, F.lit("outside_corpus"))
        .when(n == 1, F.lit("root_file"))
        .when(n > 2, F.lit("nested"))
        .otherwise(F.lit("class_file"))
    )
    is_class_file = inside & (n == 2)
    return {
        "corpus": F.when(inside, F.concat(F.lit(prefix), name)),
        "class_name": F.when(is_class_file, parts.getItem(0)),
        "file_name": F.when(is_class_file, parts.getItem(1)),
        "shape": shape,
    }


def is_hidden(file_name: Column) -> Column:
    """File names starting with '_' or '.' are hidden (markers, temporary files)."""
    return file_name.startswith("_") | file_name.startswith(".")


def exclusion_reason(shape: Column, file_name: Column, length: Column) -> Column:
    """Why a path is not a corpus file, first matching reason; null for corpus files."""
    return (
        F.when(shape != "class_file", shape)
        .when(is_hidden(file_name), F.lit("hidden"))
        .when(length == 0, F.lit("empty"))
    )


def with_shape(df: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Add ``corpus, class_name, file_name, shape`` and ``reason`` to rows with path and length."""
    cols = path_shape(F.col("path"), prefix)
    out = df.select("*", *[c.alias(k) for k, c in cols.items()])
    return out.withColumn(
        "reason", exclusion_reason(F.col("shape"), F.col("file_name"), F.col("length"))
    )


def corpus_names(listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """The corpus files of ``corpus_files`` without their content."""
    return with_shape(current_names(listing), prefix).where(F.col("reason").isNull()).select(
        "path", "corpus", "class_name", "file_name", "modification_time", "length", "arrived_at"
    )


def chosen_files(listing: DataFrame, chosen: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """``corpus_files`` of the paths in ``chosen`` alone.

    The listing is narrowed first, so that the bytes of other files are neither
    moved nor decoded by what follows, wherever the planner puts its filters."""
    return corpus_files(listing.join(chosen.select("path").distinct(), "path", "left_semi"), prefix)


def corpus_files(listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Current versions of the corpus files: root/class/file paths, names not
    hidden, content not empty.  Keeps ``content`` for later decoding."""
    shaped = with_shape(current_versions(listing), prefix)
    return shaped.where(F.col("reason").isNull()).select(
        "path", "corpus", "class_name", "file_name", "modification_time", "length",
        "content", "arrived_at",
    )
