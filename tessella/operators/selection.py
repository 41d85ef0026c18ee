"""Selecting training pools and hold-outs per class, and splitting them reproducibly.

Files are ranked within their class by file name (code-point order) once, on
the listing only, never on pixels.  The rank is computed with skew-safe
running totals, so a class holding a third of the corpus still spreads over
many tasks.  Splits and folds come from a seeded hash of ``class/file``, so
they do not depend on row order, partitioning or the other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.functions.hashing import HASH_RANGE, file_key, fold_of, is_train, key_hash
from tessella.functions.ordered import rank_within
from tessella.functions.images import image_info
from tessella.operators.corpus import index_labels
from tessella.sources.listing import CORPORA_PREFIX, chosen_files, corpus_names

SPLIT_SEED = "1234"


def ranked_files(listing: DataFrame, prefix: str = CORPORA_PREFIX, corpus: str | None = None) -> DataFrame:
    """Every corpus file with its 1-based ``rank`` by file name within its
    class.  Only names are ranked: invalid files take ranks too, and no bytes
    are decoded here.  ``corpus`` restricts the ranking to one corpus."""
    if corpus is not None:
        listing = listing.where(F.col("path").startswith(corpus + "/"))
    files = corpus_names(listing, prefix).select("path", "corpus", "class_name", "file_name")
    return rank_within(files, ["corpus", "class_name"], ["file_name"])


def with_validity(selected: DataFrame, listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Add ``valid`` to selected corpus files, decoding each selected path once.

    Selection happens on names first, so only the files a cap or hold-out
    keeps are decoded, however large the corpus."""
    flags = chosen_files(listing, selected, prefix).select("path", image_info(F.col("content")).getField("valid").alias("valid"))
    return selected.join(flags, "path")


def _rank_columns(df: DataFrame) -> DataFrame:
    return df.select("path", "corpus", "class_name", "file_name", "rank")


def pool_filter(rank: Column, cap: Column) -> Column:
    """Ranks kept by a per-class cap, where a cap of 0 keeps every file."""
    return (cap == 0) | (rank <= cap)


def holdout_filter(rank: Column, offset: Column, n: Column) -> Column:
    """Ranks offset+1 .. offset+n."""
    return (rank > offset) & (rank <= offset + n)


def cap_per_class(
    listing: DataFrame, corpus: str, n: int, prefix: str = CORPORA_PREFIX
) -> DataFrame:
    """The first ``n`` files of each class of ``corpus`` by name (all when n is
    0), keeping only valid images; a negative ``n`` selects nothing."""
    ranked = ranked_files(listing, prefix, corpus).where(F.col("corpus") == corpus)
    if n < 0:
        return _rank_columns(ranked.where(F.lit(False)))
    chosen = ranked.where(pool_filter(F.col("rank"), F.lit(n)))
    return _rank_columns(with_validity(chosen, listing, prefix).where(F.col("valid")))


def holdout_per_class(
    listing: DataFrame, corpus: str, offset: int, n: int, prefix: str = CORPORA_PREFIX
) -> DataFrame:
    """The ``n`` files of each class that follow the first ``offset`` by name,
    keeping only valid images."""
    ranked = ranked_files(listing, prefix, corpus).where(F.col("corpus") == corpus)
    if n < 0 or offset < 0:
        return _rank_columns(ranked.where(F.lit(False)))
    chosen = ranked.where(holdout_filter(F.col("rank"), F.lit(offset), F.lit(n)))
    return _rank_columns(with_validity(chosen, listing, prefix).where(F.col("valid")))


# Hashes are counted in so many ranges to find how far a class's sample can reach.
HASH_RANGES = 4096


def sample_per_class(
    listing: DataFrame, n: int, seed: str = SPLIT_SEED, prefix: str = CORPORA_PREFIX
) -> DataFrame:
    """A random but repeatable sample: of each class of every corpus, the valid
    images among the ``n`` files with the smallest seeded hashes, with their
    1-based ``rank`` by hash, then file name.

    A class of at most ``n`` files keeps all its valid images, and a sample is part
    of every larger one.  Files are counted by ranges of hashes first; only those
    in the ranges that can hold the first ``n`` are sorted, however large the class.
    """
    files = corpus_names(listing, prefix).select("path", "corpus", "class_name", "file_name")
    by_class = ["corpus", "class_name"]
    hashed = files.withColumn("_hash", key_hash(f"sample:{seed}", file_key()))
    hashed = hashed.withColumn("_range", F.floor(F.col("_hash") / (HASH_RANGE // HASH_RANGES)))
    counts = hashed.groupBy(*by_class, "_range").agg(F.count(F.lit(1)).alias("_files"))
    before = F.sum("_files").over(Window.partitionBy(*by_class).orderBy("_range")) - F.col("_files")
    needed = counts.withColumn("_before", before).where(F.col("_before") < n)
    reach = needed.groupBy(*by_class).agg(F.max("_range").alias("_reach"))
    near = hashed.join(reach, by_class).where(F.col("_range") <= F.col("_reach"))
    order = Window.partitionBy(*by_class).orderBy("_hash", "file_name")
    chosen = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return _rank_columns(with_validity(chosen, listing, prefix).where(F.col("valid")))


def split_column(train: Column | float, test: Column | float, seed: str = SPLIT_SEED) -> Column:
    """'train' or 'test' for a corpus file by the seeded hash of its key."""
    return F.when(is_train(file_key(), train, test, seed), F.lit("train")).otherwise(F.lit("test"))


def split_per_class(
    listing: DataFrame,
    corpus: str,
    n: int,
    train: float,
    test: float,
    seed: str = SPLIT_SEED,
    prefix: str = CORPORA_PREFIX,
) -> DataFrame:
    """The capped pool of ``corpus`` split into train and test rows by weight,
    labelled with the class numbers of ``index_labels``."""
    pool = cap_per_class(listing, corpus, n, prefix)
    labels = index_labels(listing, prefix).where(F.col("corpus") == corpus)
    return pool.join(labels, ["corpus", "class_name"]).select(
        "path", "class_name", "file_name", "label", split_column(train, test, seed).alias("split")
    )


def assign_folds(
    listing: DataFrame,
    corpus: str,
    n: int,
    train: float,
    test: float,
    k: int,
    seed: str = SPLIT_SEED,
    prefix: str = CORPORA_PREFIX,
) -> DataFrame:
    """The train rows of ``split_per_class`` with a fold in [0, k) by seeded hash."""
    split = split_per_class(listing, corpus, n, train, test, seed, prefix)
    return split.where(F.col("split") == "train").select(
        "path", "class_name", "label", fold_of(file_key(), k, seed).alias("fold")
    )
