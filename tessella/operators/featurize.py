"""Featurization: turning valid images into feature vectors per backbone.

The stand-in backbones ``grid2`` and ``grid4`` need no weights: an image's
features are the mean grey levels (/255) of a G x G partition of its pixels.
One decode of the bytes yields every grid.  Pretrained backbones run a
network file the user supplies (see ``tessella.operators.pretrained``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.functions.images import block_features
from tessella.sources.listing import CORPORA_PREFIX, corpus_files

# Stand-in backbones and their grid sizes.
GRID_BACKBONES = {"grid2": 2, "grid4": 4}


def featurize_frame(images: DataFrame, backbones: Sequence[str] = tuple(GRID_BACKBONES)) -> DataFrame:
    """Rows of ``images`` (with ``content``) times ``backbones``: adds
    ``backbone`` and ``features array<double>``; drops ``content``."""
    grids = [GRID_BACKBONES[b] for b in backbones]
    keep = [c for c in images.columns if c != "content"]
    with_all = images.select(*keep, block_features(F.col("content"), grids).alias("_features"))
    pairs = F.arrays_zip(
        F.array(*[F.lit(b) for b in backbones]).alias("backbone"),
        F.col("_features").alias("features"),
    )
    exploded = with_all.where(F.col("_features").isNotNull()).select(
        *keep, F.explode(pairs).alias("_pair")
    )
    return exploded.select(*keep, F.col("_pair.backbone").alias("backbone"), F.col("_pair.features").alias("features"))


def featurize_images(
    listing: DataFrame,
    backbones: Sequence[str] = tuple(GRID_BACKBONES),
    prefix: str = CORPORA_PREFIX,
) -> DataFrame:
    """One row per (valid image, backbone): path, backbone, class_name, features."""
    images = corpus_files(listing, prefix).select("path", "corpus", "class_name", "content")
    return featurize_frame(images, backbones).select("path", "backbone", "class_name", "features")


def feature_means_per_class(listing: DataFrame, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Element-wise mean feature vector per (corpus, class, backbone)."""
    images = corpus_files(listing, prefix).select("path", "corpus", "class_name", "content")
    feats = featurize_frame(images)
    exploded = feats.select(
        "corpus", "class_name", "backbone", F.posexplode("features").alias("i", "x")
    )
    means = exploded.groupBy("corpus", "class_name", "backbone", "i").agg(
        F.avg("x").alias("m"), F.count(F.lit(1)).alias("n")
    )
    return means.groupBy("corpus", "class_name", "backbone").agg(
        F.max("n").alias("images"),
        F.transform(F.array_sort(F.collect_list(F.struct("i", "m"))), lambda s: s["m"]).alias(
            "mean_features"
        ),
    )
