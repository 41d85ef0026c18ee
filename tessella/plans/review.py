"""Finding images that are probably filed under the wrong class."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.functions.hashing import file_key, fold_of
from tessella.operators.corpus import index_labels
from tessella.operators.featurize import featurize_frame
from tessella.plans.fitting import fit_input, make_estimator
from tessella.plans.tuning import DEFAULT_PARALLELISM
from tessella.session import cut_lineage
from tessella.sources.listing import CORPORA_PREFIX, corpus_files

FOLDS = 5
REVIEW_SCHEMA = (
    "path string, corpus string, given_class string, likely_class string, doubt double, suspect boolean"
)


def _labelled_features(listing: DataFrame, given: DataFrame | None, backbone: str, prefix: str) -> DataFrame:
    files = corpus_files(listing, prefix).select("path", "corpus", "class_name", "file_name", "content")
    images = featurize_frame(files, [backbone]).withColumn("fold", fold_of(file_key(), FOLDS))
    if given is None:
        images = images.withColumn("given_class", F.col("class_name"))
    else:
        images = images.join(given.select("path", "given_class"), "path")
    classes = index_labels(listing, prefix).where("n_classes > 1").withColumnRenamed("class_name", "given_class")
    return images.join(classes, ["corpus", "given_class"]).select(
        "path", "corpus", "given_class", "label", "n_classes", "fold", "features"
    )


def review_labels_job(
    listing: DataFrame,
    target: str,
    given: DataFrame | None = None,
    backbone: str = "grid4",
    family: str = "random_forest",
    parallelism: int = DEFAULT_PARALLELISM,
    prefix: str = CORPORA_PREFIX,
    **settings,
) -> DataFrame:
    """Score every valid image of corpora with several classes by a classifier that
    never trained on it, and write the suspects to the table ``target``.

    ``given`` (path, given_class) holds the labels to review, by default the class
    folders.  ``doubt`` is 1 minus the probability of the given class; an image is a
    suspect if another class is likelier.  Each corpus takes one fit per fold, so the
    images are read once and the fits grow with the corpora, not the images.  An
    image without others to learn from, as in a corpus of one image, has no likely
    class and is no suspect.
    """
    spark = listing.sparkSession
    data = cut_lineage(_labelled_features(listing, given, backbone, prefix))
    names = F.transform(F.array_sort(F.collect_list(F.struct("label", "class_name"))), lambda c: c["class_name"])
    classes = index_labels(listing, prefix).groupBy("corpus").agg(names.alias("classes"))
    sizes = data.groupBy("corpus", "n_classes", "fold").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("width"))
    folds = sizes.collect()

    def score(part) -> DataFrame:
        own = data.where(F.col("corpus") == part.corpus)
        left_out = own.where(F.col("fold") == part.fold)
        others = sum(f.n for f in folds if f.corpus == part.corpus and f.fold != part.fold)
        if not others:
            return left_out.select("path", F.lit(None).cast("array<double>").alias("probability"))
        rows = fit_input(own.where(F.col("fold") != part.fold), others, part.width, part.n_classes)
        model = make_estimator(family, **settings).fit(rows)
        scored = model.transform(left_out.withColumn("features", array_to_vector("features")))
        return scored.select("path", vector_to_array("probability").alias("probability"))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scored = list(pool.map(score, folds))
    if not scored:
        reviewed = spark.createDataFrame([], REVIEW_SCHEMA)
    else:
        likeliest = F.array_position("probability", F.array_max("probability")).cast("int")
        known = data.join(reduce(DataFrame.unionByName, scored), "path").join(F.broadcast(classes), "corpus")
        known = known.withColumn("likely_class", F.try_element_at("classes", likeliest))
        reviewed = cut_lineage(known.select(
            "path", "corpus", "given_class", "likely_class",
            (1 - F.try_element_at("probability", F.col("label") + 1)).alias("doubt"),
            F.coalesce(F.col("likely_class") != F.col("given_class"), F.lit(False)).alias("suspect"),
        ))
    reviewed.where("suspect").write.parquet(target)
    return reviewed
