"""Only images that a selection keeps are decoded, and samples are fair and repeatable."""

import hashlib
import os
import random
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessella.functions import images
from tessella.operators import corpus, featurize, selection
from tessella.plans import search
from tessella.sources.listing import CORPORA_PREFIX
from tessella.sources.tables import read_table


@pytest.fixture
def decoded(spark, monkeypatch):
    """Counts the files whose bytes reach the decoders."""
    count = spark.sparkContext.accumulator(0)

    def counting(decode):
        def wrapped(content, *more):
            @F.pandas_udf("binary")
            def seen(contents: pd.Series) -> pd.Series:
                count.add(len(contents))
                return contents

            return decode(seen(content), *more)

        return wrapped

    monkeypatch.setattr(selection, "image_info", counting(images.image_info))
    monkeypatch.setattr(featurize, "block_features", counting(images.block_features))
    return count


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_a_cap_decodes_no_more_than_it_keeps(spark, base, decoded):
    listing = read_table(spark, base, "image_files")
    kept = selection.cap_per_class(listing, CORPORA_PREFIX + "leafscan", 5).collect()
    assert 0 < len(kept) <= decoded.value <= 10


def test_training_pools_decode_each_of_their_files_once(spark, base, decoded):
    listing, runs = read_table(spark, base, "image_files"), read_table(spark, base, "search_runs")
    capped = runs.withColumn("images_num", F.lit(4))
    pool = search.training_pool(capped, listing).collect()
    assert pool
    corpora = search.accepted_runs(capped, listing).select("corpus").distinct().count()
    assert len({r.path for r in pool}) <= decoded.value <= corpora * 2 * 4


def test_samples_are_the_smallest_hashes_of_each_class(spark, base):
    listing = read_table(spark, base, "image_files")
    by_class = defaultdict(list)
    valid = {r.path for r in corpus.read_images(listing).where("valid").collect()}
    for r in corpus.list_corpus(listing).collect():
        digest = hashlib.md5(f"sample:1234:{r.class_name}/{r.file_name}".encode()).hexdigest()
        by_class[r.corpus, r.class_name].append((int(digest[:8], 16), r.file_name, r.path))
    for n in (1, 7, 10_000):
        expected = {
            (path, rank) for own in by_class.values()
            for rank, (_, _, path) in enumerate(sorted(own)[:n], 1) if path in valid
        }
        for parts in random.sample(range(1, 9), 2):
            found = selection.sample_per_class(listing.repartition(parts), n)
            assert {(r.path, r["rank"]) for r in found.collect()} == expected
