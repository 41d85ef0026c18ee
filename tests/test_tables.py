"""Incremental tables end where a full rebuild ends."""

import os
import tempfile

from tessella import entrypoints

from oracle_support import spark_rows


def test_refreshed_feature_table_equals_full_build(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    full = spark_rows(entrypoints.build_feature_table(spark, base))
    refreshed = spark_rows(entrypoints.refresh_feature_table(spark, base, "2026-03-31"))
    assert full == refreshed
