"""Reruns, restarts and changed inputs: nothing is lost, kept too long or reused wrongly."""

import datetime as dt
import os
import posixpath
import uuid

import pytest

from tessella.operators.corpus import list_corpus
from tessella.session import work_path
from tessella.sinks import files
from tessella.sources.listing import current_names, current_versions

LISTING = "path string, modification_time timestamp, length bigint, content binary, arrived_at timestamp"
ROOT = "file:/mnt/corpora/demo"


def _row(name, content, hour=0, arrived=0):
    at = [dt.datetime(2026, 1, 1, h) for h in (hour, arrived)]
    return (f"{ROOT}/{name}", at[0], len(content), content, at[1])


def test_names_agree_with_versions_also_where_only_bytes_decide(spark):
    rows = [
        _row("a/1.png", b"old"), _row("a/1.png", b"newer", 1), _row("a/2.png", b"zz"), _row("a/2.png", b"aaaa"),
        _row("b/3.png", b"x"), _row("b/3.png", b"x"), _row("b/4.png", b""),
    ]
    listing = spark.createDataFrame(rows, LISTING)
    names = {tuple(r) for r in current_names(listing).select("path", "modification_time", "length").collect()}
    assert names == {tuple(r) for r in current_versions(listing).select("path", "modification_time", "length").collect()}
    assert {r.file_name for r in list_corpus(listing).collect()} == {"1.png", "2.png", "3.png"}


def test_file_bytes_are_not_read_for_names(spark):
    path = work_path(spark, "test", uuid.uuid4().hex)
    spark.createDataFrame([_row("a/1.png", b"one"), _row("a/2.png", b"two")], LISTING).write.parquet(path)
    plan = list_corpus(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "content" not in plan


def test_exports_hold_all_rows_whatever_the_file_size_limit(spark):
    folder = work_path(spark, "test", uuid.uuid4().hex)
    rows = spark.createDataFrame([(i % 2, i) for i in range(50)], "k int, v int")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    try:
        files.export_csv_per_key(rows, "k", {0: f"{folder}/0.csv", 1: f"{folder}/1.csv", 2: f"{folder}/2.csv"}, ["v"])
        files.export_single_csv(rows, f"{folder}/all.csv")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    counts = [spark.read.option("header", True).csv(f"{folder}/{n}.csv").count() for n in ("0", "1", "2", "all")]
    assert counts == [25, 25, 0, 50]


def test_a_new_selection_replaces_all_of_the_old_one(spark):
    target = posixpath.join(work_path(spark, "test", uuid.uuid4().hex), "selection")
    schema = "v int, class_name string"
    rows = spark.createDataFrame([(1, "rust"), (2, "healthy")], schema)
    files.replace_selection(rows, target, ["class_name"], schema)
    again = files.replace_selection(rows.where("v = 2"), target, ["class_name"], schema)
    assert [tuple(r) for r in again.collect()] == [(2, "healthy")]


def _written(folder):
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


def _search(spark, shift):
    rows = [(1, f"p{i}", i % 2, "train", i % 4 // 2, "grid2", [i % 2 + shift * (i % 3), 1.0]) for i in range(24)]
    schema = "run_id bigint, path string, label int, split string, fold int, backbone string, features array<double>"
    return spark.createDataFrame(rows, schema)
