"""Writers: selections by partition, single-file CSV exports, versioned model saves.

Replacing an earlier output never deletes it first: partitioned selections
use dynamic partition overwrite, exports and pointers are renamed over the
old file in one step, and models are written to a fresh version folder that
becomes current only once its manifest exists.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _hadoop_conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(_hadoop_conf(spark))


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    if not exists(spark, path):
        return []
    return [s.getPath().getName() for s in _fs(spark, path).listStatus(_path(spark, path))]


def rename_over(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one step, replacing ``dst`` if it exists."""
    jvm = _jvm(spark)
    parent = _path(spark, dst).getParent()
    _fs(spark, dst).mkdirs(parent)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        _path(spark, dst).toUri(), _hadoop_conf(spark)
    )
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context.rename(_path(spark, src), _path(spark, dst), options)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created in the same run."""
    _fs(spark, path).delete(_path(spark, path), True)


SELECTIONS_SCHEMA = "folder string, written_at timestamp"


def replace_selection(df: DataFrame, path: str, partition_cols: list[str], schema: str) -> DataFrame:
    """Write ``df`` as the whole selection at ``path`` and read it back.

    Every call writes a folder of its own, which a row in the log beside it then
    makes current.  So nothing of an earlier selection stays in view, and a call
    that stops half way changes nothing."""
    spark = df.sparkSession
    folder = posixpath.join(path, uuid.uuid4().hex)
    df.write.partitionBy(*partition_cols).parquet(folder)
    now = datetime.now(timezone.utc)
    append_rows(spark.createDataFrame([(folder, now)], SELECTIONS_SCHEMA).coalesce(1), path + "-log")
    return read_partitioned(spark, folder, schema)


def write_partitioned_selection(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write rows partitioned by ``partition_cols``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a partitioned table with its schema given, so partition values stay text."""
    return spark.read.schema(schema).parquet(path)


def export_single_csv(df: DataFrame, target: str) -> None:
    """Write ``df`` as one CSV file with one header line at ``target``.

    The rows are written by one task into a scratch folder beside the target
    and the part file is renamed over any earlier export.  Materialize
    expensive inputs first: the single task only writes rows.
    """
    spark = df.sparkSession
    parent = posixpath.dirname(target.rstrip("/"))
    staging = posixpath.join(parent, f"_staging-{uuid.uuid4().hex}")
    # Quotes inside a value are doubled, as spreadsheets and other readers expect.
    df.repartition(1).write.option("header", True).option("escape", '"').option("maxRecordsPerFile", 0).csv(staging)
    parts = [n for n in list_names(spark, staging) if n.startswith("part-")]
    if len(parts) > 1:
        raise RuntimeError(f"{len(parts)} part files in {staging} for one export; nothing was replaced")
    if parts:
        rename_over(spark, posixpath.join(staging, parts[0]), target)
    else:
        header = ",".join(df.columns)
        spark.createDataFrame([(header,)], "value string").write.text(staging + "-header")
        name = [n for n in list_names(spark, staging + "-header") if n.startswith("part-")][0]
        rename_over(spark, posixpath.join(staging + "-header", name), target)
        remove_own(spark, staging + "-header")
    remove_own(spark, staging)


def write_files(df: DataFrame, folder: str) -> int:
    """Write each row's ``content`` as a file of its own at ``path`` below
    ``folder``, and return how many.  Executors write them, straight to the
    store that ``folder`` names; a task that runs again writes the same files."""
    from pyarrow import fs

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or ":/" in folder else f"file://{folder}")
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                target = posixpath.join(root, path)
                store.create_dir(posixpath.dirname(target), recursive=True)
                with store.open_output_stream(target, compression=None) as file:
                    file.write(content)
            yield pd.DataFrame({"files": [len(batch)]})

    written = df.select("path", "content").mapInPandas(write, "files long")
    return written.agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


def physical_path(store: str | None, logical: str) -> str:
    """Where a logical path (e.g. ``file:/mnt/models/Grid4_LinearSVC``) is stored:
    itself, or below ``store`` when one is given."""
    if store is None:
        return logical
    bare = logical.split(":", 1)[1] if ":" in logical.split("/", 1)[0] else logical
    return posixpath.join(store, bare.lstrip("/"))


def save_versioned_model(spark: SparkSession, model, root: str, manifest: dict) -> str:
    """Save an MLlib model to a new version folder below ``root``, then its
    manifest; a version without a manifest is never current."""
    version = f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    folder = posixpath.join(root, version)
    model.write().save(posixpath.join(folder, "model"))
    spark.createDataFrame([manifest]).coalesce(1).write.json(posixpath.join(folder, "manifest"))
    return folder


def current_model_version(spark: SparkSession, root: str) -> str | None:
    """The newest version folder below ``root`` whose manifest was written."""
    versions = sorted(n for n in list_names(spark, root) if n.startswith("v-"))
    for name in reversed(versions):
        folder = posixpath.join(root, name)
        if exists(spark, posixpath.join(folder, "manifest", "_SUCCESS")):
            return folder
    return None


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table; a failed append leaves no visible rows."""
    df.write.mode("append").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def export_csv_per_key(df: DataFrame, key: str, targets: dict, columns: list[str]) -> None:
    """Write one CSV file (one header line) per value of ``key`` to ``targets[value]``.

    One job writes every file: rows are hash-partitioned by ``key`` so each
    value's rows sit in one task, which writes them under its own partition
    folder; each single part file is then renamed over any earlier export.
    Keys without rows get a header-only file.
    """
    spark = df.sparkSession
    if not targets:
        return
    parent = posixpath.dirname(next(iter(targets.values())).rstrip("/"))
    staging = posixpath.join(parent, f"_staging-{uuid.uuid4().hex}")
    (
        df.select(key, *columns)
        .repartition(F.col(key))
        .sortWithinPartitions(key, *columns)
        .write.option("header", True)
        .option("maxRecordsPerFile", 0)
        .partitionBy(key)
        .csv(staging)
    )
    header_dir = None
    for value, target in targets.items():
        folder = posixpath.join(staging, f"{key}={value}")
        parts = [n for n in list_names(spark, folder) if n.startswith("part-")]
        if len(parts) > 1:
            raise RuntimeError(f"{len(parts)} part files in {folder} for one export; nothing was replaced")
        if parts:
            rename_over(spark, posixpath.join(folder, parts[0]), target)
            continue
        if header_dir is None:
            header_dir = staging + "-header"
            spark.createDataFrame([(",".join(columns),)], "value string").coalesce(1).write.text(header_dir)
        name = [n for n in list_names(spark, header_dir) if n.startswith("part-")][0]
        copy = posixpath.join(header_dir, f"copy-{uuid.uuid4().hex}")
        _jvm(spark).org.apache.hadoop.fs.FileUtil.copy(
            _fs(spark, header_dir), _path(spark, posixpath.join(header_dir, name)),
            _fs(spark, copy), _path(spark, copy), False, _hadoop_conf(spark),
        )
        rename_over(spark, copy, target)
    if header_dir is not None:
        remove_own(spark, header_dir)
    remove_own(spark, staging)
