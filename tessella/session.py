"""Session helpers: the shared work folder and broadcast size checks."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

# Largest size a side may have to be broadcast by ``sized_broadcast``.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 128 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their durable tables (snapshots, logs, models, checkpoints)
    below it, so that every executor sees them and a lost executor loses
    nothing.  The setting is read, never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their tables"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below ``spark.checkpoint.dir``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(posixpath.join(checkpoint_root(spark), "lineage"))


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return posixpath.join(checkpoint_root(spark), "tessella", *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _value_bytes(value: Column, kind: DataType) -> Column:
    """About how many bytes a value takes in a row."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    if isinstance(kind, StructType):
        return sum((_value_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(8))
    if isinstance(kind, (ArrayType, MapType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(value))), F.lit(0))
    return F.lit(8)


def sized_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking its rows and their bytes.

    Above either limit the frame is returned as it is and the planner picks
    a shuffle join, so the hint never ships an unbounded side.  Use it for
    sides that are cheap to count (small input tables, per-task totals);
    sides derived from large inputs are left to adaptive execution, which
    broadcasts a join side at runtime once its measured size is small.
    """
    row_bytes = sum((_value_bytes(df[f"`{f.name}`"], f.dataType) for f in df.schema.fields), F.lit(8))
    size = df.select(row_bytes.cast("long").alias("size")).limit(max_rows + 1)
    rows, total = size.agg(F.count("size"), F.coalesce(F.sum("size"), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and total <= max_bytes else df
