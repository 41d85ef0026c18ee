"""Running totals over an ordering, without putting a hot group in one task.

A plain ``Window.partitionBy(group).orderBy(...)`` sends every row of a group
to a single task, so one group holding a third of the data would hold a third
of the work.  Here the rows are range-partitioned on (group, order), which
spreads a hot group over many tasks; each task's per-group sums form a small
table (at most partitions + groups rows) whose prefix sums give every task its
starting offset, and a window inside each (task, group) slice finishes the
totals.  The range-partitioned rows are checkpointed so the two passes see the
same partition assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.session import cut_lineage, sized_broadcast

PART = "_range_part"


def _order(cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    descending: bool = False,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same group up to and
    including this one in the given order.  Group keys must not be null and
    order keys should be unique within a group (ties get an arbitrary order).
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order(order_cols, descending)
    ranged = cut_lineage(
        df.repartitionByRange(parts, *[F.col(g) for g in group_cols], *order)
        .withColumn(PART, F.spark_partition_id())
    )
    per_part = ranged.groupBy(PART, *group_cols).agg(
        *[F.sum(v).alias(v) for v in value_cols]
    )
    before = (
        Window.partitionBy(*group_cols)
        .orderBy(PART)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_part.select(
        PART,
        *group_cols,
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_offset_{v}") for v in value_cols],
    )
    joined = ranged.join(sized_broadcast(offsets), [PART, *group_cols])
    upto = (
        Window.partitionBy(PART, *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.sum(v).over(upto) + F.col(f"_offset_{v}")).alias(f"{prefix}{v}") for v in value_cols],
    )


def rank_within(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str = "rank"
) -> DataFrame:
    """1-based position of each row in its group by ``order_cols``, skew-safe."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_totals(ones, group_cols, order_cols, ["_one"])
    return ranked.withColumn(name, F.col("cum__one").cast("int")).drop("_one", "cum__one")
