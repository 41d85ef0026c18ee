"""Join sides are broadcast only within a limit on rows and on bytes."""

from pyspark.sql import functions as F

from tessella.session import sized_broadcast


def _hinted(df) -> bool:
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_rows_and_bytes_are_both_checked(spark):
    few = spark.range(20).select("id", F.repeat(F.lit("x"), 1000).alias("text"), F.array("id").alias("ids"))
    assert _hinted(sized_broadcast(few))
    assert not _hinted(sized_broadcast(few, max_rows=19))
    assert not _hinted(sized_broadcast(few, max_bytes=10_000))
    assert _hinted(sized_broadcast(few.limit(0)))
