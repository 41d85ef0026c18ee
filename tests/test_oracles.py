"""Every query with reference SQL returns exactly the rows DuckDB computes."""

import pytest

from tessella import entrypoints
from tessella.oracles import ORACLE_SQL

from oracle_support import duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    base = f"{data_dir}/{scale}"
    cols, got = spark_rows(getattr(entrypoints, name)(spark, base))
    want = duck_rows(duck(base), ORACLE_SQL[name], cols)
    assert got == want
