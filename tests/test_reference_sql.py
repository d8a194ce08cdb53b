"""Each report with a reference SQL statement gives the same rows as DuckDB."""

import pytest

from tidemark import jobs
from tidemark.plans import reference_sql, reference_sql_names

from oracle import assert_same_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sf0001(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_odd_rows(spark, name):
    import os

    from conftest import data_root

    odd = os.path.join(data_root(), "odd")
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, reference_sql(name))
