"""Each analysis with a SQL statement of its result equals that SQL run in DuckDB."""

import pytest

from tests.compare import duckdb_over, rows_of_duckdb, rows_of_spark, same_bag
from tests.conftest import data_root
from ward_analytics import jobs
from ward_analytics.plans import reference_sql, reference_sql_names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, folder):
    data_dir = f"{data_root()}/{folder}"
    expected = rows_of_duckdb(duckdb_over(data_dir), reference_sql(name))
    got = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    ok, msg = same_bag(got, expected)
    assert ok, f"{name} on {folder}: {msg}"
