"""Check every job with an exact result against its reference SQL statement in DuckDB."""

import pytest

from farelane.jobs import discover_jobs
from farelane.sql_statements import load_statements
from tests.support import assert_same_rows, query_duckdb

STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        discover_jobs()[name](spark, data_dir), query_duckdb(data_dir, STATEMENTS[name])
    )
