"""Test that every job with an exact result matches its equivalent SQL on both realistic and edge-case data."""

from functools import partial

import pytest

from tests.support import assert_same_table, connect_duckdb
from thresher.cli import discover_jobs
from thresher.plans.parallel import run_concurrently
from thresher.queries.equivalent_sql import equivalent_sql

STATEMENTS = equivalent_sql()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_equivalent_sql(spark, medium_dir, awkward_dir, name):
    def assert_matches_sql(data_dir: str) -> None:
        expected = connect_duckdb(data_dir).sql(STATEMENTS[name]).to_arrow_table()
        assert_same_table(discover_jobs()[name](spark, data_dir), expected)

    run_concurrently(
        spark,
        [
            partial(assert_matches_sql, medium_dir),
            partial(assert_matches_sql, awkward_dir),
        ],
    )
