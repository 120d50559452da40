"""Tests that every query with a reference SQL statement exactly matches DuckDB's result for that statement.

Each query runs on the sample tables, on empty tables, and on messy, skewed tables with broadcast joins disabled.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from slipgauge.catalog import COMMANDS
from slipgauge.plain_sql import load_statement, list_statement_names
from tests.support.compare import assert_tables_equal, run_sql
from tests.support.settings import LARGE_SCALE_CONF, session_settings


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(request, spark) -> dict[str, Future]:
    """Return a future for each selected query. Comparisons run concurrently because each spends most of its time waiting."""
    source = request.getfixturevalue(f"{request.param}_source")
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def assert_matches_sql(name: str) -> None:
        expected = run_sql(source, load_statement(name))
        assert expected.num_rows > 0 or request.param == "empty"
        assert_tables_equal(COMMANDS[name](spark, source), expected)

    with session_settings(
        spark, LARGE_SCALE_CONF if request.param == "messy" else {}
    ), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(assert_matches_sql, name)
            for name in sorted(selected_names)
        }


@pytest.mark.parametrize("name", sorted(list_statement_names() & set(COMMANDS)))
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
