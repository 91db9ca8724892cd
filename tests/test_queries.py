"""Tests for the predefined queries in the catalog."""

import pytest
from tickscale.plans.catalog import QUERIES
from tickscale.plans.sql import has_statement

EXACT_QUERIES = [name for name in QUERIES if has_statement(name)]


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_market, name):
    assert QUERIES[name](spark, empty_market).collect() == []
