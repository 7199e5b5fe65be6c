"""Check that every query with a SQL equivalent matches the DuckDB result."""

import pytest

from rarescore.queries import (
    codebook,
    evaluation,
    inputs,
    sampling,
    scores,
    streams,
)
from tests.support import assert_matches_sql


def collect_sql_query_params(*modules):
    return [
        pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
        for module in modules
        for name, query in vars(module).items()
        if hasattr(module, f"{name.upper()}_SQL")
        and query.__module__ == module.__name__
    ]


QUERIES = [
    *collect_sql_query_params(sampling, codebook, scores, evaluation, streams),
]


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_matches_sql_on_edge_cases(spark, invented_dir, query, sql):
    assert_matches_sql(query(spark, invented_dir), sql, invented_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_matches_sql_on_supplied_tables_without_broadcast_joins(
    spark, supplied_dir, query, sql
):
    assert_matches_sql(query(spark, supplied_dir), sql, supplied_dir)
