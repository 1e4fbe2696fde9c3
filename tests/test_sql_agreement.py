"""Tests that each query returns the same rows as its reference SQL, where one exists."""

import pytest

from funnelfit.queries import (
    attribution,
    attribution_sql,
    choice_tables,
    choice_tables_sql,
    ingest,
    ingest_sql,
    paths,
    paths_sql,
    scoring,
    scoring_sql,
    steps,
    steps_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_MODULES = {
    attribution: attribution_sql,
    paths: paths_sql,
    choice_tables: choice_tables_sql,
    scoring: scoring_sql,
    ingest: ingest_sql,
    steps: steps_sql,
}


def cases(*modules):
    return [
        pytest.param(query, getattr(SQL_MODULES[module], name.upper()), id=name)
        for module in modules
        for name, query in vars(module).items()
        if callable(query)
        and name[0].islower()
        and hasattr(SQL_MODULES[module], name.upper())
    ]


def assert_query_matches_sql(spark, input_dir, query, sql):
    actual = query(spark, input_dir).toArrow()
    expected = run_sql(input_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("query", "sql"), cases(*SQL_MODULES))
def test_query_matches_sql_on_typical_data(spark, data_dir, query, sql):
    assert_query_matches_sql(spark, data_dir, query, sql)


@pytest.mark.parametrize(("query", "sql"), cases(*SQL_MODULES))
def test_query_matches_sql_on_edge_cases(spark, odd_dir, query, sql):
    assert_query_matches_sql(spark, odd_dir, query, sql)


@pytest.mark.usefixtures("skewed")
@pytest.mark.parametrize(("query", "sql"), cases(attribution, paths, choice_tables))
def test_query_matches_sql_on_edge_cases_with_hot_keys(spark, odd_dir, query, sql):
    assert_query_matches_sql(spark, odd_dir, query, sql)


@pytest.mark.usefixtures("skewed")
def test_refresh_attribution_matches_sql_with_hot_keys(spark, odd_dir):
    assert_query_matches_sql(
        spark, odd_dir, ingest.refresh_attribution, ingest_sql.REFRESH_ATTRIBUTION
    )
