"""Test that query results match their SQL definitions, where available, run in DuckDB."""

from __future__ import annotations

import pytest

from shelfcast.plans.catalog import discover_queries
from shelfcast.plans.definitions import load_sql_files
from tests.support import assert_same_rows, create_duckdb_connection, run_sql_definition

pytestmark = pytest.mark.usefixtures("side_by_side")

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in load_sql_files()]
# SQL has no tail probability functions, so these definitions cover only the columns before the p-value.
STATISTIC_SQL_BY_QUERY = {
    "promo_mann_whitney": "mann_whitney_statistic",
    "promo_welch_test": "welch_statistic",
    "store_type_anova_levene": "variance_analysis_statistics",
    "store_type_kruskal": "kruskal_statistic",
    "promo_stockout_chi_square": "chi_square_statistic",
    "demand_normality_check": "jarque_bera_statistic",
}
# On the sample data, run only each pipeline's final query, which also covers its upstream steps.
SAMPLE_DATA_QUERIES = [
    "pos_csv_parse",
    "business_question_report",
    "store_health_score",
    "baseline_backtest",
]
CASES = [("odd_chain", name) for name in QUERIES_WITH_SQL] + [
    ("sample", name) for name in SAMPLE_DATA_QUERIES
]


@pytest.fixture(scope="module")
def folders(chain, data_dir):
    return {"odd_chain": chain, "sample": str(data_dir / "sf0.001")}


@pytest.fixture(scope="module")
def connections(folders):
    return {
        dataset: create_duckdb_connection(folder) for dataset, folder in folders.items()
    }


@pytest.mark.parametrize("tables, name", CASES)
def test_query_matches_sql_definition(spark, tables, name, folders, connections):
    result_df = QUERIES[name](spark, folders[tables])
    assert_same_rows(result_df, run_sql_definition(connections[tables], name))


@pytest.mark.parametrize("name", STATISTIC_SQL_BY_QUERY)
def test_statistic_matches_sql_definition(spark, name, chain, connections):
    expected = run_sql_definition(
        connections["odd_chain"], STATISTIC_SQL_BY_QUERY[name]
    )
    assert_same_rows(
        QUERIES[name](spark, chain).toArrow().select(expected.column_names), expected
    )
