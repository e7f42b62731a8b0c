"""Tests that each query with a SQL equivalent matches DuckDB's result for that SQL."""

import pytest

from regmill.queries.directory import discover_queries
from regmill.queries.sql import render_query_sql, list_sql_queries
from tests.compare import assert_same_rows, collect_records, run_sql
from tests.sessions import LARGE_TABLE_CONF, configured

# Queries that join or sort on potentially skewed keys.
SKEW_AWARE_QUERIES = [
    "correction_chains",
    "correction_links",
    "counterparty_groups",
    "counterparty_rank",
    "current_file_versions",
    "duplicate_submissions",
    "price_outliers",
    "same_party_both_sides",
    "sender_scorecard",
    "stream_transaction_envelope",
    "stream_transaction_state",
    "trade_history",
    "trade_lineage",
    "trade_with_envelope",
    "transaction_sequence_errors",
    "uncancelled_transactions",
    "venue_matching",
]


def check(query_result, name, data_dir):
    expected = run_sql(render_query_sql(name), data_dir)
    assert expected, "the data does not exercise this query"
    assert_same_rows(query_result(data_dir), expected)


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_duckdb_on_original_tables(query_result, data_dir, name):
    check(query_result, name, data_dir)


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_duckdb_on_fuzzed_tables(query_result, scrambled_dir, name):
    check(query_result, name, scrambled_dir)


@pytest.mark.parametrize(
    "name",
    [
        "new_regime_load",
        "quarantine_resolution",
        "reconciliation_break_model",
        "valuation_anomalies",
    ],
)
def test_skew_handling_preserves_results(spark, data_dir, name):
    expected = collect_records(discover_queries()[name](spark, data_dir))
    with configured(spark, LARGE_TABLE_CONF):
        assert_same_rows(discover_queries()[name](spark, data_dir), expected)


@pytest.fixture(scope="class")
def every_key_is_hot(spark):
    with configured(spark, LARGE_TABLE_CONF):
        yield


@pytest.mark.usefixtures("every_key_is_hot")
class TestWithHotKeys:
    @pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
    def test_matches_duckdb_on_fuzzed_tables(self, query_result, scrambled_dir, name):
        check(query_result, name, scrambled_dir)
