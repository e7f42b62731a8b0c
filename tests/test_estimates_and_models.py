"""Tests approximate aggregations and ML models against exact results and simple baselines."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from regmill.plans.emir import TRADE_FIELDS
from regmill.queries import markets, trades
from regmill.queries.sql import render_query_sql
from regmill.reports import models
from regmill.reports.basis import POSITION_KEY, get_daily_positions
from regmill.sources.tables import read_table
from tests.compare import assert_same_rows, collect_records, run_sql
from tests.scramble import set_nested_value


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_dir", "scrambled_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def select(data_dir, columns, view, clauses=""):
    return run_sql(
        f"SELECT {columns} FROM ({render_query_sql(f'views/{view}')}) {clauses}",
        data_dir,
    )


def test_distinct_counts_are_within_five_percent(spark, tables):
    columns = """arrival_date AS day, count(*) AS row_count,
        count(DISTINCT [executing_party_lei, transaction_id]) FILTER (is_identified) transactions,
        count(DISTINCT executing_party_lei) firms, count(DISTINCT instrument_isin) instruments"""
    exact = select(
        tables, columns, "transaction_reports", "GROUP BY ROLLUP (arrival_date)"
    )
    estimates = {
        row["day"]: row
        for row in collect_records(markets.approx_distinct_counts(spark, tables))
    }
    assert len(estimates) == len(exact)
    for row in exact:
        assert estimates[row["day"]]["row_count"] == row["row_count"]
        for name in ("transactions", "firms", "instruments"):
            assert estimates[row["day"]][name] == pytest.approx(row[name], rel=0.05)


def test_delay_quantiles_are_within_rank_tolerance(spark, tables):
    delay_expr = (
        "floor((epoch_us(file_modification_time) - epoch_us(trade_dt)) / 1000000)"
    )
    columns = f"submitting_party_lei AS firm, list_sort(list({delay_expr})) AS delays"
    exact = select(
        tables, columns, "transaction_reports", "WHERE trade_dt IS NOT NULL GROUP BY 1"
    )
    estimates = {
        row[0]: row for row in markets.approx_delay_quantiles(spark, tables).collect()
    }
    assert len(estimates) == len(exact)
    for firm, delays in (row.values() for row in exact):
        assert (estimates[firm].reports, estimates[firm].max_delay) == (
            len(delays),
            delays[-1],
        )
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            estimate = estimates[firm][name]
            tolerance = 0.005 * len(delays) + 1
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(delays)
                <= max_rank + tolerance
            )


def test_frequent_instruments_are_exact(spark, tables):
    columns = (
        "instrument_isin, count(*) AS reports, sum(count(*)) OVER () AS total_reports"
    )
    clauses = "WHERE instrument_isin IS NOT NULL GROUP BY 1 QUALIFY 100 * reports >= total_reports"
    expected = select(tables, columns, "transaction_reports", clauses)
    assert_same_rows(markets.frequent_instruments(spark, tables), expected)


def test_break_model_holdout_log_loss_is_no_worse_than_group_baseline(spark, large_dir):
    confirmation_expr = "coalesce(deal.TradConf.Confd.Tp, deal.TradConf.NonConfd.Tp)"
    columns = f"reporter_lei, trade_id, asset_class, is_cleared, {confirmation_expr}"
    positions = [
        tuple(row.values()) for row in select(large_dir, columns, "latest_positions")
    ]
    group_by_key = {position[:2]: position[2:] for position in positions}
    predictions = trades.reconciliation_break_model(spark, large_dir).collect()
    assert sorted(row[:2] for row in predictions) == sorted(group_by_key)
    assert all(0 < row.probability < 1 for row in predictions)
    assert all(
        (row.label is None) == (row.split == "unlabelled") for row in predictions
    )

    train_counts = Counter(
        (group_by_key[row[:2]], row.label)
        for row in predictions
        if row.split == "train"
    )
    test_rows = [row for row in predictions if row.split == "test"]
    assert len(test_rows) >= 300 and {row.trade_id[-1] for row in test_rows} == set(
        "048C"
    )
    model_loss = baseline_loss = 0.0
    for row in test_rows:
        group = group_by_key[row[:2]]
        model_loss -= math.log(row.probability if row.label else 1 - row.probability)
        baseline_loss -= math.log(
            (train_counts[group, row.label] + 1)
            / (train_counts[group, 0] + train_counts[group, 1] + 2)
        )
    assert model_loss <= baseline_loss


def compute_best_k_means_cost(points, k=5, num_runs=10):
    random, costs = np.random.default_rng(0), []
    for _ in range(num_runs):
        centroids = [random.choice(points)]
        while len(centroids) < k:
            weights = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids.append(random.choice(points, p=weights / weights.sum()))
        for _ in range(100):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = [
                points[labels == cluster].mean(axis=0) for cluster in set(labels)
            ]
        costs.append(((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segment_cost_is_close_to_k_means_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    shares = [
        f"count(*) FILTER (asset_class = '{name}')" for name in models.ASSET_CLASSES
    ]
    shares = ", ".join(
        f"{share} / count(*)" for share in [*shares, "count(*) FILTER (is_cleared)"]
    )
    expected = select(
        data_dir, f"reporter_lei, count(*), {shares}", "latest_positions", "GROUP BY 1"
    )
    actual = trades.reporter_segments(spark, data_dir).collect()
    assert sorted(row[:-1] for row in actual) == sorted(
        tuple(row.values()) for row in expected
    )

    segments = defaultdict(list)
    for row in actual:
        segments[row.segment].append(row[2:-1])
    assert sorted(segments) == [0, 1, 2, 3, 4]
    cost = sum(
        ((points - np.mean(points, axis=0)) ** 2).sum() for points in segments.values()
    )
    assert (
        cost
        <= 1.25 * compute_best_k_means_cost(np.array([row[2:-1] for row in actual]))
        + 1e-12
    )


@pytest.mark.parametrize("classes", [1, 3, 5])
def test_assigns_one_segment_per_profile_for_up_to_k_profiles(spark, classes):
    schema = """file_path string, file_modification_time timestamp, corrupted_record string,
        payload struct<
            CtrPtySpcfcData struct<CtrPty struct<RptgCtrPty struct<
                Id struct<Lgl struct<Id struct<LEI string>>>>>>,
            CmonTradData struct<
                CtrctData struct<AsstClss string>, TxData struct<TxId struct<UnqTxIdr string>>>>"""
    rows = [{} for _ in range(12)]
    for i, row in enumerate(rows):
        values = {"reporter_lei": f"F{i}", "trade_id": "T"}
        values["asset_class"] = models.ASSET_CLASSES[i % classes]
        for name, value in values.items():
            set_nested_value(
                row, f"payload.{TRADE_FIELDS.fields[name].paths[0]}", value
            )
    actual = models.cluster_reporters(spark.createDataFrame(rows, schema)).collect()
    assert (
        len({row[2:] for row in actual})
        == len({row.segment for row in actual})
        == classes
    )


def test_injected_valuation_outliers_rank_highest(spark, large_dir):
    # Inject synthetic outliers by multiplying a sample of valuations by 1,000.
    amount_path = "CtrPtySpcfcData.Valtn.CtrctVal.Amt._VALUE"
    raw_df = read_table(spark, large_dir, "emir_bronze")
    is_inflated = (
        F.pmod(F.xxhash64("file_path", f"payload.{amount_path}"), F.lit(100)) == 0
    )
    inflated_payload = F.col("payload").withField(
        amount_path, F.col(f"payload.{amount_path}") * 1_000
    )
    perturbed_df = raw_df.withColumns(
        {
            "is_inflated": is_inflated,
            "payload": F.when(is_inflated, inflated_payload).otherwise(
                F.col("payload")
            ),
        }
    )
    key_columns = (*POSITION_KEY, "reporting_ts")
    valuations_df = get_daily_positions(
        perturbed_df, "is_inflated", "notional_first_leg_amount"
    ).dropna()
    injected_keys = set(
        valuations_df.filter("is_inflated").select(*key_columns).collect()
    )
    ranked = sorted(
        models.find_valuation_outliers(perturbed_df).collect(),
        key=lambda r: r.anomaly_rank,
    )

    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert (
        len(injected_keys & {row[:3] for row in ranked})
        >= 0.95 * len(injected_keys)
        > 50
    )
    top_keys = {row[:3] for row in ranked[: 2 * len(injected_keys)]}
    assert len(injected_keys & top_keys) >= 0.9 * len(injected_keys)
    assert all(
        row.anomaly_rank == 1 + sum(r.score > row.score for r in ranked)
        for row in ranked
    )
    assert len(ranked) <= 0.03 * valuations_df.count()
