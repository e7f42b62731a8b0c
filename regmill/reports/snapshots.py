"""Reports on the history and daily snapshots of EMIR positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regmill.functions.dates import utc_date, utc_hour
from regmill.functions.values import decimal_sum, failed_checks, apply_sign
from regmill.operators.frames import drop_null_rows
from regmill.operators.ordered import (
    first_after,
    greatest_per_key,
    last_before,
    sum_after,
    sum_before,
    with_window_aggregates,
)
from regmill.reports.basis import (
    ACTION_TYPE_COLUMN,
    IS_OPEN,
    POSITION_KEY,
    RECENCY_ORDER,
    get_daily_positions,
    select_position_reports,
)

# A change in any of these columns creates a new version of a trade.
TERMS = (
    "notional_first_leg_amount",
    "notional_first_leg_ccy",
    "expiration_dt",
    "early_termination_dt",
)
# Columns that must match between both sides of a trade. Their valuations must also net to zero.
RECONCILIATION_COLUMNS = (
    "contract_type",
    "notional_first_leg_amount",
    "notional_first_leg_ccy",
    "expiration_dt",
)


def build_term_history(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, merging consecutive reports with equal terms into one version."""
    reports = drop_null_rows(select_position_reports(raw_df, *TERMS), "reporting_ts")
    ts_column, *tie_breakers = RECENCY_ORDER
    hour = utc_hour(ts_column).alias("hour")
    snapshots = greatest_per_key(
        reports, [*POSITION_KEY, ts_column], tie_breakers
    ).select(
        *POSITION_KEY,
        ts_column,
        hour,
        F.struct(*TERMS).alias("terms"),
        F.lit(1).alias("one"),
    )
    snapshot_aggs = {"previous_terms": last_before("terms"), "later": sum_after("one")}
    version_starts = with_window_aggregates(
        snapshots, POSITION_KEY, [ts_column], "hour", snapshot_aggs
    ).filter("terms IS DISTINCT FROM previous_terms")
    version_aggs = {
        "earlier_versions": sum_before("one"),
        "valid_to": first_after(ts_column),
        "later_than_next": first_after("later"),
    }
    return with_window_aggregates(
        version_starts, POSITION_KEY, [ts_column], "hour", version_aggs
    ).select(
        *POSITION_KEY,
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        F.col(ts_column).alias("valid_from"),
        "valid_to",
        "terms.*",
        (F.col("later") - F.coalesce("later_than_next", F.lit(-1))).alias("snapshots"),
    )


def count_daily_changes(raw_df: DataFrame) -> DataFrame:
    """Count the trades added, removed or changed since each reporter's previous reporting day.

    Positions are compared with their previous snapshot and then aggregated, so the reporter window
    processes one row per day rather than one per trade.
    """
    position_window = Window.partitionBy(*POSITION_KEY).orderBy("day")
    terms = F.struct(*TERMS)
    position_changes = get_daily_positions(raw_df, *TERMS).select(
        "reporter_lei",
        "day",
        F.lag("day").over(position_window).alias("last_seen"),
        (~terms.eqNullSafe(F.lag(terms).over(position_window))).alias("differs"),
    )
    # `last_seen` is never after the reporter's previous day, so only its maximum can match that day.
    daily_counts = (
        position_changes.groupBy("reporter_lei", "day", "last_seen")
        .agg(F.count("*").alias("trades"), F.count_if("differs").alias("changed"))
        .groupBy("reporter_lei", "day")
        .agg(
            F.sum("trades").alias("present"),
            F.max(F.struct("last_seen", "trades", "changed")).alias("most_recent"),
        )
    )
    reporter_window = Window.partitionBy("reporter_lei").orderBy("day")
    previous_day = F.lag("day").over(reporter_window)
    carried_over = F.when(
        F.col("most_recent.last_seen") == previous_day, F.col("most_recent")
    )
    retained_count, changed_count = (
        F.coalesce(carried_over[name], F.lit(0)) for name in ("trades", "changed")
    )
    return daily_counts.select(
        "reporter_lei",
        "day",
        previous_day.alias("previous_day"),
        (F.col("present") - retained_count).alias("appeared"),
        (F.lag("present", default=0).over(reporter_window) - retained_count).alias(
            "vanished"
        ),
        changed_count.alias("changed"),
        (retained_count - changed_count).alias("unchanged"),
    )


def reconcile_trade_sides(raw_df: DataFrame) -> DataFrame:
    """Reconcile each side's daily trade report with the counterparty's and list mismatched fields."""
    sides = get_daily_positions(
        raw_df, "other_cp_lei", "contract_value_sign", *RECONCILIATION_COLUMNS
    ).filter("other_cp_lei != reporter_lei")
    lei_columns = ("reporter_lei", "other_cp_lei")
    # Each window partition has at most two rows, however many firms use the same trade ID.
    pair_window = Window.partitionBy(
        "trade_id", "day", F.sort_array(F.array(*lei_columns))
    ).orderBy(*lei_columns)
    signed_value = apply_sign(F.col("contract_value"), F.col("contract_value_sign"))
    paired = sides.withColumn(
        "own", F.struct(*RECONCILIATION_COLUMNS, signed_value.alias("worth"))
    ).withColumn(
        "partner",
        F.coalesce(F.lag("own").over(pair_window), F.lead("own").over(pair_window)),
    )
    reporter_side = F.col("own")
    counterparty_side = F.col("partner")
    mismatches = {
        name: ~reporter_side[name].eqNullSafe(counterparty_side[name])
        for name in RECONCILIATION_COLUMNS
    }
    mismatches["contract_value"] = ~reporter_side.worth.eqNullSafe(
        -counterparty_side.worth
    )
    status = (
        F.when(counterparty_side.isNull(), "UNPAIRED")
        .when(F.size("breaks") == 0, "MATCHED")
        .otherwise("BROKEN")
    )
    reconciled = paired.withColumn(
        "breaks", F.when(counterparty_side.isNotNull(), failed_checks(mismatches))
    )
    return reconciled.select(
        "trade_id", "day", *lei_columns, status.alias("status"), "breaks"
    )


def rollup_outstanding_notional(raw_df: DataFrame) -> DataFrame:
    """Roll up daily open and cleared notional by product (level 0), asset class (1) and total (2)."""
    group_columns = ("day", "notional_first_leg_ccy")
    product_columns = ("asset_class", "contract_type")
    amount = F.col("notional_first_leg_amount")
    measures = {
        "positions": F.count("*"),
        "cleared_positions": F.count_if("is_cleared"),
        "notional": decimal_sum(amount),
        "cleared_notional": decimal_sum(F.when(F.col("is_cleared"), amount)),
    }
    term_columns = ("notional_first_leg_ccy", "notional_first_leg_amount", "is_cleared")
    # Pre-aggregate at the finest grain so grouping sets do not expand each position into three rows.
    product_totals = (
        get_daily_positions(raw_df, ACTION_TYPE_COLUMN, *product_columns, *term_columns)
        .filter(IS_OPEN)
        .groupBy(*group_columns, *product_columns)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    grouping_sets = [
        [*group_columns, *product_columns[:depth]]
        for depth in range(len(product_columns) + 1)
    ]
    level = (F.grouping("asset_class") + F.grouping("contract_type")).cast("int")
    totals = product_totals.groupingSets(
        grouping_sets, *group_columns, *product_columns
    ).agg(level.alias("level"), *(F.sum(name).alias(name) for name in measures))
    return totals.select(*group_columns, "level", *product_columns, *measures)


def count_stale_valuations(raw_df: DataFrame, stale_after_days: int = 7) -> DataFrame:
    """Count positions with a missing or stale valuation per reporter and day."""
    age_days = F.when(
        F.isnotnull("contract_value"), F.datediff("day", utc_date("valuation_ts"))
    )
    return (
        get_daily_positions(raw_df, "valuation_ts")
        .groupBy("reporter_lei", "day")
        .agg(
            F.count("*").alias("positions"),
            F.count_if(age_days.isNull()).alias("unvalued"),
            F.count_if(age_days > stale_after_days).alias("stale"),
            F.max(age_days).alias("max_age_days"),
        )
    )
