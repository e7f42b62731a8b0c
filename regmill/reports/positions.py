"""Reports on the current state of EMIR positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmill.functions.dates import utc_date
from regmill.functions.values import decimal_sum, apply_sign
from regmill.operators.frames import drop_null_rows
from regmill.operators.mapping import FieldRule, value
from regmill.operators.ordered import greatest_per_key
from regmill.plans.emir import TRANSACTION_DATA_PATH, SCHEDULES
from regmill.plans.table import PAYLOAD, REPORTING_DATE
from regmill.reports.basis import (
    ACTION_TYPE_COLUMN,
    POSITION_KEY,
    RECENCY_ORDER,
    latest_positions,
    get_open_positions,
    select_position_reports,
)
from regmill.schemas.paths import find_leaves

# Maps each commodity taxonomy level to its XML element name, which is the same in every branch.
PRODUCT_LEVELS = {
    "base_product": "BasePdct",
    "sub_product": "SubPdct",
    "additional_sub_product": "AddtlSubPdct",
}
_PERIOD_FIELDS = {"start": "UadjstdFctvDt", "end": "UadjstdEndDt"}
_PAYMENT_FIELDS = {
    "payer_lei": "PmtPyer.Lgl.LEI",
    "receiver_lei": "PmtRcvr.Lgl.LEI",
    "payment_type": "PmtTp.Tp",
    "ccy": "PmtAmt.Amt._Ccy",
    "amount": "PmtAmt.Amt._VALUE",
    "sign": "PmtAmt.Sgn",
    "payment_dt": "PmtDt",
}


def get_latest_states(raw_df: DataFrame) -> DataFrame:
    """Return the latest state and report count of each position, including terminated ones."""
    term_columns = (
        "other_cp_lei",
        "asset_class",
        ACTION_TYPE_COLUMN,
        "notional_first_leg_amount",
        "notional_first_leg_ccy",
        "contract_value",
        "contract_value_sign",
    )
    reports = select_position_reports(raw_df, *term_columns)
    return greatest_per_key(
        reports, POSITION_KEY, RECENCY_ORDER, report_count=F.count("*")
    ).select(
        *POSITION_KEY,
        "reporting_ts",
        utc_date("file_modification_time").alias(REPORTING_DATE),
        "file_path",
        *term_columns,
        "report_count",
    )


def compute_exposures(raw_df: DataFrame) -> DataFrame:
    """Compute the net and positive exposure of open positions per counterparty pair and currency."""
    group_columns = ("reporter_lei", "other_cp_lei", "contract_value_ccy")
    signed_value = apply_sign(F.col("contract_value"), F.col("contract_value_sign"))
    return (
        get_open_positions(raw_df, *group_columns, "contract_value_sign")
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("positions"),
            F.count("contract_value").alias("valued_positions"),
            decimal_sum(signed_value).alias("net_value"),
            decimal_sum(F.when(signed_value > 0, signed_value)).alias("positive_value"),
        )
    )


def aggregate_commodity_positions(raw_df: DataFrame) -> DataFrame:
    """Aggregate open commodity positions by product, including the top reporter by quantity."""
    payload_schema = raw_df.schema[PAYLOAD].dataType
    level_rules = [
        value(
            level,
            *find_leaves(
                payload_schema, element, below=f"{TRANSACTION_DATA_PATH}.Cmmdty"
            ),
        )
        for level, element in PRODUCT_LEVELS.items()
    ]
    holdings = (
        drop_null_rows(
            get_open_positions(raw_df, *level_rules, "notional_first_leg_total_qty"),
            "base_product",
        )
        .groupBy(*PRODUCT_LEVELS, "reporter_lei")
        .agg(
            F.count("*").alias("positions"),
            decimal_sum("notional_first_leg_total_qty").alias("held"),
        )
    )
    return holdings.groupBy(*PRODUCT_LEVELS).agg(
        F.sum("positions").alias("positions"),
        F.count("*").alias("reporters"),
        decimal_sum("held").alias("quantity"),
        F.min(F.struct(-F.col("held"), "reporter_lei"))["reporter_lei"].alias(
            "top_reporter_lei"
        ),
        F.max("held").alias("top_quantity"),
    )


def find_schedule_errors(raw_df: DataFrame) -> DataFrame:
    """Count inverted periods, gaps and overlaps per current schedule. End dates are inclusive."""
    schedule_rules = [
        _pruned_array_field(name, path, _PERIOD_FIELDS)
        for name, (path, _) in SCHEDULES.items()
    ]
    schedules = latest_positions(raw_df, *schedule_rules).unpivot(
        list(POSITION_KEY), list(SCHEDULES), "schedule_type", "entries"
    )

    def to_sortable_period(entry: Column, index: Column) -> Column:
        return F.struct(
            entry.start.alias("start"), index.alias("place"), entry.end.alias("end")
        )

    periods_with_start = F.filter(
        F.transform("entries", to_sortable_period),
        lambda entry: entry.start.isNotNull(),
    )
    sorted_schedules = drop_null_rows(schedules, "entries").withColumn(
        "ordered", F.sort_array(periods_with_start)
    )
    days_between_periods = F.transform(
        "ordered",
        lambda period, index: F.datediff(period.start, F.get("ordered", index - 1).end),
    )
    return sorted_schedules.filter(F.size("ordered") > 0).select(
        *POSITION_KEY,
        "schedule_type",
        F.size("ordered").alias("periods"),
        F.size(F.filter("ordered", lambda period: period.end < period.start)).alias(
            "inverted"
        ),
        F.size(F.filter(days_between_periods, lambda days: days > 1)).alias(
            "gap_count"
        ),
        F.size(F.filter(days_between_periods, lambda days: days < 1)).alias(
            "overlap_count"
        ),
    )


def project_outstanding_notional(raw_df: DataFrame, months: int = 12) -> DataFrame:
    """Project outstanding notional at upcoming month ends, accounting for amortisation and expiry.

    The projection starts in the month of the latest report. If several schedule periods cover a
    month end, the last one listed takes precedence.
    """
    schedule_path, _ = SCHEDULES["NTNL_AMT_LEG_1"]
    schedule_rule = _pruned_array_field(
        "schedule", schedule_path, _PERIOD_FIELDS | {"amount": "Amt.Amt._VALUE"}
    )
    term_columns = (
        "expiration_dt",
        "notional_first_leg_amount",
        "notional_first_leg_ccy",
    )
    latest_report_date = (
        select_position_reports(raw_df).select(utc_date(F.max("reporting_ts"))).scalar()
    )
    month_end = F.col("month_end")
    outstanding = F.coalesce(F.round("scheduled", 5), "notional_first_leg_amount")

    def covers_month_end(period: Column) -> Column:
        end_date = F.coalesce(period.end, month_end)
        return period.amount.isNotNull() & month_end.between(period.start, end_date)

    return (
        get_open_positions(raw_df, schedule_rule, *term_columns)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .withColumn("month_end", F.last_day(F.add_months(latest_report_date, "offset")))
        .filter(F.coalesce("expiration_dt", month_end) >= month_end)
        .withColumn(
            "scheduled",
            F.try_element_at(F.filter("schedule", covers_month_end), F.lit(-1)).amount,
        )
        .groupBy("month_end", "notional_first_leg_ccy")
        .agg(
            F.count("*").alias("positions"),
            F.count("scheduled").alias("scheduled_positions"),
            decimal_sum(outstanding).alias("notional"),
        )
    )


def aggregate_payments(raw_df: DataFrame) -> DataFrame:
    """Aggregate the upfront, unwind and principal payments in each reporter's latest reports."""
    positions = latest_positions(
        raw_df,
        _pruned_array_field(
            "entries", f"{TRANSACTION_DATA_PATH}.OthrPmt", _PAYMENT_FIELDS
        ),
    )
    return (
        drop_null_rows(positions.select("reporter_lei", F.inline("entries")), "amount")
        .groupBy("reporter_lei", "payer_lei", "receiver_lei", "payment_type", "ccy")
        .agg(
            F.count("*").alias("payments"),
            decimal_sum(apply_sign(F.col("amount"), F.col("sign"))).alias("amount"),
            F.max("payment_dt").alias("last_payment_dt"),
        )
    )


def _pruned_array_field(
    name: str, array_path: str, fields: dict[str, str]
) -> FieldRule:
    """Build a rule that prunes an array of structs to `fields`, to reduce shuffle size."""
    paths = tuple(f"{array_path}[].{field_path}" for field_path in fields.values())
    return FieldRule(name, paths, "shape", tuple(fields))
