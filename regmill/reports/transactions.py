"""Reports on MiFIR transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmill.functions.dates import next_business_day, utc_date, utc_hour
from regmill.functions.values import decimal_sum, failed_checks
from regmill.operators.frames import drop_null_rows
from regmill.operators.mapping import value
from regmill.operators.nested import values_sql
from regmill.operators.ordered import exact_medians, last_before, with_window_aggregates
from regmill.operators.skew import lookup_join
from regmill.plans.bronze import good_rows
from regmill.plans.mifir import SIDE_PATHS
from regmill.plans.table import PAYLOAD
from regmill.reports.basis import (
    FILE_ORDER,
    IS_CANCEL,
    IS_NEW,
    TRANSACTION_KEY,
    transaction_reports,
    get_uncancelled_reports,
)

# Columns that must match across all firms reporting the same venue trade.
RECONCILIATION_COLUMNS = (
    "instrument_isin",
    "quantity_unit",
    "price_amount",
    "price_currency",
)
CLOCK_TOLERANCE_MICROS = 1_000_000

_PERSON_FIELDS = {
    "person_id": "Othr.Id",
    "first": "FrstNm",
    "last": "Nm",
    "birth_dt": "BirthDt",
}


def get_active_reports(raw_df: DataFrame) -> DataFrame:
    """Return new reports with no cancellation from the same firm, regardless of arrival order."""
    return get_uncancelled_reports(
        raw_df, "trade_dt", *RECONCILIATION_COLUMNS, "file_path"
    )


def compute_late_report_rates(raw_df: DataFrame) -> DataFrame:
    """Compute each firm's share of transactions first reported after the next business day."""
    time_cols = ("file_modification_time", "trade_dt")
    reports_df = transaction_reports(
        raw_df, *TRANSACTION_KEY, "action_type", *time_cols
    ).filter(IS_NEW)
    first_reports_df = (
        drop_null_rows(reports_df, *TRANSACTION_KEY, "trade_dt")
        .groupBy(*TRANSACTION_KEY)
        .agg(F.min(F.struct(*time_cols)).alias("first"))
    )
    deadline = next_business_day(utc_date("first.trade_dt"))
    days_late = F.greatest(
        F.datediff(utc_date("first.file_modification_time"), deadline), F.lit(0)
    )
    late_count = F.count_if(days_late > 0)
    return first_reports_df.groupBy("executing_party_lei").agg(
        F.count("*").alias("transactions"),
        late_count.alias("late_transactions"),
        (late_count / F.count("*")).alias("late_rate"),
        F.max(days_late).alias("max_days_late"),
    )


def get_transaction_events(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return transaction events with their source file and 0/1 new and cancel indicators."""
    reports_df = transaction_reports(
        raw_df, *TRANSACTION_KEY, *FILE_ORDER, "action_type", *columns
    )
    indicators = {
        "new_rows": F.expr(IS_NEW).cast("long"),
        "cancel_rows": F.expr(IS_CANCEL).cast("long"),
    }
    return (
        drop_null_rows(reports_df, *TRANSACTION_KEY)
        .withColumns(indicators)
        .drop("action_type")
    )


def state_after_file() -> Column:
    """Return the transaction state after a file: 1 (active), 0 (cancelled) or null (unchanged).

    The state is a running balance clamped to [0, 1]. More new reports than cancellations
    therefore always gives 1, and fewer always gives 0, regardless of the previous state.
    """
    new_count = F.col("new_rows")
    cancel_count = F.col("cancel_rows")
    return F.when(new_count > cancel_count, 1).when(new_count < cancel_count, 0)


def find_sequence_errors(raw_df: DataFrame) -> DataFrame:
    """Find files that re-report an active transaction or cancel one that is not active."""
    count_cols = ("new_rows", "cancel_rows")
    file_counts_df = (
        get_transaction_events(raw_df)
        .groupBy(*TRANSACTION_KEY, *FILE_ORDER)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumns(
            {"state": state_after_file(), "hour": utc_hour("file_modification_time")}
        )
    )
    window_aggs = {"earlier": last_before("state")}
    states_df = with_window_aggregates(
        file_counts_df, TRANSACTION_KEY, FILE_ORDER, "hour", window_aggs
    )
    state_before = F.coalesce("earlier", F.lit(0))
    balance = state_before + F.col("new_rows") - F.col("cancel_rows")
    error = F.when(balance > 1, "DUPLICATE_NEW").when(balance < 0, "UNMATCHED_CANCEL")
    return states_df.filter(error.isNotNull()).select(
        *TRANSACTION_KEY,
        "file_path",
        "file_modification_time",
        error.alias("error"),
        state_before.alias("state_before"),
        *count_cols,
    )


def compute_daily_turnover(raw_df: DataFrame) -> DataFrame:
    """Aggregate daily volume and prices by instrument, venue and currency.

    Reports are deduplicated by transaction, and cancelled transactions are excluded.
    """
    order_cols = ("file_modification_time", "quantity_unit", "price_amount", "trade_dt")
    group_cols = ("instrument_isin", "trade_venue_mic", "price_currency")
    reports_df = transaction_reports(
        raw_df, *TRANSACTION_KEY, "action_type", *order_cols, *group_cols
    )
    is_priced = F.expr(
        "instrument_isin IS NOT NULL AND trade_dt IS NOT NULL"
        " AND price_amount IS NOT NULL AND quantity_unit > 0"
    )
    # Cancellations sort highest, so one aggregate both detects them and picks the latest report.
    latest_or_cancel = F.max(
        F.struct(F.expr(IS_CANCEL).alias("is_cancel"), *order_cols, *group_cols)
    )
    trades_df = (
        drop_null_rows(
            reports_df.filter(is_priced | F.expr(IS_CANCEL)), *TRANSACTION_KEY
        )
        .groupBy(*TRANSACTION_KEY)
        .agg(latest_or_cancel.alias("chosen"))
        .select("chosen.*")
        .filter("NOT is_cancel")
    )
    quantity = decimal_sum("quantity_unit")
    turnover = F.sum(
        F.col("quantity_unit").cast("double") * F.col("price_amount").cast("double")
    )
    return trades_df.groupBy(*group_cols, utc_date("trade_dt").alias("trade_date")).agg(
        F.count("*").alias("transactions"),
        quantity.alias("quantity"),
        turnover.alias("turnover"),
        (turnover / quantity).alias("average_price"),
        F.min("price_amount").alias("low_price"),
        F.max("price_amount").alias("high_price"),
    )


def reconcile_venue_trades(raw_df: DataFrame) -> DataFrame:
    """Compare firms' active reports of each venue trade and list the mismatched fields."""
    match_key = ("trade_venue_mic", "trade_place_matching_id")
    reports_df = get_uncancelled_reports(
        raw_df, *match_key, *RECONCILIATION_COLUMNS, "trade_dt"
    )

    def has_mismatch(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    trade_micros = F.unix_micros("trade_dt")
    mismatch_checks = {name: has_mismatch(name) for name in RECONCILIATION_COLUMNS}
    mismatch_checks["trade_dt"] = (
        F.max(trade_micros) - F.min(trade_micros) > CLOCK_TOLERANCE_MICROS
    )
    reconciled_df = (
        drop_null_rows(reports_df, *TRANSACTION_KEY, *match_key)
        .groupBy(*match_key)
        .agg(
            F.count_distinct("executing_party_lei").alias("firms"),
            failed_checks(mismatch_checks).alias("breaks"),
        )
    )
    status = (
        F.when(F.col("firms") == 1, "SINGLE")
        .when(F.size("breaks") == 0, "MATCHED")
        .otherwise("BROKEN")
    )
    return reconciled_df.select(*match_key, "firms", status.alias("status"), "breaks")


def find_self_dealing(raw_df: DataFrame) -> DataFrame:
    """Find active transactions where the same account owner is both a buyer and a seller."""
    id_fields = [
        value(f"{side}_{id_type}", f"{path}.AcctOwnr[].Id.{id_path}")
        for side, path in SIDE_PATHS.items()
        for id_type, id_path in (("leis", "LEI"), ("persons", "Prsn.Othr.Id"))
    ]

    def build_party_key(lei: Column, person_id: Column) -> Column:
        kind = F.when(lei.isNotNull(), "LEI").otherwise("PERSON")
        return F.struct(
            kind.alias("party_kind"), F.coalesce(lei, person_id).alias("party_id")
        )

    owners = (
        F.zip_with(f"{side}_leis", f"{side}_persons", build_party_key)
        for side in SIDE_PATHS
    )
    reports_df = drop_null_rows(
        get_uncancelled_reports(raw_df, "trade_dt", *id_fields), *TRANSACTION_KEY
    )
    # This cheap filter is pushed down to the scan, so few rows are joined with the cancellations.
    candidates_df = reports_df.filter(
        F.arrays_overlap("BUYER_leis", "SELLER_leis")
        | F.arrays_overlap("BUYER_persons", "SELLER_persons")
    )
    parties_df = candidates_df.select(
        *TRANSACTION_KEY, "trade_dt", F.inline(F.array_intersect(*owners))
    )
    return (
        drop_null_rows(parties_df, "party_id")
        .groupBy(*TRANSACTION_KEY, "party_kind", "party_id")
        .agg(F.min("trade_dt").alias("trade_dt"))
    )


def find_person_conflicts(raw_df: DataFrame) -> DataFrame:
    """Find person IDs reported with multiple names (case-insensitive) or birth dates."""
    role_paths = ("AcctOwnr[].Id.Prsn", "DcsnMakr[].Prsn")
    person_paths = [
        f"{side}.{role}" for side in SIDE_PATHS.values() for role in role_paths
    ]
    person_cols = (
        F.expr(
            values_sql(PAYLOAD, [f"{prefix}.{path}" for prefix in person_paths])
        ).alias(name)
        for name, path in _PERSON_FIELDS.items()
    )
    arrays_df = good_rows(raw_df).select(
        F.col(f"{PAYLOAD}.New.ExctgPty").alias("firm"), *person_cols
    )
    return (
        drop_null_rows(
            arrays_df.select("firm", F.inline(F.arrays_zip(*_PERSON_FIELDS))),
            "person_id",
        )
        .groupBy("person_id")
        .agg(
            F.count_distinct(F.lower(F.trim("first")), F.lower(F.trim("last"))).alias(
                "names"
            ),
            F.count_distinct("birth_dt").alias("birth_dates"),
            F.count("*").alias("mentions"),
            F.count_distinct("firm").alias("firms"),
        )
        .filter("names > 1 OR birth_dates > 1")
    )


def find_price_outliers(
    raw_df: DataFrame, factor: int = 2, min_peers: int = 5
) -> DataFrame:
    """Find reports priced more than `factor` times above or below the instrument's exact daily median."""
    group_cols = ("instrument_isin", "price_currency", "trade_date")
    reports_df = transaction_reports(
        raw_df,
        *TRANSACTION_KEY,
        "instrument_isin",
        "price_currency",
        "trade_dt",
        "price_amount",
    )
    dated_df = reports_df.withColumn("trade_date", utc_date("trade_dt")).drop(
        "trade_dt"
    )
    prices_df = drop_null_rows(dated_df, *group_cols).filter("price_amount > 0")
    medians_df = exact_medians(prices_df, group_cols, "price_amount")
    # Compare against twice the median to stay in exact decimal arithmetic.
    price = F.col("price_amount")
    twice_median = F.col("low_middle") + F.col("high_middle")
    return (
        lookup_join(
            prices_df, medians_df.filter(F.col("size") >= min_peers), group_cols
        )
        .filter(
            (2 * price > factor * twice_median) | (2 * factor * price < twice_median)
        )
        .select(
            *TRANSACTION_KEY,
            *group_cols,
            price,
            (twice_median.cast("double") / 2).alias("median_price"),
            F.col("size").alias("peers"),
        )
    )
