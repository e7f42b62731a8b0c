"""Reports on firms and securities across EMIR and MiFIR, and graph analysis of trades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmill.operators.frames import drop_null_rows
from regmill.operators.graph import (
    symmetrize_edges,
    connected_components,
    page_rank,
    find_roots,
)
from regmill.operators.nested import values_sql
from regmill.operators.skew import lookup_join
from regmill.plans import emir, mifir
from regmill.plans.table import PAYLOAD
from regmill.reports.basis import (
    IS_NEW,
    TRANSACTION_KEY,
    select_trade_reports,
    transaction_reports,
)
from regmill.schemas.paths import find_leaves, get_path_field_names
from regmill.storage import materialize

_EMIR_UNDERLYING_PATH = f"{emir.CONTRACT_DATA_PATH}.UndrlygInstrm"
_MIFIR_UNDERLYING_PATH = f"{mifir.DERIVATIVE_PATH}.DerivInstrmAttrbts.UndrlygInstrm"

# Maps each firm role to the payload paths that hold the firm's LEI.
_EMIR_ROLE_PATHS = {
    "emir_reported": emir.TRADE_FIELDS.fields["reporter_lei"].paths,
    "emir_named": emir.TRADE_FIELDS.fields["other_cp_lei"].paths,
}
_MIFIR_ROLE_PATHS = {
    "mifir_executed": ["New.ExctgPty"],
    "mifir_named": [f"{side}.AcctOwnr[].Id.LEI" for side in mifir.SIDE_PATHS.values()],
}


def summarize_firm_activity(
    emir_raw_df: DataFrame, mifir_raw_df: DataFrame
) -> DataFrame:
    """Count the trades and transactions that each firm reported, and those that reference it."""
    references = _get_distinct_references(
        emir_raw_df, _EMIR_ROLE_PATHS, mifir_raw_df, _MIFIR_ROLE_PATHS
    )
    firms = references.groupBy(F.col("mentioned").alias("lei")).agg(
        *(
            F.count_if(F.col("label") == role).alias(role)
            for role in _EMIR_ROLE_PATHS | _MIFIR_ROLE_PATHS
        )
    )
    return firms.withColumn(
        "never_reports", F.expr("emir_reported + mifir_executed = 0")
    )


def count_derivatives_by_underlying(
    emir_raw_df: DataFrame, mifir_raw_df: DataFrame
) -> DataFrame:
    """Count derivatives per underlying ISIN and link type (direct, basket or index)."""
    emir_paths = _get_isin_paths_by_link(emir_raw_df, _EMIR_UNDERLYING_PATH)
    mifir_paths = _get_isin_paths_by_link(mifir_raw_df, _MIFIR_UNDERLYING_PATH)
    references = _get_distinct_references(
        emir_raw_df, emir_paths, mifir_raw_df, mifir_paths
    )
    return references.groupBy(
        F.col("mentioned").alias("isin"), F.col("label").alias("link")
    ).agg(
        F.count("trade_id").alias("emir_trades"),
        F.count("transaction_id").alias("mifir_transactions"),
    )


def find_root_trades(raw_df: DataFrame) -> DataFrame:
    """Resolve each EMIR trade to its root trade by following prior trade IDs."""
    reports = drop_null_rows(
        select_trade_reports(raw_df, "trade_id", "prior_trade_id"), "trade_id"
    )
    edges = reports.groupBy(F.col("trade_id").alias("node")).agg(
        F.min(F.nullif("prior_trade_id", "trade_id")).alias("parent")
    )
    return find_roots(edges).select(
        F.col("node").alias("trade_id"),
        F.col("parent").alias("parent_trade_id"),
        F.col("root").alias("root_trade_id"),
        F.col("depth").cast("int"),
        F.col("root_is_node").alias("root_reported"),
        F.isnull("root").alias("in_loop"),
    )


def find_firm_components(raw_df: DataFrame) -> DataFrame:
    """Assign each firm to its connected component in the derivatives counterparty graph."""
    edges = materialize(_build_firm_edges(raw_df).distinct(), "links")
    degrees = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("counterparties"))
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("group_size")
    )
    return (
        lookup_join(components, component_sizes, ["component"])
        .join(degrees, "node")
        .selectExpr(
            "node AS lei", "component AS group_lei", "group_size", "counterparties"
        )
    )


def compute_firm_pagerank(
    raw_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each firm's PageRank, weighting edges by their distinct trade count."""
    trades = drop_null_rows(_build_firm_edges(raw_df, "trade_id"), "trade_id")
    edges = trades.groupBy("high", "low").agg(
        F.count_distinct("trade_id").alias("weight")
    )
    return page_rank(edges, iterations, damping).toDF("lei", "trades", "score")


def _build_firm_edges(raw_df: DataFrame, *columns: str) -> DataFrame:
    lei_columns = ("reporter_lei", "other_cp_lei")
    reports = select_trade_reports(raw_df, *lei_columns, *columns).filter(
        "reporter_lei != other_cp_lei"
    )
    return reports.select(
        F.greatest(*lei_columns).alias("high"),
        F.least(*lei_columns).alias("low"),
        *columns,
    )


def _get_isin_paths_by_link(
    raw_df: DataFrame, underlying_path: str
) -> dict[str, list[str]]:
    paths: dict[str, list[str]] = {"BASKET": [], "INDEX": [], "DIRECT": []}
    for path in find_leaves(
        raw_df.schema[PAYLOAD].dataType, "ISIN", below=underlying_path
    ):
        field_names = get_path_field_names(path)
        link_type = (
            "BASKET"
            if "Bskt" in field_names
            else "INDEX" if "Indx" in field_names else "DIRECT"
        )
        paths[link_type].append(path)
    return paths


def _get_distinct_references(
    emir_raw_df: DataFrame,
    emir_paths: dict[str, Sequence[str]],
    mifir_raw_df: DataFrame,
    mifir_paths: dict[str, Sequence[str]],
) -> DataFrame:
    """Return the distinct values (`mentioned`) per `label` for each trade or transaction."""
    trades = select_trade_reports(
        emir_raw_df.withColumn("found", _build_labelled_values(emir_paths)),
        "trade_id",
        "found",
    )
    transactions = transaction_reports(
        mifir_raw_df.withColumn("found", _build_labelled_values(mifir_paths)),
        *TRANSACTION_KEY,
        "action_type",
        "found",
    )
    reports = drop_null_rows(trades, "trade_id").unionByName(
        drop_null_rows(transactions.filter(IS_NEW), *TRANSACTION_KEY),
        allowMissingColumns=True,
    )
    id_columns = ("trade_id", *TRANSACTION_KEY)
    labelled_values = reports.select(*id_columns, F.inline_outer("found"))
    references = labelled_values.select(
        *id_columns, "label", F.explode("values").alias("mentioned")
    )
    return drop_null_rows(references, "mentioned").distinct()


def _build_labelled_values(paths_by_label: dict[str, Sequence[str]]) -> Column:
    structs = (
        F.struct(
            F.lit(label).alias("label"),
            F.expr(values_sql(PAYLOAD, paths)).alias("values"),
        )
        for label, paths in paths_by_label.items()
    )
    return F.array(*structs)
