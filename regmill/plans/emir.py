"""EMIR silver tables: daily derivative trade states and their submission files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmill.functions.dates import utc_date
from regmill.functions.file_names import FileNameParser
from regmill.operators.child_rows import ListSource, explode_child_rows
from regmill.operators.mapping import FieldRule, FieldMap, ColumnMapping, value
from regmill.plans.bronze import filter_publishable_rows
from regmill.plans.table import PAYLOAD, REPORTING_DATE, TablePlan, plan_silver_table
from regmill.settings import RegimeSettings
from regmill.sources.xml_headers import HEADER

FLAT_TABLE = "trade"

COUNTERPARTY_PATH = "CtrPtySpcfcData.CtrPty"
VALUATION_PATH = "CtrPtySpcfcData.Valtn"
CONTRACT_DATA_PATH = "CmonTradData.CtrctData"
TRANSACTION_DATA_PATH = "CmonTradData.TxData"
_APP_HEADER_PATH = "Hdr.AppHdr"
_REPORT_PATH = "Pyld.Document.DerivsTradStatRpt"

# Columns that the reports depend on. The wide tables get their columns from the field map.
TRADE_FIELDS = ColumnMapping(
    PAYLOAD,
    [
        value("trade_id", f"{TRANSACTION_DATA_PATH}.TxId.UnqTxIdr"),
        value("prior_trade_id", f"{TRANSACTION_DATA_PATH}.PrrTxId.UnqTxIdr"),
        value("reporter_lei", f"{COUNTERPARTY_PATH}.RptgCtrPty.Id.Lgl.Id.LEI"),
        value("other_cp_lei", f"{COUNTERPARTY_PATH}.OthrCtrPty.IdTp.Lgl.Id.LEI"),
        value("execution_agent_lei", f"{COUNTERPARTY_PATH}.ExctnAgt.LEI"),
        value("reporting_ts", "CtrPtySpcfcData.RptgTmStmp"),
        value("asset_class", f"{CONTRACT_DATA_PATH}.AsstClss"),
        value("contract_type", f"{CONTRACT_DATA_PATH}.CtrctTp"),
        value("underlying_index_name", f"{CONTRACT_DATA_PATH}.UndrlygInstrm.Indx.Nm"),
        value(
            "notional_first_leg_amount",
            f"{TRANSACTION_DATA_PATH}.NtnlAmt.FrstLeg.Amt.Amt._VALUE",
        ),
        value(
            "notional_first_leg_ccy",
            f"{TRANSACTION_DATA_PATH}.NtnlAmt.FrstLeg.Amt.Amt._Ccy",
        ),
        value(
            "notional_first_leg_total_qty",
            f"{TRANSACTION_DATA_PATH}.NtnlQty.FrstLeg.TtlQty",
        ),
        value(
            "price_monetary_value",
            f"{TRANSACTION_DATA_PATH}.TxPric.Pric.MntryVal.Amt._VALUE",
        ),
        value("contract_value", f"{VALUATION_PATH}.CtrctVal.Amt._VALUE"),
        value("contract_value_ccy", f"{VALUATION_PATH}.CtrctVal.Amt._Ccy"),
        value("contract_value_sign", f"{VALUATION_PATH}.CtrctVal.Sgn"),
        value("valuation_ts", f"{VALUATION_PATH}.TmStmp"),
        value("expiration_dt", f"{TRANSACTION_DATA_PATH}.XprtnDt"),
        value("early_termination_dt", f"{TRANSACTION_DATA_PATH}.EarlyTermntnDt"),
        value("settlement_dates", f"{TRANSACTION_DATA_PATH}.SttlmDt"),
        FieldRule(
            "is_cleared", (f"{TRANSACTION_DATA_PATH}.TradClr.ClrSts.Clrd",), "present"
        ),
        value("contract_modification_action_type", "CmonTradData.CtrctMod.ActnTp"),
        value(
            "trade_confirmation_type",
            f"{TRANSACTION_DATA_PATH}.TradConf.Confd.Tp",
            f"{TRANSACTION_DATA_PATH}.TradConf.NonConfd.Tp",
        ),
        value("reconciliation_flag", "TechAttrbts.RcncltnFlg"),
    ],
)
ENVELOPE_FIELDS = ColumnMapping(
    HEADER,
    [
        value("biz_msg_id", f"{_APP_HEADER_PATH}.BizMsgIdr"),
        value("sender_lei", f"{_APP_HEADER_PATH}.Fr.OrgId.Id.OrgId.Othr.Id"),
        value("recipient_lei", f"{_APP_HEADER_PATH}.To.OrgId.Id.OrgId.Othr.Id"),
        value("business_service", f"{_APP_HEADER_PATH}.BizSvc"),
        value("header_creation_ts", f"{_APP_HEADER_PATH}.CreDt"),
        FieldRule("has_related", (f"{_APP_HEADER_PATH}.Rltd",), "present"),
        value("related_biz_msg_id", f"{_APP_HEADER_PATH}.Rltd.BizMsgIdr"),
        value("number_of_records", f"{_REPORT_PATH}.RptHdr.NbRcrds"),
        value("data_set_action", f"{_REPORT_PATH}.TradData.DataSetActn"),
    ],
)

_PERIOD_FIELDS = {"unadj_effective_dt": "UadjstdFctvDt", "unadj_end_dt": "UadjstdEndDt"}
_PRICE_PERIOD_FIELDS = _PERIOD_FIELDS | {
    "amount": "Pric.MntryVal.Amt._VALUE",
    "amount_ccy": "Pric.MntryVal.Amt._Ccy",
    "amount_sign": "Pric.MntryVal.Sgn",
    "percentage": "Pric.Pctg",
}
_AMOUNT_PERIOD_FIELDS = _PERIOD_FIELDS | {
    "amount": "Amt.Amt._VALUE",
    "amount_ccy": "Amt.Amt._Ccy",
}
_QUANTITY_PERIOD_FIELDS = _PERIOD_FIELDS | {"quantity": "Qty"}

# Maps each schedule type to its array path and the field paths within an array element.
SCHEDULES = {
    "PRICE": (f"{TRANSACTION_DATA_PATH}.TxPric.SchdlPrd", _PRICE_PERIOD_FIELDS),
    "NTNL_AMT_LEG_1": (
        f"{TRANSACTION_DATA_PATH}.NtnlAmt.FrstLeg.SchdlPrd",
        _AMOUNT_PERIOD_FIELDS,
    ),
    "NTNL_AMT_LEG_2": (
        f"{TRANSACTION_DATA_PATH}.NtnlAmt.ScndLeg.SchdlPrd",
        _AMOUNT_PERIOD_FIELDS,
    ),
    "NTNL_QTY_LEG_1": (
        f"{TRANSACTION_DATA_PATH}.NtnlQty.FrstLeg.Dtls.SchdlPrd",
        _QUANTITY_PERIOD_FIELDS,
    ),
    "NTNL_QTY_LEG_2": (
        f"{TRANSACTION_DATA_PATH}.NtnlQty.ScndLeg.Dtls.SchdlPrd",
        _QUANTITY_PERIOD_FIELDS,
    ),
    "STRIKE": (f"{TRANSACTION_DATA_PATH}.Optn.StrkPricSchdl", _PRICE_PERIOD_FIELDS),
}
_SCHEDULE_COLUMNS = {
    "schedule_type": "string",
    "unadj_effective_dt": "date",
    "unadj_end_dt": "date",
    "amount": "decimal(25,19)",
    "amount_ccy": "string",
    "amount_sign": "boolean",
    "percentage": "decimal(11,10)",
    "quantity": "decimal(25,5)",
}
_BENEFICIARY_ID_FIELDS = {
    "beneficiary_lei": "Lgl.Id.LEI",
    "beneficiary_other_id": "Lgl.Id.Othr.Id.Id",
    "beneficiary_natural_person_id": "Ntrl.Id.Id.Id",
}
_PARENT_COLUMNS = ("trade_id", REPORTING_DATE, "ingested_at")


def trade(raw: DataFrame, field_map: FieldMap) -> DataFrame:
    """Flatten each raw row. Rejected rows keep their lineage so raw and trade tables reconcile."""
    mapping = field_map.mapping(FLAT_TABLE, raw.schema[PAYLOAD])
    lineage_columns = (REPORTING_DATE, "file_path", "file_name", "ingested_at")
    return mapping.select(_with_reporting_date(raw), *mapping, *lineage_columns)


def trade_schedule(raw: DataFrame) -> DataFrame:
    """Explode each trade's price, notional and strike schedule periods into a common schema."""
    sources = [
        ListSource(
            f"{PAYLOAD}.{array_path}", field_paths, {"schedule_type": schedule_type}
        )
        for schedule_type, (array_path, field_paths) in SCHEDULES.items()
    ]
    return explode_child_rows(
        _select_parent_trades(raw), _PARENT_COLUMNS, sources, _SCHEDULE_COLUMNS
    )


def trade_beneficiary(raw: DataFrame) -> DataFrame:
    """Return one row per beneficiary, classified by its ID. Only those with an LEI are LEGAL."""
    source = ListSource(f"{PAYLOAD}.{COUNTERPARTY_PATH}.Bnfcry", _BENEFICIARY_ID_FIELDS)
    column_types = dict.fromkeys(_BENEFICIARY_ID_FIELDS, "string")
    beneficiary_type = (
        F.when(F.isnotnull("beneficiary_lei"), "LEGAL")
        .when(F.isnotnull("beneficiary_natural_person_id"), "NATURAL")
        .otherwise("OTHER")
    )
    return explode_child_rows(
        _select_parent_trades(raw), _PARENT_COLUMNS, [source], column_types
    ).select(
        "trade_id",
        REPORTING_DATE,
        "sequence_no",
        *column_types,
        beneficiary_type.alias("beneficiary_type"),
        "ingested_at",
    )


def submission_file(
    headers: DataFrame, field_map: FieldMap, settings: RegimeSettings
) -> DataFrame:
    """Return one row per file: sender, recipient, batch position and the message it corrects."""
    mapping = field_map.mapping(settings.envelope_map, headers.schema[HEADER])
    file_name_parser = settings.file_names
    file_name_columns = {
        REPORTING_DATE: file_reporting_date(file_name_parser),
        "file_date_str": file_name_parser.batch_parts()["file_date_str"],
        **file_name_parser.batch_numbers(),
    }
    enriched_headers = headers.withColumns(
        file_name_columns | {"regulation": F.lit(settings.regulation)}
    )
    return mapping.select(
        enriched_headers,
        "file_path",
        "file_name",
        *file_name_columns,
        *mapping,
        "ingested_at",
        "regulation",
    )


def file_reporting_date(file_name_parser: FileNameParser) -> Column:
    """Return the reporting date from the file name, falling back to the arrival date."""
    return F.coalesce(file_name_parser.batch_date(), utc_date("file_modification_time"))


def child_tables(settings: RegimeSettings) -> list[TablePlan]:
    """Return the plans for the silver child tables, which need no field map."""
    return [
        plan_silver_table("trade_schedule", settings.silver_raw, trade_schedule),
        plan_silver_table("trade_beneficiary", settings.silver_raw, trade_beneficiary),
    ]


def silver_tables(settings: RegimeSettings, field_map: FieldMap) -> list[TablePlan]:
    """Return the plans for all four EMIR silver tables."""

    def build_trades(raw: DataFrame) -> DataFrame:
        return trade(filter_publishable_rows(raw, settings), field_map)

    build_submission_files = partial(
        submission_file, field_map=field_map, settings=settings
    )
    return [
        plan_silver_table(
            "submission_file", settings.silver_headers, build_submission_files
        ),
        plan_silver_table(FLAT_TABLE, settings.silver_raw, build_trades),
        *child_tables(settings),
    ]


def _with_reporting_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn(REPORTING_DATE, utc_date("file_modification_time"))


def _select_parent_trades(raw: DataFrame) -> DataFrame:
    return TRADE_FIELDS.select(_with_reporting_date(raw), *_PARENT_COLUMNS, PAYLOAD)
