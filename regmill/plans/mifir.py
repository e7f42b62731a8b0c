"""MiFIR silver tables: transaction reports, cancellations and their submission files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from regmill.functions.dates import utc_date
from regmill.functions.file_names import FileNameParser
from regmill.operators.child_rows import ListSource, explode_child_rows
from regmill.operators.mapping import FieldRule, FieldMap, ColumnMapping, value
from regmill.operators.nested import parse_nested_xml, replace_field
from regmill.plans.bronze import filter_publishable_rows
from regmill.plans.table import PAYLOAD, REPORTING_DATE, TablePlan, plan_silver_table
from regmill.settings import RegimeSettings
from regmill.sources.xml_headers import HEADER

FLAT_TABLE = "transaction"

APP_HEADER_PATH = "BizAppHeader.AppHdr"
DERIVATIVE_PATH = "New.FinInstrm.Othr"

# Columns that the reports depend on. The wide tables get their columns from the field map.
TRANSACTION_FIELDS = ColumnMapping(
    PAYLOAD,
    [
        value("transaction_id", "New.TxId", "Cxl.TxId"),
        value("executing_party_lei", "New.ExctgPty", "Cxl.ExctgPty"),
        value("submitting_party_lei", "New.SubmitgPty", "Cxl.SubmitgPty"),
        FieldRule("action_type", ("New", "Cxl"), "tag", ("NEW", "CXL", "UNKNOWN")),
        value("buyer_lei", "New.Buyr.AcctOwnr[0].Id.LEI"),
        value("seller_lei", "New.Sellr.AcctOwnr[0].Id.LEI"),
        FieldRule("buyer_account_owner_count", ("New.Buyr.AcctOwnr",), "size"),
        value("trade_dt", "New.Tx.TradDt"),
        value("trade_venue_mic", "New.Tx.TradVn"),
        value("trade_place_matching_id", "New.Tx.TradPlcMtchgId"),
        value("quantity_unit", "New.Tx.Qty.Unit"),
        value("price_amount", "New.Tx.Pric.Pric.MntryVal.Amt._VALUE"),
        value("price_currency", "New.Tx.Pric.Pric.MntryVal.Amt._Ccy"),
        value(
            "instrument_isin",
            "New.FinInstrm.Id._VALUE",
            f"{DERIVATIVE_PATH}.FinInstrmGnlAttrbts.Id._VALUE",
        ),
        value("instrument_full_name", f"{DERIVATIVE_PATH}.FinInstrmGnlAttrbts.FullNm"),
        value("waiver_indicators", "New.AddtlAttrbts.WvrInd[]._VALUE"),
    ],
)
ENVELOPE_FIELDS = ColumnMapping(
    HEADER,
    [
        value("vendor_submitting_entity_id", "UVHeader.UVHeader.SubmittingEntityID"),
        value("biz_msg_id", f"{APP_HEADER_PATH}.BizMsgIdr"),
        value("business_service", f"{APP_HEADER_PATH}.BizSvc"),
        value("header_creation_ts", f"{APP_HEADER_PATH}.CreDt"),
        value("possible_duplicate", f"{APP_HEADER_PATH}.PssblDplct"),
        value("sender_org_name", f"{APP_HEADER_PATH}.Fr.OrgId.Nm"),
        value(
            "sender_org_address_lines", f"{APP_HEADER_PATH}.Fr.OrgId.PstlAdr.AdrLine"
        ),
        value("sender_fi_bic", f"{APP_HEADER_PATH}.Fr.FIId.FinInstnId.BICFI"),
        FieldRule("has_related", (f"{APP_HEADER_PATH}.Rltd",), "present"),
        value("related_biz_msg_id", f"{APP_HEADER_PATH}.Rltd.BizMsgIdr"),
    ],
)

SIDE_PATHS = {"BUYER": "New.Buyr", "SELLER": "New.Sellr"}

# Maps each party column to its path relative to the party ID. Columns mapped to None have no
# corresponding element there.
_PARTY_ID_FIELDS = {
    "party_lei": "LEI",
    "party_other_id": None,
    "party_other_id_scheme": None,
    "party_other_id_scheme_proprietary": None,
    "party_mic": "MIC",
    "party_intl_person_id": "Intl",
    "party_country_of_branch": None,
    "person_first_name": "Prsn.FrstNm",
    "person_last_name": "Prsn.Nm",
    "person_birth_dt": "Prsn.BirthDt",
    "person_country": None,
    "person_other_id": "Prsn.Othr.Id",
    "person_other_scheme": "Prsn.Othr.SchmeNm.Cd",
    "person_other_scheme_proprietary": "Prsn.Othr.SchmeNm.Prtry",
}
_DECISION_MAKER_FIELDS = {name: path for name, path in _PARTY_ID_FIELDS.items() if path}
_ACCOUNT_OWNER_FIELDS = {
    name: f"Id.{path}" for name, path in _DECISION_MAKER_FIELDS.items()
}
_PARTY_ROLES = {
    "ACCT_OWNR": (
        "AcctOwnr",
        _ACCOUNT_OWNER_FIELDS | {"party_country_of_branch": "CtryOfBrnch"},
    ),
    "DCSN_MAKR": ("DcsnMakr", _DECISION_MAKER_FIELDS),
}
_SIGNATURE_SCHEMA = (
    StructType()
    .add("_Alg", "string")
    .add("Signer", "string")
    .add("Serial", "string")
    .add("Ref", ArrayType(StructType().add("Dgst", "string")))
)


def transaction(
    raw: DataFrame, field_map: FieldMap, settings: RegimeSettings
) -> DataFrame:
    """Flatten each publishable raw row. Rejected rows get action UNKNOWN and keep their lineage."""
    mapping = field_map.mapping(FLAT_TABLE, raw.schema[PAYLOAD])
    lineage_columns = ("file_path", "file_name", REPORTING_DATE, "ingested_at")
    return mapping.select(
        _with_reporting_date(filter_publishable_rows(raw, settings), settings),
        *mapping,
        *lineage_columns,
    )


def transaction_party(raw: DataFrame, settings: RegimeSettings) -> DataFrame:
    """Explode buyer and seller account owners and decision makers of each new report with an ID."""
    sources = [
        ListSource(
            f"{PAYLOAD}.{side_path}.{element}",
            field_paths,
            {"side": side, "party_role": role},
        )
        for side, side_path in SIDE_PATHS.items()
        for role, (element, field_paths) in _PARTY_ROLES.items()
    ]
    column_types = dict.fromkeys(("side", "party_role", *_PARTY_ID_FIELDS), "string")
    column_types["person_birth_dt"] = "date"
    reports = _with_reporting_date(raw, settings).withColumn(
        "transaction_id", F.col(f"{PAYLOAD}.New.TxId")
    )
    parent_columns = ("transaction_id", REPORTING_DATE, "ingested_at")
    return explode_child_rows(
        reports.filter("transaction_id IS NOT NULL"),
        parent_columns,
        sources,
        column_types,
    ).select(
        "transaction_id",
        "side",
        "party_role",
        "sequence_no",
        REPORTING_DATE,
        *_PARTY_ID_FIELDS,
        "ingested_at",
    )


def submission_file(
    headers: DataFrame, field_map: FieldMap, settings: RegimeSettings
) -> DataFrame:
    """Return one row per file with its file name fields, vendor wrapper and full header."""
    mapping = field_map.mapping(settings.envelope_map, headers.schema[HEADER])
    metadata_columns = settings.file_names.client_parts() | {
        "regulation": F.lit(settings.regulation)
    }
    enriched_headers = _with_reporting_date(headers, settings).withColumns(
        metadata_columns
    )
    lineage_columns = ("file_path", "file_name", "ingested_at", REPORTING_DATE)
    return mapping.select(
        enriched_headers, *lineage_columns, *metadata_columns, *mapping
    )


def with_parsed_signature(headers: DataFrame) -> DataFrame:
    """Parse the signature XML into a struct, leaving all other header fields unchanged.

    `signature_status` is ABSENT, PARSED or CORRUPT. A corrupt signature is malformed or has a
    serial that is not a 64-bit integer; it is set to null and its XML kept in `corrupted_record`.
    """
    signature_path = f"{HEADER}.{APP_HEADER_PATH}.Sgntr"
    parsed_headers = parse_nested_xml(
        headers.withColumn("corrupted_record", F.col(signature_path)),
        signature_path,
        _SIGNATURE_SCHEMA,
    )
    parsed_signature = F.col(signature_path)
    raw_xml = F.col("corrupted_record")
    serial = parsed_signature.Serial.try_cast("long")
    is_valid = parsed_signature.isNotNull() & (
        parsed_signature.Serial.isNull() | serial.isNotNull()
    )
    signature = F.struct(
        parsed_signature["_Alg"].alias("algorithm"),
        parsed_signature.Signer.alias("signer"),
        serial.alias("serial"),
        parsed_signature.Ref.Dgst.alias("digests"),
    )
    status = (
        F.when(raw_xml.isNull(), "ABSENT").when(is_valid, "PARSED").otherwise("CORRUPT")
    )
    headers_with_status = parsed_headers.withColumns(
        {"signature_status": status, "corrupted_record": F.when(~is_valid, raw_xml)}
    )
    return replace_field(
        headers_with_status, signature_path, F.when(is_valid, signature)
    )


def file_reporting_date(file_name_parser: FileNameParser) -> Column:
    """Return the reporting date from the file name timestamp, falling back to the arrival date."""
    return utc_date(
        F.coalesce(file_name_parser.client_time(), "file_modification_time")
    )


def child_tables(settings: RegimeSettings) -> list[TablePlan]:
    """Return the plans for the silver child tables, which need no field map."""
    build_parties = partial(transaction_party, settings=settings)
    return [plan_silver_table("transaction_party", settings.silver_raw, build_parties)]


def silver_tables(settings: RegimeSettings, field_map: FieldMap) -> list[TablePlan]:
    """Return the plans for all three MiFIR silver tables."""
    build_kwargs = {"field_map": field_map, "settings": settings}
    return [
        plan_silver_table(
            "submission_file",
            settings.silver_headers,
            partial(submission_file, **build_kwargs),
        ),
        plan_silver_table(
            FLAT_TABLE, settings.silver_raw, partial(transaction, **build_kwargs)
        ),
        *child_tables(settings),
    ]


def _with_reporting_date(df: DataFrame, settings: RegimeSettings) -> DataFrame:
    return df.withColumn(REPORTING_DATE, file_reporting_date(settings.file_names))
