"""Tests that compare the load jobs with a plain-Python reference parse of the same files."""

import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from regmill.queries import loading, publishing
from regmill.streaming.tables import StreamingTables
from tests.compare import assert_same_rows, collect_records
from tests.plain_xml import (
    checker,
    landed,
    raw_rows,
    table_rows,
    get_text_at_path,
    parse_xsd_value,
)
from tests.scramble import iter_leaf_values

TX_DATA_PATH = "CmonTradData/TxData"
TRADE_ID_PATH = f"{TX_DATA_PATH}/TxId/UnqTxIdr"
NOTIONAL_PATH = f"{TX_DATA_PATH}/NtnlAmt/FrstLeg/Amt/Amt"


def value(row, path, xsd_type="string"):
    return parse_xsd_value(get_text_at_path(row, path), xsd_type)


def values(row, path, xsd_type="string"):
    elements = [] if row is None else row.findall(path)
    return [value(element, ".", xsd_type) for element in elements] or None


def get_header_value(header, path, xsd_type="string"):
    try:
        return parse_xsd_value(get_text_at_path(header, path) or None, xsd_type)
    except ValueError:
        return None


def has_content(header, path):
    element = None if header is None else header.find(path)
    return element is not None and any(
        e.attrib or (e.text or "").strip() for e in element.iter()
    )


def count_elements(row, *tags):
    return 0 if row is None else sum(element.tag in tags for element in row.iter())


def count_rows_by_file(data_dir, regime, release=1, keep=lambda row: True):
    rows = raw_rows(data_dir, regime, release)
    return Counter(file["file_path"] for file, row in rows if keep(row))


def compute_daily_counts(data_dir, regime, fact_table, child_tables, get_date):
    counts = Counter()
    for file, _ in landed(data_dir, regime):
        for name in (f"{regime}_file_headers", "submission_file"):
            counts[name, get_date(file)] += 1
    for file, row in raw_rows(data_dir, regime):
        row_counts = {
            f"{regime}_raw": 1,
            fact_table: 1,
            f"{regime}_quarantine": row is None,
        }
        row_counts |= {
            name: count_elements(row, *tags) for name, tags in child_tables.items()
        }
        counts += {(name, get_date(file)): count for name, count in row_counts.items()}
    return [
        {"table_name": name, "day": day, "row_count": n}
        for (name, day), n in counts.items()
    ]


def arrival_day(file):
    return file["file_modification_time"].date()


def test_emir_end_to_end(spark, data_dir):
    children = {
        "trade_beneficiary": ["Bnfcry"],
        "trade_schedule": ["SchdlPrd", "StrkPricSchdl"],
    }
    expected = compute_daily_counts(data_dir, "emir", "trade", children, arrival_day)
    assert_same_rows(loading.emir_end_to_end(spark, data_dir), expected)


def test_mifir_end_to_end(spark, data_dir):
    def get_reporting_date(file):
        try:
            (digits,) = re.findall(r"^\d+_(\d{14})_", file["file_name"])
            return datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}").date()
        except ValueError:
            return arrival_day(file)

    children = {"transaction_party": ["AcctOwnr", "DcsnMakr"]}
    expected = compute_daily_counts(
        data_dir, "mifir", "transaction", children, get_reporting_date
    )
    assert_same_rows(loading.mifir_end_to_end(spark, data_dir), expected)


def test_emir_raw_load(spark, xml_dir):
    expected = [
        file
        | {
            "is_good": row is not None,
            "trade_id": value(row, TRADE_ID_PATH),
            "reporter_lei": value(
                row, "CtrPtySpcfcData/CtrPty/RptgCtrPty/Id/Lgl/Id/LEI"
            ),
            "reporting_ts": value(row, "CtrPtySpcfcData/RptgTmStmp", "dateTime"),
            "notional_first_leg_amount": value(row, NOTIONAL_PATH, "decimal"),
            "notional_first_leg_ccy": value(row, f"{NOTIONAL_PATH}@Ccy"),
            "price_monetary_value": value(
                row, f"{TX_DATA_PATH}/TxPric/Pric/MntryVal/Amt", "decimal"
            ),
            "settlement_dates": values(row, f"{TX_DATA_PATH}/SttlmDt", "date"),
            "is_cleared": None if row is None else count_elements(row, "Clrd") > 0,
            "underlying_index_name": value(
                row, "CmonTradData/CtrctData/UndrlygInstrm/Indx/Nm"
            ),
        }
        for file, row in raw_rows(xml_dir, "emir")
    ]
    assert_same_rows(loading.emir_raw_load(spark, xml_dir), expected)


def test_mifir_raw_load(spark, xml_dir):
    attrs_path = "New/FinInstrm/Othr/FinInstrmGnlAttrbts"
    price_path = "New/Tx/Pric/Pric/MntryVal/Amt"
    expected = [
        file
        | {
            "is_good": row is not None,
            "action_type": "UNKNOWN" if row is None else row[0].tag.upper(),
            "transaction_id": value(row, "*/TxId"),
            "executing_party_lei": value(row, "*/ExctgPty"),
            "buyer_lei": value(row, "New/Buyr/AcctOwnr[1]/Id/LEI"),
            "trade_dt": value(row, "New/Tx/TradDt", "dateTime"),
            "price_amount": value(row, price_path, "decimal"),
            "price_currency": value(row, f"{price_path}@Ccy"),
            "instrument_isin": value(row, "New/FinInstrm/Id")
            or value(row, f"{attrs_path}/Id"),
            "instrument_full_name": value(row, f"{attrs_path}/FullNm"),
            "waiver_indicators": values(row, "New/AddtlAttrbts/WvrInd"),
        }
        for file, row in raw_rows(xml_dir, "mifir")
    ]
    assert_same_rows(loading.mifir_raw_load(spark, xml_dir), expected)


def test_new_regime_load(spark, xml_dir):
    headers = {
        file["file_path"]: parsed.header for file, parsed in landed(xml_dir, "sftr")
    }
    expected = [
        {
            "file_path": file["file_path"],
            "biz_msg_id": get_header_value(
                headers[file["file_path"]], "Hdr/AppHdr/BizMsgIdr"
            ),
            "action_type": value(row, "ActnTp"),
            "trade_id": value(row, "LnData/UnqTradIdr"),
            "reporter_lei": value(row, "CtrPty/RptgCtrPty/LEI"),
            "reporting_ts": value(row, "RptgDtTm", "dateTime"),
            "event_dt": value(row, "LnData/EvtDt", "date"),
            "principal": value(row, "LnData/PrncplAmt", "decimal"),
            "principal_ccy": value(row, "LnData/PrncplAmt@Ccy"),
            "collateral_isins": values(row, "CollData/Scty/Id"),
        }
        for file, row in raw_rows(xml_dir, "sftr")
        if row is not None
    ]
    assert_same_rows(loading.new_regime_load(spark, xml_dir), expected)


def test_all_regimes_load(spark, data_dir):
    expected = [
        {
            "regime": regime,
            "regulation": regime.upper(),
            "files": len(landed(data_dir, regime)),
            "unreadable_headers": sum(
                parsed.header is None for _, parsed in landed(data_dir, regime)
            ),
            "good_rows": sum(row is not None for _, row in raw_rows(data_dir, regime)),
            "bad_rows": sum(row is None for _, row in raw_rows(data_dir, regime)),
        }
        for regime in ("emir", "mifir", "sftr")
    ]
    assert_same_rows(loading.all_regimes_load(spark, data_dir), expected)


def extract_message_fields(header, app_header_path):
    return {
        "has_header": header is not None,
        "biz_msg_id": get_header_value(header, f"{app_header_path}/BizMsgIdr"),
        "business_service": get_header_value(header, f"{app_header_path}/BizSvc"),
        "header_creation_ts": get_header_value(
            header, f"{app_header_path}/CreDt", "dateTime"
        ),
        "has_related": has_content(header, f"{app_header_path}/Rltd"),
        "related_biz_msg_id": get_header_value(
            header, f"{app_header_path}/Rltd/BizMsgIdr"
        ),
    }


def test_emir_file_headers(spark, xml_dir):
    def build_expected_row(file, header):
        batch_token = [*re.findall(r"\d{6}-\d", file["file_name"]), ""][0]
        date_str = [*re.findall(r"-(\d{6})_", file["file_name"]), ""][0]
        return {
            **file,
            **extract_message_fields(header, "Hdr/AppHdr"),
            "sender_lei": get_header_value(
                header, "Hdr/AppHdr/Fr/OrgId/Id/OrgId/Othr/Id"
            ),
            "recipient_lei": get_header_value(
                header, "Hdr/AppHdr/To/OrgId/Id/OrgId/Othr/Id"
            ),
            "number_of_records": get_header_value(
                header, "Pyld/Document/*/RptHdr/NbRcrds", "long"
            ),
            "data_set_action": get_header_value(
                header, "Pyld/Document/*/TradData/DataSetActn"
            ),
            "file_batch_index": batch_token[:3],
            "file_batch_size": batch_token[3:6],
            "file_version": batch_token[7:],
            "file_date_str": f"{date_str[:2]}-{date_str[2:4]}-{date_str[4:]}",
        }

    assert_same_rows(
        loading.emir_file_headers(spark, xml_dir),
        [
            build_expected_row(file, parsed.header)
            for file, parsed in landed(xml_dir, "emir")
        ],
    )


def test_mifir_file_headers(spark, xml_dir):
    app_header_path = "BizAppHeader/AppHdr"

    def build_expected_row(file, header):
        address_lines = (
            values(header, f"{app_header_path}/Fr/OrgId/PstlAdr/AdrLine") or []
        )
        return {
            **file,
            **extract_message_fields(header, app_header_path),
            "vendor_submitting_entity_id": get_header_value(
                header, "UVHeader/*/SubmittingEntityID"
            ),
            "possible_duplicate": get_header_value(
                header, f"{app_header_path}/PssblDplct", "boolean"
            ),
            "sender_org_name": get_header_value(
                header, f"{app_header_path}/Fr/OrgId/Nm"
            ),
            "sender_org_address_lines": [line for line in address_lines if line]
            or None,
            "sender_fi_bic": get_header_value(
                header, f"{app_header_path}/Fr/FIId/FinInstnId/BICFI"
            ),
        }

    assert_same_rows(
        loading.mifir_file_headers(spark, xml_dir),
        [
            build_expected_row(file, parsed.header)
            for file, parsed in landed(xml_dir, "mifir")
        ],
    )


def test_load_without_validation(spark, xml_dir):
    def build_expected_row(file, row):
        findings = [] if row is None else checker(xml_dir, "emir").findings(row)
        if any(kind in ("type", "overflow") for _, kind in findings):
            row = None
        unknown_paths = {
            path for path, kind in findings if kind == "unknown" and "._" not in path
        }
        rescued_paths = {path.removeprefix("Stat.") for path in unknown_paths}
        return {
            "file_path": file["file_path"],
            "is_good": row is not None,
            "trade_id": value(row, TRADE_ID_PATH),
            "asset_class": value(row, "CmonTradData/CtrctData/AsstClss"),
            "rescued_paths": None if row is None else sorted(rescued_paths),
            "xsd_validation_result": "XSD validation disabled" if row is None else None,
        }

    assert_same_rows(
        loading.load_without_validation(spark, xml_dir),
        [
            build_expected_row(file, row)
            for file, parsed in landed(xml_dir, "emir")
            for row in parsed.rows + [None] * parsed.is_broken
        ],
    )


@pytest.fixture
def stops(monkeypatch):
    """Record the row counts of the unfinished tables each time an update is interrupted."""
    snapshots = []
    update_partly = StreamingTables.update_partly

    def update_partly_spy(tables, batches):
        if unfinished := update_partly(tables, batches):
            snapshots.append({name: tables.read(name).count() for name in unfinished})
        return unfinished

    monkeypatch.setattr(StreamingTables, "update_partly", update_partly_spy)
    return snapshots


def test_silver_restart_interrupts_tables_at_different_stages(spark, data_dir, stops):
    trade_count, schedule_count, beneficiary_count = (
        publishing.silver_restart(spark, data_dir).groupBy().sum().first()
    )
    (snapshot,) = stops
    assert 0 == snapshot["trade_beneficiary"] < beneficiary_count
    assert (
        0
        < snapshot["trade"] / trade_count
        < snapshot["trade_schedule"] / schedule_count
        < 1
    )


def test_load_restart(spark, data_dir, stops):
    row_counts = count_rows_by_file(data_dir, "mifir")
    rejected_counts = count_rows_by_file(
        data_dir, "mifir", keep=lambda row: row is None
    )
    expected = [
        {
            "file_path": file["file_path"],
            "run_no": (
                1 if date(2024, 6, 24) <= arrival_day(file) <= date(2024, 6, 26) else 2
            ),
            "header_rows": 1,
            "raw_rows": row_counts[file["file_path"]],
            "quarantine_rows": rejected_counts[file["file_path"]],
        }
        for file, _ in landed(data_dir, "mifir")
    ]
    assert_same_rows(loading.load_restart(spark, data_dir), expected)
    (snapshot,) = stops
    first_run = [file for file in expected if file["run_no"] == 1]
    assert len(first_run) < snapshot["mifir_file_headers"] < len(expected)
    assert (
        sum(file["raw_rows"] for file in first_run)
        < snapshot["mifir_raw"]
        < row_counts.total()
    )


def test_full_refresh_new_release(spark, data_dir):
    counts = {
        "good_before": count_rows_by_file(
            data_dir, "emir", 1, lambda row: row is not None
        ),
        "bad_before": count_rows_by_file(data_dir, "emir", 1, lambda row: row is None),
        "good_after": count_rows_by_file(
            data_dir, "emir", 2, lambda row: row is not None
        ),
        "bad_after": count_rows_by_file(data_dir, "emir", 2, lambda row: row is None),
        "execution_agent_rows": count_rows_by_file(
            data_dir, "emir", 2, lambda row: count_elements(row, "ExctnAgt")
        ),
    }
    paths = [file["file_path"] for file, _ in landed(data_dir, "emir")]
    expected = [
        {"file_path": path} | {n: c[path] for n, c in counts.items()} for path in paths
    ]
    assert_same_rows(loading.full_refresh_new_release(spark, data_dir), expected)


def get_paths_due_for_archival(files):
    cutoff = max(file["file_modification_time"] for file in files) - timedelta(days=7)
    return {
        file["file_path"] for file in files if file["file_modification_time"] <= cutoff
    }


def test_landing_archive(spark, xml_dir):
    files = table_rows(xml_dir, "emir_landing")
    archived = {
        path: path.replace("/landing/", "/processed/", 1)
        for path in get_paths_due_for_archival(files)
    }
    expected = [
        {
            "file_path": file["file_path"],
            "action": "MOVED" if file["file_path"] in archived else "KEPT",
            "final_path": archived.get(file["file_path"], file["file_path"]),
            "size_bytes": len(file["content"].encode()),
        }
        for file in files
    ]
    assert_same_rows(loading.landing_archive(spark, xml_dir), expected)


def test_landing_purge(spark, xml_dir):
    files = table_rows(xml_dir, "mifir_landing")
    expired = get_paths_due_for_archival(files)
    row_counts = count_rows_by_file(xml_dir, "mifir")
    expected = [
        {
            "file_path": p,
            "still_landed": p not in expired,
            "raw_rows": row_counts[p],
            "header_rows": 1,
        }
        for p in (file["file_path"] for file in files)
    ]
    assert_same_rows(loading.landing_purge(spark, xml_dir), expected)


def test_rebuild_from_archive(spark, data_dir):
    files = table_rows(data_dir, "mifir_landing")
    week = timedelta(days=7)
    first_run_ts = max(file["file_modification_time"] for file in files)
    late_paths = get_paths_due_for_archival(files)
    row_counts = count_rows_by_file(data_dir, "mifir")
    rejected_counts = count_rows_by_file(
        data_dir, "mifir", keep=lambda row: row is None
    )
    expected = [
        {
            "file_path": (path := file["file_path"]),
            "file_modification_time": file["file_modification_time"],
            "processed_at": first_run_ts + week if path in late_paths else first_run_ts,
            "final_path": (
                path
                if path in late_paths
                else path.replace("/landing/", "/processed/", 1)
            ),
            "transaction_rows": row_counts[path],
            "quarantine_rows": rejected_counts[path],
            "submission_rows": 1,
        }
        for file in files
    ]
    assert_same_rows(loading.rebuild_from_archive(spark, data_dir), expected)


def test_silver_without_field_map(spark, data_dir):
    def iter_leaf_paths(element, path=""):
        yield from (f"{path}._{name}" for name in element.attrib)
        if not len(element):
            yield f"{path}._VALUE" if element.attrib else path
        for child in element:
            yield from iter_leaf_paths(child, f"{path}.{child.tag}".lstrip("."))

    row_paths = {
        regime: [
            [path.replace("[]", "") for path, _ in iter_leaf_values(row["payload"])]
            for row in table_rows(data_dir, f"{regime}_bronze")
        ]
        for regime in ("emir", "mifir")
    }
    row_paths["sftr"] = [
        [] if e is None else [*iter_leaf_paths(e)]
        for _, e in raw_rows(data_dir, "sftr")
    ]
    actual = collect_records(loading.silver_without_field_map(spark, data_dir))
    for leaf in actual:
        counts = [
            paths.count(leaf["source_path"].replace("[]", ""))
            for paths in row_paths[leaf["regime"]]
        ]
        expected = (len(counts), sum(counts), sum(map(bool, counts)))
        assert (leaf["row_count"], leaf["value_count"], leaf["filled_rows"]) == expected
        assert leaf["spark_type"].count("array<") == leaf["source_path"].count("[]")
    assert sum(leaf["value_count"] for leaf in actual) == sum(
        len(p) for r in row_paths.values() for p in r
    )
    assert len(
        {(leaf["regime"], leaf["target_column"].lower()) for leaf in actual}
    ) == len(actual)
    types = {leaf["source_path"]: leaf["spark_type"] for leaf in actual}
    assert types["CollData.Scty[].MktVal._VALUE"] == "array<decimal(25,5)>"


def test_custom_name_convention(spark, data_dir):
    def extract_token(file, pattern):
        return [*re.findall(pattern, file["file_name"], re.ASCII), ""][0]

    def parse_sftr_name(file):
        date_str = extract_token(file, r"[-_](\d{6})_")
        return {
            "file_batch_index": extract_token(file, r"_(\d{3})\d{3}-"),
            "file_batch_size": extract_token(file, r"_\d{3}(\d{3})-"),
            "file_version": extract_token(file, r"-(\d+)[-_]\d{6}_"),
            "file_date_str": f"{date_str[:2]}-{date_str[2:4]}-{date_str[4:]}",
        }

    def parse_mifir_name(file):
        date_str = extract_token(file, r"^\d+_(\d{8})")
        sequence = extract_token(file, r"[_+]r?(\d+)(?:_[a-z]+|\))\.xml")
        try:
            midnight = datetime.fromisoformat(f"{date_str}T00Z")
        except ValueError:
            midnight = None
        return {
            "client_id_from_filename": extract_token(file, r"(\d+)[_+]"),
            "filename_timestamp": date_str,
            "filename_timestamp_parsed": midnight,
            "filename_sequence": (
                int(sequence) if sequence and int(sequence) < 2**31 else None
            ),
            "reporting_date": midnight.date() if midnight else arrival_day(file),
        }

    sources = (
        ("sftr", "sftr_landing", parse_sftr_name),
        ("mifir", "mifir_headers", parse_mifir_name),
    )
    actual_df = loading.custom_name_convention(spark, data_dir)
    expected = [
        dict.fromkeys(actual_df.columns)
        | {"regime": regime, "file_path": file["file_path"]}
        | parse_name(file)
        for regime, table, parse_name in sources
        for file in table_rows(data_dir, table)
    ]
    assert_same_rows(actual_df, expected)


def test_large_file_scan(spark, xml_dir):
    expected = [
        {
            "file_path": file["file_path"],
            "row_no": row_no,
            "trade_id": get_text_at_path(row, TRADE_ID_PATH),
            "notional_text": get_text_at_path(row, NOTIONAL_PATH),
            "notional_ccy": get_text_at_path(row, f"{NOTIONAL_PATH}@Ccy"),
        }
        for file, parsed in landed(xml_dir, "emir")
        for row_no, row in enumerate(parsed.rows)
    ]
    assert_same_rows(loading.large_file_scan(spark, xml_dir), expected)
