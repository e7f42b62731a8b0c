"""Test quarantine, schema and wide-table queries against pure-Python reference implementations."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from regmill.queries import files, incremental, publishing, validation
from tests.compare import assert_same_rows, collect_records
from tests.plain_xml import (
    checker,
    parse,
    get_schema_file,
    table_rows,
    get_text_at_path,
    parse_xsd_value,
)
from tests.scramble import get, iter_leaf_values

LINEAGE_COLUMNS = ("file_path", "file_name", "file_modification_time", "ingested_at")
REPORTER_LEI_PATH = "CtrPtySpcfcData/CtrPty/RptgCtrPty/Id/Lgl/Id/LEI"
TRADE_ID_PATH = "CmonTradData/TxData/TxId/UnqTxIdr"
SENDER_PATHS = {
    "emir": "Hdr.AppHdr.Fr.OrgId.Id.OrgId.Othr.Id",
    "mifir": "UVHeader.UVHeader.SubmittingEntityID",
}


@pytest.fixture(params=["data_dir", "scrambled_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def get_rejected_rows(data_dir, regime):
    rows = table_rows(data_dir, f"{regime}_bronze")
    return [
        (r, parse(r["corrupted_record"]))
        for r in rows
        if r["corrupted_record"] is not None
    ]


def select_columns(row, *columns):
    return {column: row[column] for column in columns}


def apply_rule(rule, record):
    source_values = [get(record, path) for path in rule["source_paths"]]
    kind = rule["rule_kind"]
    labels = rule["rule_labels"]
    if kind == "present":
        return source_values[0] is not None
    if kind == "tag":
        branches = zip(labels, [*source_values, "otherwise"])
        return next((label for label, value in branches if value is not None), None)
    coalesced = next((value for value in source_values if value is not None), None)
    if coalesced is not None and kind == "shape":
        return [dict(zip(labels, entry)) for entry in zip(*source_values)]
    return len(coalesced) if coalesced is not None and kind == "size" else coalesced


def apply_field_map(data_dir, target_table, record):
    return {
        rule["target_column"]: apply_rule(rule, record)
        for rule in table_rows(data_dir, "field_map")
        if rule["target_table"] == target_table
    }


def derive_file_columns(row, target_table):
    """Return the wide-table columns derived from the source file's name and modification time."""
    pattern = r"(?:(\d+)_(?:(\d{14})_(?:(\d+)_)?)?)?"
    client_id, timestamp_str, sequence = re.match(
        pattern, row["file_name"], re.ASCII
    ).groups("")
    try:
        sent_at = datetime.fromisoformat(f"{timestamp_str[:8]}T{timestamp_str[8:]}Z")
    except ValueError:
        sent_at = None
    reporting_ts = (
        sent_at
        if sent_at and target_table != "trade"
        else row["file_modification_time"]
    )
    if target_table != "mifir_submission_file":
        return {"reporting_date": reporting_ts.date()}
    return {
        "reporting_date": reporting_ts.date(),
        "regulation": "MIFIR",
        "client_id_from_filename": client_id,
        "filename_timestamp": timestamp_str,
        "filename_timestamp_parsed": sent_at,
        "filename_sequence": (
            int(sequence) if sequence and int(sequence) < 2**31 else None
        ),
    }


@pytest.mark.parametrize(
    ("query", "target_table", "source", "root", "width"),
    [
        (publishing.emir_trade, "trade", "emir_bronze", "payload", 230),
        (publishing.mifir_transaction, "transaction", "mifir_bronze", "payload", 133),
        (
            publishing.mifir_submission_file,
            "mifir_submission_file",
            "mifir_headers",
            "hdr_pyld_metadata",
            276,
        ),
    ],
)
def test_wide_tables_match_field_map(
    spark, tables, query, target_table, source, root, width
):
    expected = [
        select_columns(row, "file_path", "file_name", "ingested_at")
        | apply_field_map(tables, target_table, row[root])
        | derive_file_columns(row, target_table)
        for row in table_rows(tables, source)
    ]
    result_df = query(spark, tables)
    assert len(result_df.columns) == width
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("regime", ["emir", "mifir"])
def test_quarantine_reports_validation_errors(spark, xml_dir, regime):
    rows = collect_records(getattr(publishing, f"{regime}_quarantine")(spark, xml_dir))
    validator = checker(xml_dir, regime)
    for row in rows:
        reason, element = row.pop("xsd_validation_result"), parse(
            row["corrupted_record"]
        )
        if validator.is_valid(element):
            assert reason == "XML is valid"
        elif element is None:
            assert reason.startswith("Invalid XML: the text is not well-formed")
        else:
            assert reason.startswith("Invalid XML: ")
            for path, kind in validator.findings(element):
                assert path in reason or kind == "overflow"
    expected = [
        select_columns(row, *LINEAGE_COLUMNS, "corrupted_record", "rescued_data")
        | {"is_xsd_valid": validator.is_valid(element)}
        for row, element in get_rejected_rows(xml_dir, regime)
    ]
    assert_same_rows(rows, expected)


def test_xsd_violations(spark, xml_dir):
    occurrences, record_counts = Counter(), Counter()
    for regime in ("emir", "mifir"):
        for _, element in get_rejected_rows(xml_dir, regime):
            findings = (
                [] if element is None else checker(xml_dir, regime).findings(element)
            )
            violations = [
                (regime, *finding)
                for finding in findings
                if finding[1] not in ("order", "overflow")
            ]
            occurrences.update(violations)
            record_counts.update(set(violations))
    columns = ("regime", "path", "violation", "occurrences", "records")
    expected = [
        dict(zip(columns, (*key, n, record_counts[key])))
        for key, n in occurrences.items()
    ]
    assert_same_rows(validation.xsd_violations(spark, xml_dir), expected)


def test_xml_column_validate(spark, xml_dir):
    expected = [
        select_columns(row, "file_path", "corrupted_record")
        | {"is_well_formed": element is not None}
        | {
            f"valid_release_{n}": checker(xml_dir, "mifir", n).is_valid(element)
            for n in (1, 2)
        }
        for row, element in get_rejected_rows(xml_dir, "mifir")
    ]
    assert_same_rows(validation.xml_column_validate(spark, xml_dir), expected)


def test_quarantine_replay(spark, xml_dir):
    def build_expected_row(row, element):
        recovered = element if checker(xml_dir, "emir", 2).is_good(element) else None
        notional = get_text_at_path(
            recovered, "CmonTradData/TxData/NtnlAmt/FrstLeg/Amt/Amt"
        )
        return {
            "file_path": row["file_path"],
            "recovered": recovered is not None,
            "corrupted_record": row["corrupted_record"] if recovered is None else None,
            "trade_id": get_text_at_path(recovered, TRADE_ID_PATH),
            "reporter_lei": get_text_at_path(recovered, REPORTER_LEI_PATH),
            "reporting_ts": parse_xsd_value(
                get_text_at_path(recovered, "CtrPtySpcfcData/RptgTmStmp"), "dateTime"
            ),
            "contract_type": get_text_at_path(
                recovered, "CmonTradData/CtrctData/CtrctTp"
            ),
            "notional_first_leg_amount": parse_xsd_value(notional, "decimal"),
            "execution_agent_lei": get_text_at_path(
                recovered, "CtrPtySpcfcData/CtrPty/ExctnAgt/LEI"
            ),
        }

    assert_same_rows(
        validation.quarantine_replay(spark, xml_dir),
        [build_expected_row(*pair) for pair in get_rejected_rows(xml_dir, "emir")],
    )


def test_quarantine_resolution(spark, xml_dir):
    rejections = defaultdict(list)
    acceptances = defaultdict(list)
    for row, element in get_rejected_rows(xml_dir, "emir"):
        trade_key = tuple(
            (get_text_at_path(element, path) or "").upper()
            for path in (REPORTER_LEI_PATH, TRADE_ID_PATH)
        )
        if all(trade_key):
            rejections[trade_key].append(row["file_modification_time"])
    for row in table_rows(xml_dir, "emir_bronze"):
        trade_key = tuple(
            get(row["payload"], p.replace("/", "."))
            for p in (REPORTER_LEI_PATH, TRADE_ID_PATH)
        )
        acceptances[trade_key].append(row["file_modification_time"])
    expected = [
        {
            "reporter_lei": trade_key[0],
            "trade_id": trade_key[1],
            "rejections": len(times),
            "first_rejected_at": min(times),
            "last_rejected_at": max(times),
            "resolved_at": min(
                (t for t in acceptances[trade_key] if t > max(times)), default=None
            ),
        }
        for trade_key, times in rejections.items()
    ]
    assert_same_rows(validation.quarantine_resolution(spark, xml_dir), expected)


def test_document_split(spark, xml_dir):
    def iter_leaves(element, path_parts, row_elements):
        yield from (
            ([*path_parts, f"_{name}"], text.strip()) for name, text in element.items()
        )
        if path_parts and not len(element) and (element.text or "").strip():
            yield path_parts, element.text.strip()
        for child in element:
            if child not in row_elements:
                yield from iter_leaves(child, [*path_parts, child.tag], row_elements)

    expected = []
    for file in table_rows(xml_dir, "sftr_landing"):
        if (root := parse(file["content"])) is None:
            continue
        nested_reports = set(root.findall(".//Rpt//Rpt"))
        row_elements = [
            row for row in root.findall(".//Rpt") if row not in nested_reports
        ]
        for row_no, section in [(None, root), *enumerate(row_elements)]:
            section_fields = {
                "section": "HEADER" if section is root else "ROW",
                "row_no": row_no,
            }
            expected += [
                select_columns(file, "file_path")
                | section_fields
                | {"path": ".".join(path_parts), "value": text}
                for path_parts, text in iter_leaves(section, [], row_elements)
            ]
    assert_same_rows(validation.document_split(spark, xml_dir), expected)


@pytest.mark.parametrize("name", ["LEI", "FrTm", "WkDay", "NoSuchField"])
def test_field_search(spark, tables, name):
    occurrences, row_counts = Counter(), Counter()
    for row in table_rows(tables, "emir_bronze"):
        leaves = iter_leaf_values(row["payload"])
        matches = [
            leaf for leaf in leaves if leaf[0].removesuffix("[]").endswith(f".{name}")
        ]
        occurrences.update(matches)
        row_counts.update(set(matches))
    expected = [
        {
            "path": path,
            "value": value,
            "occurrences": count,
            "row_count": row_counts[path, value],
        }
        for (path, value), count in occurrences.items()
    ]
    assert_same_rows(validation.field_search(spark, tables, name), expected)


def test_signature_graft(spark, tables):
    def build_expected_row(row):
        app_header = get(row, "hdr_pyld_metadata.BizAppHeader.AppHdr")
        signature_xml = get(app_header, "Sgntr")
        root = None if signature_xml is None else parse(signature_xml)
        try:
            serial = parse_xsd_value(get_text_at_path(root, "Serial"), "long")
        except ValueError:
            root = serial = None
        references = [] if root is None else root.findall("Ref")
        return {
            "file_path": row["file_path"],
            "status": (
                "ABSENT"
                if signature_xml is None
                else "CORRUPT" if root is None else "PARSED"
            ),
            "algorithm": get_text_at_path(root, ".@Alg"),
            "signer": get_text_at_path(root, "Signer"),
            "serial": serial,
            "digests": [get_text_at_path(ref, "Dgst") for ref in references] or None,
            "corrupted_record": signature_xml if root is None else None,
            "biz_msg_id": get(app_header, "BizMsgIdr"),
            "header_creation_ts": get(app_header, "CreDt"),
        }

    assert_same_rows(
        validation.signature_graft(spark, tables),
        map(build_expected_row, table_rows(tables, "mifir_headers")),
    )


def test_schema_conformance(spark, tables):
    def flatten_schema(node, path=""):
        if isinstance(node, str):
            return {path[1:]: {"integer": "int", "long": "bigint"}.get(node, node)}
        if node["type"] == "array":
            return flatten_schema(node["elementType"], f"{path}[]")
        child_types = (
            flatten_schema(field["type"], f"{path}.{field['name']}")
            for field in node["fields"]
        )
        return {
            leaf_path: data_type
            for types in child_types
            for leaf_path, data_type in types.items()
        }

    expected = []
    for regime in ("emir", "mifir"):
        json_schemas = (
            get_schema_file(tables, regime, "row_json", release) for release in (1, 2)
        )
        old_types, new_types = (
            flatten_schema(json.loads(text)) for text in json_schemas
        )
        non_null_counts = Counter()
        for row in table_rows(tables, f"{regime}_bronze"):
            non_null_counts.update(
                {path for path, _ in iter_leaf_values(row["payload"])}
            )
        expected += [
            {
                "regime": regime,
                "path": path,
                "status": (
                    "ADDED"
                    if path not in old_types
                    else "RETYPED" if path in new_types else "REMOVED"
                ),
                "expected_type": new_types.get(path),
                "actual_type": old_types.get(path),
                "rows_affected": non_null_counts[path],
            }
            for path in old_types | new_types
            if old_types.get(path) != new_types.get(path)
        ]
    assert_same_rows(validation.schema_conformance(spark, tables), expected)


@pytest.mark.parametrize(
    ("target_table", "source", "group"),
    [
        ("trade", "emir_bronze", "asset_class"),
        ("transaction", "mifir_bronze", "action_type"),
    ],
)
def test_field_coverage(spark, tables, target_table, source, group):
    groups = defaultdict(list)
    for row in table_rows(tables, source):
        if row["corrupted_record"] is None:
            mapped_row = apply_field_map(tables, target_table, row["payload"])
            groups[mapped_row[group]].append(mapped_row)
    expected = [
        {
            group: key,
            "target_column": column,
            "row_count": len(rows),
            "filled_rows": (
                non_null_count := sum(row[column] is not None for row in rows)
            ),
            "fill_rate": non_null_count / len(rows),
        }
        for key, rows in groups.items()
        for column in rows[0]
    ]
    assert_same_rows(
        getattr(validation, f"{target_table}_field_coverage")(spark, tables), expected
    )


def group_rows_by_file(data_dir):
    """Yield the regime, path, sender and raw rows for each file."""
    for regime, sender_path in SENDER_PATHS.items():
        rows_by_file = defaultdict(list)
        for row in table_rows(data_dir, f"{regime}_bronze"):
            rows_by_file[row["file_path"]].append(row)
        for header in table_rows(data_dir, f"{regime}_headers"):
            path = header["file_path"]
            yield regime, path, get(
                header["hdr_pyld_metadata"], sender_path
            ), rows_by_file[path]


def test_submission_feedback(spark, tables):
    def get_violations(regime, text):
        if (element := parse(text)) is None:
            return [("", "malformed")]
        findings = set(checker(tables, regime).findings(element))
        return [finding for finding in findings if finding[1] != "overflow"] or [
            ("", "other")
        ]

    expected = []
    for regime, path, sender, rows in group_rows_by_file(tables):
        corrupt_records = [
            row["corrupted_record"]
            for row in rows
            if row["corrupted_record"] is not None
        ]
        counts = Counter(
            violation
            for text in corrupt_records
            for violation in get_violations(regime, text)
        )
        top_violation = max(
            ((count, *violation) for violation, count in counts.items()),
            default=(None,) * 3,
        )
        status = (
            "ACCEPTED"
            if not corrupt_records
            else "PARTIAL" if len(corrupt_records) < len(rows) else "REJECTED"
        )
        expected.append(
            {
                "regime": regime,
                "file_path": path,
                "sender": sender,
                "total_rows": len(rows),
                "rejected_rows": len(corrupt_records),
                "status": status if rows else "EMPTY",
                "main_fault_rows": top_violation[0],
                "main_fault_path": top_violation[1] or None,
                "main_fault": top_violation[2],
            }
        )
    assert_same_rows(files.submission_feedback(spark, tables), expected)


def test_release_readiness(spark, tables):
    removed_paths = {
        "emir": "CmonTradData.TxData.Cmprssn",
        "mifir": "New.Tx.DerivNtnlChng",
    }
    counts = defaultdict(Counter)
    for regime, _, sender, rows in group_rows_by_file(tables):
        for row in rows:
            element = parse(row["corrupted_record"] or "")
            valid_in_current, valid_in_next = (
                checker(tables, regime, release).is_valid(element) for release in (1, 2)
            )
            is_outdated = get(row["payload"], removed_paths[regime]) is not None
            counts[regime, sender].update(
                total_rows=1,
                outdated_rows=int(is_outdated),
                early_rows=int(valid_in_next and not valid_in_current),
            )
    expected = [
        {"regime": key[0], "sender": key[1], **count} for key, count in counts.items()
    ]
    assert_same_rows(files.release_readiness(spark, tables), expected)


def test_stream_file_register(spark, tables):
    source_lineage = {
        tuple(select_columns(row, *LINEAGE_COLUMNS).values())
        for row in table_rows(tables, "mifir_bronze")
    }
    register_rows = collect_records(incremental.stream_file_register(spark, tables))
    assert sorted(row["file_path"] for row in register_rows) == sorted(
        {row[0] for row in source_lineage}
    )
    assert {tuple(row.values()) for row in register_rows} <= source_lineage
