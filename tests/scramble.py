"""Builds a fuzzed copy of the bronze tables. All data is synthetic and for testing only.

IDs are drawn from small pools to produce duplicate keys, cyclic references and a hot key with a
third of the rows. Fields and array elements are randomly nulled, timestamps straddle midnight,
and rows are duplicated.
"""

from __future__ import annotations

import shutil
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

FIRMS = [
    "ZZ0000F94FC0DF000168",
    "zz0000f94fc0df000168",
    "",
    "É1",
    "F2",
    "F3\n",
    "4",
    "\U0001f600",
]
FILE_NAMES = [
    "S1_EMIR_001003-0-240604_1.xml",
    "S1_EMIR_001003-1-240604_2.xml",
    "S1_EMIR_003003-0-240604_3.xml",
    "S1_EMIR_007003-0-240604_3.xml",
    "S1_EMIR_000000-0-240230_4.xml",
    "S1_EMIR_001002-240605_5.xml",
    "7_20240604235959_0007_reports.xml",
    "7_20240631120000_99999999999_reports.xml",
    "7_20240604126000_1_reports.xml",
    "export (1+2).xml",
]
RESCUED_DATA_VALUES = [
    '{"A.B": "1"}',
    '{"A.B": null, "a.b": "2"}',
    "{}",
    "[1]",
    "junk",
    '{"A.B": "1"} x',
    "",
]


def write_fuzzed_dataset(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    random = Random(seed)
    for name in ("schema_files", "regime_settings", "field_map"):
        shutil.copyfile(source_dir / f"{name}.parquet", target_dir / f"{name}.parquet")
    files = [
        {
            "file_path": f"landing/{i}",
            "file_name": random.choice(FILE_NAMES),
            "file_modification_time": _generate_timestamp(random),
            "ingested_at": _generate_timestamp(random),
        }
        for i in range(70)
    ]

    def rewrite_table(name: str, transform) -> None:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = transform(table.slice(0, 700).to_pylist())
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )

    rewrite_table(
        "emir_bronze",
        lambda rows: _resolve_ties(_raw(rows, files, _randomize_trade, random)),
    )
    rewrite_table(
        "mifir_bronze", lambda rows: _raw(rows, files, _randomize_transaction, random)
    )
    rewrite_table(
        "emir_headers", lambda rows: _headers(rows, files, "Hdr.AppHdr", random)
    )
    rewrite_table(
        "mifir_headers",
        lambda rows: _headers(rows, files, "BizAppHeader.AppHdr", random),
    )
    for regime in ("emir", "mifir", "sftr"):
        contents = ["", " ", "<a>é</a>", "<A>é</A>", "\ufeff<a>é</a>"]
        landing_rows = [file | {"content": random.choice(contents)} for file in files]
        rewrite_table(
            f"{regime}_landing", lambda _, landing_rows=landing_rows: landing_rows
        )


def iter_leaf_values(node, path=""):
    """Yield (path, value) for every non-null leaf in nested dictionaries and lists."""
    if isinstance(node, dict):
        for name, child in node.items():
            yield from iter_leaf_values(child, f"{path}.{name}".lstrip("."))
    elif isinstance(node, list):
        for entry in node:
            yield from iter_leaf_values(entry, f"{path}[]")
    elif node is not None:
        yield path, node


def set_nested_value(node: dict | None, path: str, value: object) -> None:
    """Set the value at a dotted path, creating any missing parent structs."""
    *parents, leaf = path.split(".")
    if node is None:
        return
    for name in parents:
        node[name] = node.get(name) or {}
        node = node[name]
    node[leaf] = value


def get(node: object, path: str) -> object:
    """Return the value at a dotted path, or None if it is missing.

    `[]` maps over a list and `[0]` selects its first element.
    """
    if node is None or not path:
        return node
    segment, _, remaining_path = path.partition(".")
    value = node.get(segment.partition("[")[0])
    if value is not None and segment.endswith("[]"):
        return [get(entry, remaining_path) for entry in value]
    if segment.endswith("[0]"):
        value = value[0] if value else None
    return get(value, remaining_path)


def _generate_timestamp(random: Random) -> datetime:
    offset = random.choice([0, -1, 500_000, 1_000_000, 1_000_001, 43_200_000_000])
    return datetime(2024, 6, random.randrange(4, 14), tzinfo=UTC) + timedelta(
        microseconds=offset
    )


def _generate_skewed_key(random: Random, prefix: str, cardinality: int) -> str:
    return f"{prefix}{0 if random.random() < 0.33 else random.randrange(cardinality)}"


def _inject_nulls(value: object, random: Random) -> object:
    if random.random() < 0.015:
        return None
    if isinstance(value, dict):
        return {name: _inject_nulls(child, random) for name, child in value.items()}
    if isinstance(value, list):
        entries = [_inject_nulls(entry, random) for entry in value]
        return random.choice(
            [entries, entries[::-1], [None, *entries, *entries], entries, []]
        )
    return value


def _raw(
    rows: list[dict], files: list[dict], randomize_payload, random: Random
) -> list[dict]:
    for row in rows:
        row.update(
            random.choice(
                [files[10], random.choice(files[5:]), random.choice(files[5:])]
            )
        )
        if row["payload"]:
            randomize_payload(row["payload"], random)
        row["payload"] = _inject_nulls(row["payload"], random)
        row["rescued_data"] = (
            random.choice(RESCUED_DATA_VALUES) if random.random() < 0.1 else None
        )
    return rows + random.choices(rows, k=60)


def _randomize_trade(payload: dict, random: Random) -> None:
    parties_path = "CtrPtySpcfcData.CtrPty"
    tx_path = "CmonTradData.TxData"
    firms = FIRMS if random.random() < 0.3 else FIRMS[:2]
    trade_id = _generate_skewed_key(random, "T", 40)
    values = {
        f"{parties_path}.RptgCtrPty.Id.Lgl.Id.LEI": random.choice(firms),
        f"{parties_path}.OthrCtrPty.IdTp.Lgl.Id.LEI": random.choice(firms),
        "CtrPtySpcfcData.RptgTmStmp": _generate_timestamp(random),
        "CtrPtySpcfcData.Valtn.CtrctVal.Amt._VALUE": Decimal(random.randrange(3)),
        f"{tx_path}.TxId.UnqTxIdr": trade_id,
        f"{tx_path}.PrrTxId.UnqTxIdr": f"T{Random(trade_id).randrange(48)}",
        f"{tx_path}.NtnlAmt.FrstLeg.Amt.Amt": {
            "_VALUE": Decimal("7.00001"),
            "_Ccy": "EUR",
        },
        f"{tx_path}.XprtnDt": random.choice([date(2024, 9, 30)] * 5 + [None]),
    }
    for path, value in values.items():
        set_nested_value(payload, path, value)


def _resolve_ties(rows: list[dict]) -> list[dict]:
    """Replace reports that tie on all ranking fields with the first, for deterministic results."""
    rank_paths = (
        "file_path",
        "payload.CtrPtySpcfcData.CtrPty.RptgCtrPty.Id.Lgl.Id.LEI",
        "payload.CmonTradData.TxData.TxId.UnqTxIdr",
        "payload.CtrPtySpcfcData.RptgTmStmp",
        "payload.CtrPtySpcfcData.Valtn.CtrctVal.Amt._VALUE",
        "corrupted_record",
    )
    first_by_key: dict[tuple, dict] = {}
    return [
        first_by_key.setdefault(tuple(get(row, path) for path in rank_paths), row)
        for row in rows
    ]


def _randomize_transaction(payload: dict, random: Random) -> None:
    report = payload["New"] or payload["Cxl"]
    report.update(
        ExctgPty=random.choice(FIRMS[:2]), TxId=_generate_skewed_key(random, "X", 150)
    )
    if payload["New"] is None:
        return
    if random.random() < 0.15:
        payload.update(
            New=None, Cxl={name: report[name] for name in ("TxId", "ExctgPty")}
        )
        return
    price = Decimal(
        random.choice(["0", "4.99999", "5", "10", "10", "10", "20", "20.00001"])
    )
    values = {
        "Tx.TradDt": _generate_timestamp(random),
        "Tx.TradVn": "XXXX",
        "Tx.TradPlcMtchgId": _generate_skewed_key(random, "M", 120),
        "Tx.Pric.Pric.MntryVal.Amt": {"_VALUE": price, "_Ccy": "EUR"},
        "Tx.Qty.Unit": Decimal(random.randrange(100_000)),
        "FinInstrm.Id._VALUE": _generate_skewed_key(random, "I", 2),
        "FinInstrm.Othr.FinInstrmGnlAttrbts.FullNm": random.choice(
            ["", " a<b>&]]>\"' ", "two\r\nlines\tΩ", "<!-- </Tx> -->"]
        ),
    }
    for path, value in values.items():
        set_nested_value(report, path, value)


def _headers(
    rows: list[dict], files: list[dict], header_path: str, random: Random
) -> list[dict]:
    for row, file in zip(rows, files[:60]):
        header = row["hdr_pyld_metadata"]
        set_nested_value(
            header, f"{header_path}.BizMsgIdr", _generate_skewed_key(random, "B", 12)
        )
        set_nested_value(
            header,
            f"{header_path}.Rltd.BizMsgIdr",
            random.choice([None, f"B{random.randrange(14)}"]),
        )
        set_nested_value(
            header,
            f"{header_path}.CreDt",
            _generate_timestamp(random) + timedelta(random.randrange(20)),
        )
        if header_path.startswith("Hdr"):
            set_nested_value(
                header,
                f"{header_path}.Fr.OrgId.Id.OrgId.Othr.Id",
                random.choice(FIRMS[:2]),
            )
        row.update(file, hdr_pyld_metadata=_inject_nulls(header, random))
    return rows[:60]
