"""Generate synthetic landing and bronze tables of corrupted XML for tests.

Valid rows have elements dropped, duplicated, reordered, emptied or set to edge-case values. Files
are truncated, corrupted mid-content, left blank and given paths with special characters.
"""

from __future__ import annotations

import copy
import shutil
import xml.etree.ElementTree as ET
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.plain_xml import landed, parse, raw_rows

ROW_TAGS = {"emir": "Stat", "mifir": "Tx", "sftr": "Rpt"}
EDGE_CASE_VALUES = [
    *(
        "x",
        " x\t",
        "Ω" * 36,
        "<&>",
        "TRUE",
        " true ",
        "0",
        "1",
        "-0.0",
        "+007.50",
        ".5",
        "5.",
    ),
    *(
        "1e3",
        "1,5",
        "2147483648",
        "9" * 21,
        "0." + "1" * 20,
        "2023-02-29",
        "2024-02-29Z",
    ),
    *(
        "2024-06-01T10:00:00",
        "2024-06-01 10:00:00",
        "2024-06-01T10:00:00.1234567-03:30",
    ),
]
FOLDERS = ["a", "a b/c+d", "_hidden", "100%", "é:[*]"]


def write_corrupted_dataset(source: Path, target: Path, seed: int = 11) -> None:
    rng = Random(seed)
    for name in ("schema_files", "regime_settings", "field_map"):
        shutil.copyfile(source / f"{name}.parquet", target / f"{name}.parquet")

    def write_table(name: str, rows: list[dict]) -> None:
        schema = pq.read_schema(source / f"{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), target / f"{name}.parquet")

    for regime, row_tag in ROW_TAGS.items():
        valid_rows = [
            row for _, row in raw_rows(str(source), regime) if row is not None
        ]
        rows = [_corrupt_row(rng.choice(valid_rows), rng) for _ in range(400)]
        template_file = next(
            file for _, file in landed(str(source), regime) if len(file.rows) == 1
        )
        prefix, suffix = _extract_envelope(template_file.header, row_tag)
        contents = [
            "",
            " \r\n",
            "\ufeff",
            "junk",
            prefix + suffix,
            prefix,
            prefix + rows[0] + suffix + "x",
        ]
        for start in range(0, len(rows), 20):
            contents.append(
                _corrupt_file(prefix + "".join(rows[start : start + 20]) + suffix, rng)
            )
        files = [_file(regime, index, rng) for index in range(len(contents))]
        write_table(
            f"{regime}_landing",
            [file | {"content": c} for file, c in zip(files, contents)],
        )
        if regime != "sftr":
            lineage = files[0] | {"ingested_at": files[0]["file_modification_time"]}
            texts = [*rows, "", "<Other/>", rows[0][:-1], rows[0] * 2]
            write_table(
                f"{regime}_bronze",
                [lineage | {"corrupted_record": text} for text in texts],
            )


def _extract_envelope(document: ET.Element, row_tag: str) -> tuple[str, str]:
    text = ET.tostring(document, encoding="unicode")
    return text.partition(f"<{row_tag}>")[0], text.rpartition(f"</{row_tag}>")[2]


def _file(regime: str, index: int, rng: Random) -> dict:
    modified_at = datetime(2024, 6, 30, tzinfo=UTC) - timedelta(days=index % 12)
    return {
        "file_path": f"{regime}/landing/{FOLDERS[index % 5]}/{index // 5}.xml",
        "file_name": f"{index // 5}.xml",
        "file_modification_time": modified_at
        - timedelta(microseconds=rng.randrange(2)),
    }


def _corrupt_file(text: str, rng: Random) -> str:
    offset = rng.randrange(len(text))
    return rng.choice(
        [text, text, text, text[:offset], f"{text[:offset]}<<{text[offset:]}"]
    )


def _corrupt_row(valid_row: ET.Element, rng: Random) -> str:
    row = parse(ET.tostring(valid_row, encoding="unicode"))
    for _ in range(rng.randrange(3)):
        leaves = [element for element in row.iter() if (element.text or "").strip()]
        if not leaves:
            break
        parent, child = rng.choice(
            [(node, subnode) for node in row.iter() for subnode in node]
        )
        mutation = rng.choice(
            ["value"] * 5 + ["drop", "repeat", "move", "unknown", "attribute"]
        )
        if mutation == "value":
            rng.choice(leaves).text = rng.choice(EDGE_CASE_VALUES)
        elif mutation == "repeat":
            parent.insert(list(parent).index(child), copy.deepcopy(child))
        elif mutation == "unknown":
            ET.SubElement(
                parent, rng.choice([child.tag.lower(), row.tag, "X"])
            ).text = "1"
        elif mutation == "attribute":
            child.attrib = {} if child.attrib else {"Ccy": "EUR"}
        else:
            parent.remove(child)
            parent.extend([child] if mutation == "move" else [])
    return ET.tostring(row, encoding="unicode")
