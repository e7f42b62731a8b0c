"""Bronze table definitions shared by all regimes. Each table is partitioned by arrival date."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regmill.functions.dates import utc_date
from regmill.functions.xml import NEEDS_NORMALIZATION_PATTERN, strip_namespaces
from regmill.operators.frames import rebalance_records
from regmill.operators.xml_records import (
    INVALID_MESSAGE_PREFIX,
    with_lenient_payload,
    with_payload,
    with_validation_result,
)
from regmill.plans.table import PAYLOAD, TablePlan
from regmill.schemas.catalog import SchemaRelease
from regmill.schemas.xsd import parse_xsd
from regmill.settings import RegimeSettings
from regmill.sources.landing import FILE_COLUMNS
from regmill.sources.unread_text import with_chunks
from regmill.sources.xml_headers import HEADER, with_headers
from regmill.sources.xml_rows import scan_rows
from regmill.storage import Scratch

ARRIVALS_TABLE = "arrivals"
ARRIVAL_DATE = "arrival_date"
FILE_ERROR_COLUMN = "file_fault"
LINEAGE_COLUMNS = (*FILE_COLUMNS, "ingested_at")
VALIDATION_DISABLED = "XSD validation disabled"


def good_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that were accepted at ingestion."""
    return raw.filter("corrupted_record IS NULL")


def bad_rows(raw: DataFrame) -> DataFrame:
    """Return the rejected raw rows, including those whose `corrupted_record` is an empty string."""
    return raw.filter("corrupted_record IS NOT NULL")


def filter_publishable_rows(raw: DataFrame, settings: RegimeSettings) -> DataFrame:
    return raw if settings.publish_bad_rows else good_rows(raw)


def raw(
    files: DataFrame,
    root: str,
    row_tag: str,
    row_type: StructType,
    xsd: str | None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return each XML row element with its `row_no`, plus one rejected row per malformed file.

    Valid rows have a typed `payload`; rejected rows have their raw text in `corrupted_record`
    instead. The last row of a malformed file has the reason and byte offset in FILE_ERROR_COLUMN.
    """
    elements = scan_rows(
        files,
        root,
        row_tag,
        scratch=scratch,
        searches={"not_local": NEEDS_NORMALIZATION_PATTERN},
    )
    raw_xml = F.col("xml")
    normalized_xml = F.when(
        F.isnull("fault"), strip_namespaces(raw_xml, F.col("not_local"))
    )
    if xsd is None:
        parsed_rows = with_lenient_payload(
            elements, raw_xml, normalized_xml, row_type, row_tag
        )
    else:
        parsed_rows = with_payload(elements, raw_xml, normalized_xml, row_type, xsd)
    file_error = F.when(
        F.isnotnull("fault"), F.struct("fault.*", "stored_as", "size_bytes")
    )
    return parsed_rows.select(
        *FILE_COLUMNS,
        F.current_timestamp().alias("ingested_at"),
        "row_no",
        "corrupted_record",
        "rescued_data",
        file_error.alias(FILE_ERROR_COLUMN),
        PAYLOAD,
    )


def quarantine(rows: DataFrame, xsd: str | None) -> DataFrame:
    """Return the rejected raw rows with the reason. XSD-valid ones overflowed a column type."""
    columns = (
        *LINEAGE_COLUMNS,
        "row_no",
        "corrupted_record",
        "rescued_data",
        FILE_ERROR_COLUMN,
    )
    rejected_rows = bad_rows(rows).select(
        *(name for name in columns if name in rows.columns)
    )
    if xsd is None:
        is_valid = F.lit(None).cast("boolean")
        validation_result = F.lit(VALIDATION_DISABLED)
        return rejected_rows.withColumns(
            {"is_xsd_valid": is_valid, "xsd_validation_result": validation_result}
        )
    if FILE_ERROR_COLUMN not in rows.columns:
        return with_validation_result(
            rebalance_records(rejected_rows), F.col("corrupted_record"), xsd
        )
    file_error = F.col(FILE_ERROR_COLUMN)
    validated_rows = with_validation_result(
        rebalance_records(rejected_rows),
        F.when(file_error.isNull(), F.col("corrupted_record")),
        xsd,
    )
    message_template = (
        f"{INVALID_MESSAGE_PREFIX}the file is not well-formed at byte %d: %s"
    )
    validation_result = F.when(
        file_error.isNotNull(),
        F.format_string(message_template, file_error["offset"], file_error["reason"]),
    )
    return validated_rows.withColumn(
        "xsd_validation_result", F.coalesce(validation_result, "xsd_validation_result")
    )


def unread_text(rows: DataFrame, root: str) -> DataFrame:
    """Return the text after the last complete row of each malformed file, in numbered chunks."""
    file_error_rows = rows.filter(F.isnotnull(f"{FILE_ERROR_COLUMN}.reason"))
    malformed_files = file_error_rows.select(
        *LINEAGE_COLUMNS,
        F.col("row_no").alias("first_row_no"),
        f"{FILE_ERROR_COLUMN}.*",
    )
    return with_chunks(malformed_files, root).drop("stored_as")


def file_headers(
    files: DataFrame, root: str, settings: RegimeSettings, header_type: StructType
) -> DataFrame:
    """Return one row per file, even if blank or malformed, with its header and file name fields."""
    return (
        with_headers(files, root, settings.row_tag, header_type)
        .select(*FILE_COLUMNS, F.current_timestamp().alias("ingested_at"), HEADER)
        .withColumns(settings.file_names.batch_parts())
    )


def quarantine_table(settings: RegimeSettings, release: SchemaRelease) -> TablePlan:
    build = partial(quarantine, xsd=_load_row_xsd(settings, release))
    return _plan_arrival_partitioned_table(
        settings.quarantine_table, settings.raw_table, build
    )


def plan_bronze_tables(
    root: str, settings: RegimeSettings, release: SchemaRelease, scratch: Scratch
) -> list[TablePlan]:
    """Return the plans for the bronze tables loaded from files under the `root` URI."""
    schema_kwargs = {
        "row_type": release.row_type,
        "xsd": _load_row_xsd(settings, release),
    }
    build_raw = partial(
        raw, root=root, row_tag=settings.row_tag, **schema_kwargs, scratch=scratch
    )
    build_headers = partial(
        file_headers, root=root, settings=settings, header_type=release.header_type
    )
    return [
        _plan_arrival_partitioned_table(settings.raw_table, ARRIVALS_TABLE, build_raw),
        _plan_arrival_partitioned_table(
            settings.header_table, ARRIVALS_TABLE, build_headers
        ),
        quarantine_table(settings, release),
        _plan_arrival_partitioned_table(
            settings.unread_table, settings.raw_table, partial(unread_text, root=root)
        ),
    ]


def _plan_arrival_partitioned_table(
    name: str, source: str, build: Callable[[DataFrame], DataFrame]
) -> TablePlan:
    def build_with_arrival_date(rows: DataFrame) -> DataFrame:
        return build(rows).withColumn(ARRIVAL_DATE, utc_date("file_modification_time"))

    return TablePlan(
        name, source, build_with_arrival_date, (ARRIVAL_DATE,), gather_partitions=True
    )


def _load_row_xsd(settings: RegimeSettings, release: SchemaRelease) -> str | None:
    """Return the row XSD if validation is enabled, parsing it eagerly to fail fast if invalid."""
    if not settings.enable_xsd_validation:
        return None
    if (root_tag := parse_xsd(release.row_xsd).name) != settings.row_tag:
        raise ValueError(
            f"the row XSD of {release.label} is for {root_tag}, not {settings.row_tag}"
        )
    return release.row_xsd
