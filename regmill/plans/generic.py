"""Generic silver tables for regimes that are defined only by their schemas."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmill.functions.dates import utc_date
from regmill.operators.mapping import FieldMap
from regmill.plans.bronze import LINEAGE_COLUMNS, filter_publishable_rows
from regmill.plans.table import PAYLOAD, REPORTING_DATE, TablePlan, plan_silver_table
from regmill.settings import RegimeSettings
from regmill.sources.xml_headers import HEADER

FLAT_TABLE = "report"


def report(raw: DataFrame, field_map: FieldMap, settings: RegimeSettings) -> DataFrame:
    """Return one flattened row per publishable raw row."""
    mapping = field_map.mapping(FLAT_TABLE, raw.schema[PAYLOAD])
    publishable_rows = _with_reporting_date(
        filter_publishable_rows(raw, settings), settings
    )
    return mapping.select(publishable_rows, *mapping, REPORTING_DATE, *LINEAGE_COLUMNS)


def submission_file(
    headers: DataFrame, field_map: FieldMap, settings: RegimeSettings
) -> DataFrame:
    """Return one flattened header row per file."""
    mapping = field_map.mapping(settings.envelope_map, headers.schema[HEADER])
    enriched_headers = _with_reporting_date(headers, settings).withColumn(
        "regulation", F.lit(settings.regulation)
    )
    return mapping.select(
        enriched_headers, *LINEAGE_COLUMNS, REPORTING_DATE, "regulation", *mapping
    )


def silver_tables(settings: RegimeSettings, field_map: FieldMap) -> list[TablePlan]:
    build_kwargs = {"field_map": field_map, "settings": settings}
    return [
        plan_silver_table(
            "submission_file",
            settings.silver_headers,
            partial(submission_file, **build_kwargs),
        ),
        plan_silver_table(
            FLAT_TABLE, settings.silver_raw, partial(report, **build_kwargs)
        ),
    ]


def _with_reporting_date(df: DataFrame, settings: RegimeSettings) -> DataFrame:
    """Add the reporting date from the file name, falling back to the arrival date."""
    reporting_date = F.coalesce(
        settings.file_names.batch_date(), utc_date("file_modification_time")
    )
    return df.withColumn(REPORTING_DATE, reporting_date)
