"""Configuration for a reporting regime."""

from __future__ import annotations

import re
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmill.functions.file_names import FileNameParser, NamingConvention
from regmill.sources.tables import collect_settings

CLEAN_SOURCE_MODES = ("OFF", "MOVE", "DELETE")

# Maps each `retention_from` option to the timestamp column that starts a file's retention period.
RETENTION_TIMESTAMP_COLUMNS = {
    "MODIFIED": "file_modification_time",
    "LOADED": "processed_at",
}


@dataclass(frozen=True)
class RegimeSettings:
    """Loader configuration for a regime, excluding its schemas.

    `regime` is also the bronze table name prefix. `landing_path` and `processed_path` are
    relative to the submissions volume. If `publish_bad_rows` is true, the wide silver table
    includes every raw row; otherwise it includes only valid rows.

    If `publish_silver` is false, the job stops at bronze. `silver_path` sets a fixed location for
    the silver tables within the warehouse. `raw_source` and `header_source` name Parquet tables to
    publish silver from instead of the job's own bronze tables.
    """

    regime: str
    regulation: str
    row_tag: str
    landing_path: str
    processed_path: str
    schema_release: int = 1
    enable_xsd_validation: bool = True
    enable_filename_regex: bool = True
    clean_source_mode: str = "OFF"
    retention_days: int = 7
    retention_from: str = "MODIFIED"
    publish_silver: bool = True
    publish_bad_rows: bool = True
    name_convention: NamingConvention = NamingConvention()
    silver_path: str = ""
    raw_source: str = ""
    header_source: str = ""

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.regime or ""):
            raise ValueError(f"regime {self.regime!r} cannot be used in a table name")
        if not re.fullmatch(r"[^\W\d][\w.-]*", self.row_tag or ""):
            raise ValueError(
                f"{self.regime}: row_tag must be an element name without a prefix"
            )
        if self.clean_source_mode not in CLEAN_SOURCE_MODES:
            raise ValueError(
                f"{self.regime}: clean_source_mode must be in {CLEAN_SOURCE_MODES}"
            )
        if self.retention_from not in RETENTION_TIMESTAMP_COLUMNS:
            raise ValueError(
                f"{self.regime}: retention_from must be in {list(RETENTION_TIMESTAMP_COLUMNS)}"
            )
        if self.retention_days < 0:
            raise ValueError(f"{self.regime}: retention_days must not be negative")
        landing_parts = _split_path(self.landing_path)
        processed_parts = _split_path(self.processed_path)
        if processed_parts[: len(landing_parts)] == landing_parts:
            raise ValueError(
                f"{self.regime}: the archive must lie outside the landing folder"
            )

    @property
    def raw_table(self) -> str:
        return f"{self.regime}_raw"

    @property
    def quarantine_table(self) -> str:
        return f"{self.regime}_quarantine"

    @property
    def header_table(self) -> str:
        return f"{self.regime}_file_headers"

    @property
    def unread_table(self) -> str:
        return f"{self.regime}_unread_text"

    @property
    def silver_raw(self) -> str:
        return self.raw_source or self.raw_table

    @property
    def silver_headers(self) -> str:
        return self.header_source or self.header_table

    @property
    def envelope_map(self) -> str:
        """The name of this regime's `submission_file` table in the field map."""
        return f"{self.regulation.lower()}_submission_file"

    @property
    def file_names(self) -> FileNameParser:
        return FileNameParser(self.name_convention, self.enable_filename_regex)


def read_settings(config_df: DataFrame) -> dict[str, RegimeSettings]:
    """Return settings keyed by regime, using defaults for missing columns and null values.

    `name_convention` is a map or struct of patterns that override the defaults.
    """
    if "clean_source_mode" in config_df.columns:
        config_df = config_df.withColumn(
            "clean_source_mode", F.upper("clean_source_mode")
        )
    columns = [
        field.name
        for field in fields(RegimeSettings)
        if field.name in config_df.columns
    ]
    settings = {}
    for row in collect_settings(config_df.select(*columns)):
        kwargs = _drop_null_values(row.asDict(recursive=True))
        convention = NamingConvention(
            **_drop_null_values(kwargs.pop("name_convention", {}))
        )
        settings[row.regime] = RegimeSettings(**kwargs, name_convention=convention)
    return settings


def _drop_null_values(values: dict) -> dict:
    return {name: value for name, value in values.items() if value is not None}


def _split_path(path: str) -> list[str]:
    segments = path.strip("/").split("/")
    if {"", ".", ".."} & set(segments):
        raise ValueError(f"{path!r} does not name a folder inside the volume")
    return segments


EMIR = RegimeSettings("emir", "EMIR", "Stat", "emir/landing/", "emir/processed/")
MIFIR = RegimeSettings("mifir", "MIFIR", "Tx", "mifir/landing/", "mifir/processed/")
