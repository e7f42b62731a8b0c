"""Catalog of schema releases for all regimes. Schemas are never inferred from submitted data."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regmill.schemas.preparation import derive_header_type, derive_row_xsd
from regmill.schemas.xsd import parse_xsd
from regmill.sources.tables import collect_settings

# The XSDs that fill a master XSD's placeholders, in document order.
PART_KINDS = ("vendor_xsd", "header_xsd", "payload_xsd")


class MissingSchemaError(LookupError):
    """Raised when a schema release is missing a file required by the loader."""


@dataclass(frozen=True)
class SchemaRelease:
    """A regime's schema release. Uses prepared files when available, otherwise derives them."""

    label: str
    row_tag: str
    files: dict[str, str]

    @cached_property
    def row_xsd(self) -> str:
        return self.files.get("row_xsd") or derive_row_xsd(
            self._file("payload_xsd"), self.row_tag
        )

    @cached_property
    def row_type(self) -> StructType:
        return self._stored_type("row_json") or parse_xsd(self.row_xsd).spark_type()

    @cached_property
    def header_type(self) -> StructType:
        part_xsds = [self.files[kind] for kind in PART_KINDS if kind in self.files]
        return self._stored_type("header_json") or derive_header_type(
            self._file("master_xsd"), part_xsds, self.row_tag
        )

    def prepared_files(self) -> dict[str, str]:
        """Return the contents of the loader's three schema files, keyed by file name."""
        return {
            "row.xsd": self.row_xsd,
            "row.json": self.row_type.json(),
            "header.json": self.header_type.json(),
        }

    def _file(self, kind: str) -> str:
        if kind not in self.files:
            raise MissingSchemaError(f"{self.label} has no {kind}")
        return self.files[kind]

    def _stored_type(self, kind: str) -> StructType | None:
        return (
            StructType.fromJson(json.loads(self.files[kind]))
            if kind in self.files
            else None
        )


class SchemaCatalog:
    """Schema files loaded from a table with columns regime, schema_release, kind and content."""

    def __init__(self, df: DataFrame):
        self._releases: dict[tuple[str, int], dict[str, str]] = {}
        for row in collect_settings(
            df.select("regime", "schema_release", "kind", "content")
        ):
            self._releases.setdefault((row.regime, row.schema_release), {})[
                row.kind
            ] = row.content

    @classmethod
    def from_volume(cls, spark: SparkSession, volume: str) -> SchemaCatalog:
        """Read files laid out as REGIME/schemas/RELEASE/NAME, such as emir/schemas/1/row.xsd."""
        files_df = spark.read.text(
            f"{volume}/*/schemas/[0-9]*/*.{{xsd,json}}", wholetext=True
        )
        path_segments = F.split("_metadata.file_path", "/")
        return cls(
            files_df.select(
                F.element_at(path_segments, -4).alias("regime"),
                F.element_at(path_segments, -2).try_cast("int").alias("schema_release"),
                F.translate("_metadata.file_name", ".", "_").alias("kind"),
                F.col("value").alias("content"),
            )
        )

    def releases(self, regime: str, row_tag: str) -> list[SchemaRelease]:
        versions = sorted(version for name, version in self._releases if name == regime)
        return [self.release(regime, version, row_tag) for version in versions]

    def release(self, regime: str, version: int, row_tag: str) -> SchemaRelease:
        label = f"release {version} of {regime}"
        if (regime, version) not in self._releases:
            raise MissingSchemaError(f"{label} has no schema files")
        return SchemaRelease(label, row_tag, self._releases[regime, version])
