"""Helpers to load a data directory's configuration tables and create jobs from them."""

from __future__ import annotations

from pyspark.sql import SparkSession

from regmill.operators.mapping import FieldMap
from regmill.schemas.catalog import SchemaRelease, SchemaCatalog
from regmill.settings import RegimeSettings, read_settings
from regmill.sources.tables import read_table
from regmill.storage import Scratch
from regmill.streaming.regime import RegimeIngestionJob


def load_schema_catalog(spark: SparkSession, data_dir: str) -> SchemaCatalog:
    return SchemaCatalog(read_table(spark, data_dir, "schema_files"))


def load_field_map(spark: SparkSession, data_dir: str) -> FieldMap:
    return FieldMap(read_table(spark, data_dir, "field_map"))


def load_regime_settings(
    spark: SparkSession, data_dir: str
) -> dict[str, RegimeSettings]:
    return read_settings(read_table(spark, data_dir, "regime_settings"))


def create_scratch_job(
    spark: SparkSession,
    data_dir: str,
    settings: RegimeSettings,
    field_map: FieldMap | None = None,
) -> RegimeIngestionJob:
    """Create a job with its own empty landing directory and warehouse in scratch space."""
    scratch = Scratch.new(spark, settings.regime)
    catalog = load_schema_catalog(spark, data_dir)
    return RegimeIngestionJob(
        settings, catalog, scratch / "volume", scratch / "warehouse", field_map
    )


def get_current_release(
    catalog: SchemaCatalog, settings: RegimeSettings
) -> SchemaRelease:
    return catalog.release(settings.regime, settings.schema_release, settings.row_tag)


def get_next_release(catalog: SchemaCatalog, settings: RegimeSettings) -> SchemaRelease:
    return catalog.release(
        settings.regime, settings.schema_release + 1, settings.row_tag
    )
