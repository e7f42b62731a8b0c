"""Load regulatory XML submissions, prepare their schemas, and run reports on them."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from regmill.queries.directory import discover_queries
from regmill.queries.inputs import (
    load_schema_catalog,
    load_field_map,
    load_regime_settings,
)
from regmill.schemas.catalog import SchemaCatalog
from regmill.session import build_session
from regmill.sources.tables import get_table_folder
from regmill.storage import Folder, Scratch
from regmill.streaming.regime import RegimeIngestionJob


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_arguments(argv)
    if options.command is None:
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    spark = build_session(options.master)
    try:
        options.command(spark, options)
    finally:
        Scratch.of_run(spark).discard()
        spark.stop()


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new files into the tables of the selected regimes (all regimes by default)."""
    settings = load_regime_settings(spark, options.config)
    if unknown := sorted(set(options.regime) - set(settings)):
        raise SystemExit(
            f"no settings for {', '.join(unknown)}; known are {', '.join(settings)}"
        )
    has_table = {
        name: get_table_folder(spark, options.config, name).exists()
        for name in ("schema_files", "field_map")
    }
    if has_table["schema_files"]:
        catalog = load_schema_catalog(spark, options.config)
    else:
        catalog = SchemaCatalog.from_volume(spark, options.volume)
    field_map = (
        load_field_map(spark, options.config) if has_table["field_map"] else None
    )
    folders = (Folder.at(spark, options.volume), Folder.at(spark, options.warehouse))
    jobs = [
        RegimeIngestionJob(
            settings[regime], catalog, *folders, field_map, options.pages_per_batch
        )
        for regime in options.regime or settings
    ]
    for job in jobs:
        if options.full_refresh:
            job.full_refresh(options.allow_missing)
        job.update()
        for name in job.tables.names:
            print(f"{name:24}{job.tables.location(name)}")


def prepare_schemas(spark: SparkSession, options: argparse.Namespace) -> None:
    """Derive the row XSD and the Spark schemas of a release from its published XSDs."""
    catalog = SchemaCatalog.from_volume(spark, options.volume)
    release = catalog.release(options.regime, options.release, options.row_tag)
    for name, text in release.prepared_files().items():
        print(Folder.at(spark, options.output).write_text(name, text))


def run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on a data folder, and write the result or show its first rows."""
    result = discover_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="regmill", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit gives it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="Name and describe the queries.").set_defaults(
        command=None
    )

    command = commands.add_parser("load", help=load.__doc__)
    command.set_defaults(command=load)
    command.add_argument(
        "--config", required=True, help="folder of the configuration tables"
    )
    command.add_argument(
        "--volume", required=True, help="folder that holds the landing folders"
    )
    command.add_argument("--warehouse", required=True, help="folder for the tables")
    command.add_argument(
        "--regime", action="append", default=[], help="may be repeated"
    )
    command.add_argument(
        "--full-refresh", action="store_true", help="rebuild from retained files"
    )
    command.add_argument(
        "--allow-missing", action="store_true", help="even if some are gone"
    )
    command.add_argument(
        "--pages-per-batch", type=int, help="limit on the size of a micro-batch"
    )

    command = commands.add_parser("prepare-schemas", help=prepare_schemas.__doc__)
    command.set_defaults(command=prepare_schemas)
    command.add_argument(
        "--volume", required=True, help="holds REGIME/schemas/RELEASE/*.xsd"
    )
    command.add_argument("--regime", required=True)
    command.add_argument("--release", required=True, type=int)
    command.add_argument("--row-tag", required=True)
    command.add_argument(
        "--output", required=True, help="folder for the three derived files"
    )

    command = commands.add_parser("query", help=run_query.__doc__)
    command.set_defaults(command=run_query)
    command.add_argument("name", choices=list(discover_queries()), metavar="NAME")
    command.add_argument("--data", required=True, help="the data folder")
    command.add_argument("--output", help="new folder for the whole result, as Parquet")
    return parser.parse_args(argv)
