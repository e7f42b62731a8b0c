"""Ingests one regime's files from its landing folder into its bronze and silver tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmill.operators.mapping import FieldMap
from regmill.plans import emir, generic, mifir
from regmill.plans.bronze import ARRIVALS_TABLE, plan_bronze_tables
from regmill.schemas.catalog import SchemaCatalog
from regmill.settings import RegimeSettings
from regmill.sources.landing import FileArea, FileLog, find_readable_files
from regmill.sources.tables import stream_parquet
from regmill.storage import Folder, Scratch
from regmill.streaming import cleanup
from regmill.streaming.tables import StreamingTables

# Regulations with dedicated silver table plans. All others use the generic plans.
SILVER_PLANS = {"EMIR": emir, "MIFIR": mifir}


class SchemaReleaseChangedError(RuntimeError):
    """The existing tables were built with a different schema release and need a full refresh."""


class MissingFilesError(RuntimeError):
    """A full refresh would lose rows whose files are missing from both landing and archive."""


class RegimeIngestionJob:
    """Loads each of a regime's files exactly once, even across reruns and interruptions.

    `volume` holds the landing and archive folders. Tables and their checkpoints are stored in
    `warehouse`/REGIME/build-N, unless the settings specify a separate silver path; a full refresh
    starts the next build. A wide table that `field_map` does not define gets a column for each leaf
    field of its source. `pages_per_batch` limits the micro-batch size, in `FileLog` pages; the
    default scales with the cluster size. Only one job may run for a regime at a time.

    Files are tracked in three logs: `arrivals` once discovered, `queue` once readable, and `loaded`
    once written to all tables. The `loaded` log persists across builds.
    """

    def __init__(
        self,
        settings: RegimeSettings,
        catalog: SchemaCatalog,
        volume: Folder,
        warehouse: Folder,
        field_map: FieldMap | None = None,
        pages_per_batch: int | None = None,
    ):
        self.settings = settings
        self.landing = FileArea(volume, settings.landing_path)
        self.archive = FileArea(volume, settings.processed_path)
        self._home = warehouse / settings.regime
        self.loaded = FileLog(self._home / "loaded", "processed_at timestamp")
        self._silver_place = (
            warehouse / settings.silver_path if settings.silver_path else None
        )
        self._pages_per_batch = pages_per_batch
        self._scratch = Scratch.new(volume.spark, "scan")

        field_map = field_map or FieldMap()
        silver_module = SILVER_PLANS.get(settings.regulation, generic)
        releases = catalog.releases(settings.regime, settings.row_tag)
        field_map.check_paths(
            silver_module.FLAT_TABLE, (release.row_type for release in releases)
        )
        field_map.check_paths(
            settings.envelope_map, (release.header_type for release in releases)
        )
        release = catalog.release(
            settings.regime, settings.schema_release, settings.row_tag
        )
        bronze_plans = plan_bronze_tables(volume.uri, settings, release, self._scratch)
        silver_plans = (
            silver_module.silver_tables(settings, field_map)
            if settings.publish_silver
            else []
        )
        self._plans = bronze_plans + silver_plans
        self.bronze_names = [plan.name for plan in bronze_plans]
        self.silver_names = [plan.name for plan in silver_plans]
        self.flat_table = silver_module.FLAT_TABLE
        self._open((self._published.names() or [self._build_name(1)])[-1])

    def deliver(self, files_df: DataFrame) -> None:
        """Write the new files in `files_df` to the landing folder and record them as arrivals."""
        self.arrivals.record(
            self.landing.unpack(self.arrivals.unknown(files_df, "file_path"))
        )

    def discover(self) -> None:
        """List the landing folder and record any untracked files as arrivals."""
        self.arrivals.record(self.landing.submissions())

    def admit(self) -> None:
        """Enqueue the arrivals that are readable. The others stay pending for the next run."""
        pending_df = self.queue.unknown(self.arrivals.read())
        self.queue.append_pages(
            find_readable_files(pending_df, self.landing, self.archive)
        )

    def load(self, *tables: str) -> None:
        """Load newly arrived files into the given tables, or into all tables if none are given."""
        self._publish()
        self.admit()
        with self._scratch:
            self.tables.update(*tables)

    def update(self, discover: bool = True, now: datetime | None = None) -> None:
        """Load all new files into all tables, then clean the landing folder as of `now`.

        Pass `discover=False` to skip listing the folder if every file arrives through `deliver`.
        """
        if discover:
            self.discover()
        self.load()
        now = now or datetime.now(UTC)
        self.loaded.record(self.queue.read().withColumn("processed_at", F.lit(now)))
        self._clean(now)

    def full_refresh(self, allow_missing: bool = False) -> None:
        """Rebuild every table from the landing and archive folders, with new checkpoints.

        If a previously loaded file is in neither folder, raise `MissingFilesError` and keep the
        current build, unless `allow_missing` is set. Readers see the previous build until the new
        one is complete. Silver tables at a separate path are rebuilt there once bronze is complete.
        """
        previous_build = self._build
        arrivals_df = self.arrivals.read()
        queued_df = self.queue.read()
        builds = [name for name in self._home.names() if name.startswith("build-")]
        self._open(self._build_name(int(builds[-1].split("-")[1]) + 1))
        self.arrivals.record(arrivals_df)
        self.admit()
        if not allow_missing and (
            missing_file := self.queue.unknown(queued_df).first()
        ):
            self._open(previous_build)
            raise MissingFilesError(
                f"{missing_file.file_path} was loaded before, but cannot be read now"
            )
        with self._scratch:
            self.tables.update(*(self.bronze_names if self._silver_place else ()))
        self._publish()
        if self._silver_place:
            self.tables.update(*self.silver_names)

    def read(self, table: str) -> DataFrame:
        return self.tables.read(table)

    @property
    def _published(self) -> Folder:
        return self._home / "_published"

    def _build_name(self, build_number: int) -> str:
        return f"build-{build_number:04d}-release-{self.settings.schema_release}"

    def _open(self, build: str) -> None:
        self._build, folder = build, self._home / build
        self.arrivals = FileLog(folder / ARRIVALS_TABLE)
        self.queue = FileLog(folder / "queue", "found_at string")
        queued_df = self.queue.stream(self._pages_per_batch)
        inputs = {
            ARRIVALS_TABLE: queued_df.withColumn("stored_as", F.col("found_at")).drop(
                "found_at"
            )
        }
        for source in filter(
            None, (self.settings.raw_source, self.settings.header_source)
        ):
            schema = folder.spark.read.parquet(source).schema
            inputs[source] = stream_parquet(Folder.at(folder.spark, source), schema)
        table_locations = dict.fromkeys(self.silver_names, self._silver_place or folder)
        self.tables = StreamingTables(folder, inputs, self._plans, table_locations)

    def _publish(self) -> None:
        if not self._build.endswith(f"-release-{self.settings.schema_release}"):
            raise SchemaReleaseChangedError(
                f"{self.settings.regime}: {self._build} needs a full refresh"
            )
        if not (self._published / self._build).exists():
            self._published.write_text(self._build)
        if self._silver_place:
            self._take_over(self._silver_place)

    def _take_over(self, silver_folder: Folder) -> None:
        """Claim `silver_folder` for this build, moving old tables to the previous build's folder."""
        build_markers = silver_folder / f"_{self.settings.regime}_builds"
        if (previous_builds := build_markers.names()[-1:]) == [self._build]:
            return
        for table in (silver_folder / name for name in self.silver_names):
            if table.names() and not previous_builds:
                raise FileExistsError(
                    f"{table} was not written by the {self.settings.regime} job"
                )
            if table.names():
                table.move_into(self._home / previous_builds[0])
        build_markers.write_text(self._build)

    def _clean(self, now: datetime) -> None:
        settings = self.settings
        if settings.clean_source_mode == "OFF":
            return
        expired_df = cleanup.find_expired_files(
            self.landing, self.loaded.read(), now, settings
        )
        if settings.clean_source_mode == "MOVE":
            cleanup.archive(expired_df, self.landing, self.archive)
        else:
            cleanup.purge(expired_df, self.landing, FileLog(self._home / "purge_list"))
