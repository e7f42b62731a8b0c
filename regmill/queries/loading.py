"""Jobs that ingest XML files from the landing zone."""

from __future__ import annotations

import operator
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from regmill.functions.dates import utc_date
from regmill.functions.file_names import NamingConvention
from regmill.functions.xml import strip_namespaces
from regmill.operators.frames import union_with_label
from regmill.operators.mapping import FieldMap, ColumnMapping
from regmill.operators.nested import count_values
from regmill.operators.skew import lookup_join
from regmill.operators.xml_records import with_extracted_text
from regmill.plans import emir, mifir, sftr
from regmill.plans.bronze import good_rows
from regmill.plans.table import PAYLOAD, REPORTING_DATE
from regmill.queries.inputs import (
    load_schema_catalog,
    get_current_release,
    load_field_map,
    create_scratch_job,
    load_regime_settings,
)
from regmill.schemas.paths import build_presence_sql
from regmill.session import run_concurrently
from regmill.settings import EMIR, MIFIR, RegimeSettings
from regmill.sources.landing import FILE_COLUMNS, FileArea
from regmill.sources.tables import read_table, get_table_folder
from regmill.sources.xml_headers import HEADER
from regmill.sources.xml_rows import scan_rows
from regmill.storage import Scratch
from regmill.streaming.regime import RegimeIngestionJob

INITIAL_LOAD_DATES = (date(2024, 6, 24), date(2024, 6, 26))

# Naming conventions that also match resubmissions and manual exports.
LENIENT_BATCH_NAMES = NamingConvention(
    batch_index=r"_(\d{3})\d{3}-",
    batch_size=r"_\d{3}(\d{3})-",
    version=r"-(\d+)[-_]\d{6}_",
    day=r"[-_](\d{6})_",
)
LENIENT_CLIENT_NAMES = NamingConvention(
    client=r"(\d+)[_+]",
    time=r"^\d+_(\d{8})",
    sequence=r"[_+]r?(\d+)(?:_[a-z]+|\))\.xml",
)


def emir_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the EMIR job end to end and count the rows in its seven tables by arrival date."""
    settings = load_regime_settings(spark, data_dir)["emir"]
    job = _create_job_with_landing_files(
        spark, data_dir, settings, load_field_map(spark, data_dir)
    )
    job.update(discover=False)
    tables = {
        name: job.read(name)
        for name in job.tables.names
        if name != settings.unread_table
    }
    # Envelope dates come from the file name, so look up the arrival time in the header table.
    arrivals = tables[settings.header_table].select(
        "file_path", "file_modification_time"
    )
    tables["submission_file"] = arrivals.join(tables["submission_file"], "file_path")
    return _count_rows_by_day(tables, utc_date("file_modification_time"))


def mifir_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the MiFIR job end to end and count the rows in its six tables by reporting date."""
    settings = load_regime_settings(spark, data_dir)["mifir"]
    job = _create_job_with_landing_files(
        spark, data_dir, settings, load_field_map(spark, data_dir)
    )
    job.update(discover=False)
    tables = {
        name: job.read(name)
        for name in job.tables.names
        if name != settings.unread_table
    }
    return _count_rows_by_day(tables, mifir.file_reporting_date(settings.file_names))


def new_regime_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load SFTR, a regime defined only by XSDs and settings, and return its financing trades."""
    settings = load_regime_settings(spark, data_dir)["sftr"]
    job = _create_job_with_landing_files(spark, data_dir, settings)
    job.load(*job.bronze_names)
    loans = sftr.LOAN_FIELDS.select(
        good_rows(job.read(settings.raw_table)), "file_path", *sftr.LOAN_FIELDS
    )
    messages = sftr.ENVELOPE_FIELDS.select(
        job.read(settings.header_table), "file_path", "biz_msg_id"
    )
    return lookup_join(loans, messages, ["file_path"]).select(
        *messages.columns, *sftr.LOAN_FIELDS
    )


def all_regimes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all configured regimes into bronze concurrently and count files and rows per regime."""
    catalog = load_schema_catalog(spark, data_dir)
    scratch = Scratch.new(spark, "all-regimes")
    jobs = [
        RegimeIngestionJob(settings, catalog, scratch / "volume", scratch / "warehouse")
        for settings in load_regime_settings(spark, data_dir).values()
    ]

    def load_and_summarize(job: RegimeIngestionJob) -> DataFrame:
        job.deliver(_landing(spark, data_dir, job.settings))
        job.load(*job.bronze_names)
        headers = job.read(job.settings.header_table).alias("files")
        has_header = build_presence_sql("files", HEADER, headers.schema)
        file_flags = headers.selectExpr(f"NOT {has_header} AS is_unreadable")
        row_flags = job.read(job.settings.raw_table).select(_is_valid_row())
        all_flags = file_flags.unionByName(row_flags, allowMissingColumns=True)
        return all_flags.agg(
            F.lit(job.settings.regulation).alias("regulation"),
            F.count("is_unreadable").alias("files"),
            F.count_if("is_unreadable").alias("unreadable_headers"),
            F.count_if("is_good").alias("good_rows"),
            F.count_if(~F.col("is_good")).alias("bad_rows"),
        )

    regimes = (job.settings.regime for job in jobs)
    return union_with_label(
        "regime", dict(zip(regimes, run_concurrently(spark, load_and_summarize, jobs)))
    )


def emir_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream EMIR files into the raw table and return the main fields of each row."""
    return emir.TRADE_FIELDS.select(
        _load_raw_rows(spark, data_dir, EMIR),
        *FILE_COLUMNS,
        "is_good",
        "trade_id",
        "reporter_lei",
        "reporting_ts",
        "notional_first_leg_amount",
        "notional_first_leg_ccy",
        "price_monetary_value",
        "settlement_dates",
        "is_cleared",
        "underlying_index_name",
    ).withColumn("is_cleared", F.when(F.col("is_good"), F.col("is_cleared")))


def mifir_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream MiFIR files into the raw table and return the main fields of each row."""
    return mifir.TRANSACTION_FIELDS.select(
        _load_raw_rows(spark, data_dir, MIFIR),
        *FILE_COLUMNS,
        "is_good",
        "action_type",
        "transaction_id",
        "executing_party_lei",
        "buyer_lei",
        "trade_dt",
        "price_amount",
        "price_currency",
        "instrument_isin",
        "instrument_full_name",
        "waiver_indicators",
    )


def emir_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each EMIR file's header and the batch metadata parsed from its file name."""
    return emir.ENVELOPE_FIELDS.select(
        _load_headers(spark, data_dir, EMIR),
        *FILE_COLUMNS,
        "has_header",
        *emir.ENVELOPE_FIELDS,
        "file_batch_index",
        "file_batch_size",
        "file_version",
        "file_date_str",
    )


def mifir_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each MiFIR file's vendor wrapper and application header."""
    headers = _load_headers(spark, data_dir, MIFIR)
    fields = mifir.ENVELOPE_FIELDS
    return fields.select(headers, *FILE_COLUMNS, "has_header", *fields)


def load_without_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load EMIR without XSD validation, rescuing unknown elements and rejecting only type errors."""
    job = _create_job_with_landing_files(
        spark, data_dir, replace(EMIR, enable_xsd_validation=False)
    )
    job.load(EMIR.raw_table, EMIR.quarantine_table, EMIR.unread_table)
    rescued_keys = F.json_object_keys(F.coalesce("rescued_data", F.lit("{}")))
    # Exclude paths ending in an index: they are extra occurrences of known elements.
    rescued_paths = F.sort_array(
        F.filter(rescued_keys, lambda path: ~path.endswith("]"))
    )
    accepted = emir.TRADE_FIELDS.select(
        good_rows(job.read(EMIR.raw_table)).select(
            "*", _is_valid_row(), rescued_paths.alias("rescued_paths")
        ),
        "file_path",
        "is_good",
        "trade_id",
        "asset_class",
        "rescued_paths",
    )
    quarantine = job.read(EMIR.quarantine_table)
    rejected = quarantine.select("file_path", _is_valid_row(), "xsd_validation_result")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def load_restart(
    spark: SparkSession,
    data_dir: str,
    first_wave: tuple[date, date] = INITIAL_LOAD_DATES,
) -> DataFrame:
    """Load MiFIR in two runs, interrupt and restart the second, and count rows per file.

    The first run loads files that arrived within the inclusive `first_wave` date range. The rest
    are delivered afterwards with their original timestamps, starting with those before the range.
    """
    catalog = load_schema_catalog(spark, data_dir)
    scratch = Scratch.new(spark, "load-restart")
    bronze_settings = replace(MIFIR, publish_silver=False)

    def create_job(pages_per_batch: int | None = None) -> RegimeIngestionJob:
        folders = (scratch / "volume", scratch / "warehouse")
        return RegimeIngestionJob(
            bronze_settings, catalog, *folders, pages_per_batch=pages_per_batch
        )

    files = _landing(spark, data_dir, MIFIR)
    arrival_date = utc_date("file_modification_time")
    start_date, end_date = first_wave
    job = create_job()
    job.deliver(files.filter(arrival_date.between(start_date, end_date)))
    job.update(discover=False)
    first_run_files = job.read(MIFIR.header_table).select(
        "file_path", F.lit(1).alias("run_no")
    )

    for arrival_filter in (arrival_date < start_date, arrival_date > end_date):
        job.deliver(files.filter(arrival_filter))
        job.admit()
    create_job(pages_per_batch=1).tables.update_partly(
        {MIFIR.raw_table: 1, MIFIR.header_table: 1}
    )
    job = create_job()
    job.update(discover=False)
    # A third run with file discovery finds no new files and must not change the counts.
    job.update()

    return (
        _summarize_loaded_files(job)
        .join(first_run_files, "file_path", "left")
        .join(
            _count_rows_by_file(job.read(MIFIR.quarantine_table), "quarantine_rows"),
            "file_path",
            "left",
        )
        .fillna({"run_no": 2, "quarantine_rows": 0})
        .select("file_path", "run_no", "header_rows", "raw_rows", "quarantine_rows")
    )


def full_refresh_new_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load EMIR, run a full refresh with the next schema release, and compare counts per file."""
    scratch = Scratch.new(spark, "full-refresh")
    catalog = load_schema_catalog(spark, data_dir)
    field_map = load_field_map(spark, data_dir)
    job = RegimeIngestionJob(
        EMIR, catalog, scratch / "volume", scratch / "warehouse", field_map
    )
    job.deliver(_landing(spark, data_dir, EMIR))
    job.update(discover=False)
    counts_before = (scratch / "before").store(_count_valid_and_rejected(job, "before"))
    old_tables_folder = job.tables.folder

    upgraded_settings = replace(EMIR, schema_release=EMIR.schema_release + 1)
    job = RegimeIngestionJob(
        upgraded_settings, catalog, scratch / "volume", scratch / "warehouse", field_map
    )
    job.full_refresh()
    old_tables_folder.discard()

    agent_row_count = F.count(f"{PAYLOAD}.{emir.COUNTERPARTY_PATH}.ExctnAgt").alias(
        "execution_agent_rows"
    )
    counts_after = _count_valid_and_rejected(job, "after", agent_row_count)
    files = job.read(EMIR.header_table).select("file_path")
    return (
        files.join(counts_before, "file_path", "left")
        .join(counts_after, "file_path", "left")
        .fillna(0)
    )


def landing_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load EMIR, archive files past their retention period, and return each file's location."""
    job = _run_load_and_cleanup(
        spark, data_dir, replace(EMIR, clean_source_mode="MOVE")
    )
    listings = union_with_label(
        "action", {"KEPT": job.landing.listing(), "MOVED": job.archive.listing()}
    )
    locations = listings.select(
        "stored_as", "action", F.col("file_path").alias("place"), "size_bytes"
    )
    final_path = F.when(F.col("action") == "MOVED", F.col("place")).otherwise(
        F.col("file_path")
    )
    arrivals = job.arrivals.read().select("stored_as", "file_path")
    return arrivals.join(locations, "stored_as").select(
        "file_path", "action", final_path.alias("final_path"), "size_bytes"
    )


def landing_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load MiFIR, delete expired landing files, and show that their rows are retained."""
    job = _run_load_and_cleanup(
        spark, data_dir, replace(MIFIR, clean_source_mode="DELETE")
    )
    remaining_files = job.landing.listing().select(
        "stored_as", F.lit(True).alias("still_landed")
    )
    files = (
        job.arrivals.read()
        .join(remaining_files, "stored_as", "left")
        .fillna({"still_landed": False})
    )
    return files.join(_summarize_loaded_files(job), "file_path").select(
        "file_path", "still_landed", "raw_rows", "header_rows"
    )


def rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive MiFIR files a week after loading, then rebuild all tables from landing and archive.

    The latest week's files are loaded first. Older files arrive a week later and are not archived.
    """
    settings = replace(
        load_regime_settings(spark, data_dir)["mifir"],
        clean_source_mode="MOVE",
        retention_days=7,
        retention_from="LOADED",
        silver_path="silver/mifir",
    )
    job = create_scratch_job(spark, data_dir, settings, load_field_map(spark, data_dir))
    files = _landing(spark, data_dir, settings)
    retention = timedelta(days=settings.retention_days)
    first_run_time = _get_last_arrival_time(files)
    is_recent = F.col("file_modification_time") > F.lit(first_run_time - retention)
    for arrival_filter, run_time in (
        (is_recent, first_run_time),
        (~is_recent, first_run_time + retention),
    ):
        job.deliver(files.filter(arrival_filter))
        job.update(discover=False, now=run_time)
    job.full_refresh()

    archived = job.archive.listing().select(
        "stored_as", F.col("file_path").alias("archived_as")
    )
    locations = job.loaded.read().join(archived, "stored_as", "left")
    final_path = F.coalesce("archived_as", "file_path").alias("final_path")
    rebuilt = job.read(settings.header_table).select(
        "file_path", "file_modification_time"
    )
    rebuilt = rebuilt.join(
        locations.select("file_path", "processed_at", final_path), "file_path"
    )
    tables_by_count_column = {
        "transaction_rows": job.flat_table,
        "quarantine_rows": settings.quarantine_table,
        "submission_rows": "submission_file",
    }
    for column, table in tables_by_count_column.items():
        rebuilt = rebuilt.join(
            _count_rows_by_file(job.read(table), column), "file_path", "left"
        )
    return rebuilt.fillna(0)


def silver_without_field_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each regime's silver tables from its schema alone and count values per column.

    Use the regime's existing bronze tables if available; otherwise load its landing files.
    """
    catalog = load_schema_catalog(spark, data_dir)

    def publish_and_profile(settings: RegimeSettings) -> DataFrame:
        settings = replace(
            settings, silver_path=f"silver/{settings.regime}", publish_bad_rows=True
        )
        raw_folder, header_folder = (
            get_table_folder(spark, data_dir, f"{settings.regime}_{suffix}")
            for suffix in ("bronze", "headers")
        )
        if raw_folder.exists():
            source_settings = replace(
                settings, raw_source=raw_folder.uri, header_source=header_folder.uri
            )
            job = create_scratch_job(spark, data_dir, source_settings)
            job.load(*job.silver_names)
        else:
            job = _create_job_with_landing_files(spark, data_dir, settings)
            job.load()
        mapping = ColumnMapping.of_leaves(
            StructField(PAYLOAD, get_current_release(catalog, settings).row_type)
        )
        return count_values(job.read(job.flat_table), mapping)

    regimes = load_regime_settings(spark, data_dir)
    return union_with_label(
        "regime",
        dict(
            zip(
                regimes,
                run_concurrently(spark, publish_and_profile, [*regimes.values()]),
            )
        ),
    )


def custom_name_convention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load SFTR headers and publish MiFIR envelopes, each with a custom file naming convention."""
    settings = load_regime_settings(spark, data_dir)

    def load_sftr_headers() -> DataFrame:
        custom_settings = replace(settings["sftr"], name_convention=LENIENT_BATCH_NAMES)
        job = _create_job_with_landing_files(spark, data_dir, custom_settings)
        job.load(*job.bronze_names)
        return job.read(custom_settings.header_table).select(
            "file_path", *custom_settings.file_names.batch_parts()
        )

    def publish_mifir_envelopes() -> DataFrame:
        header_uri = get_table_folder(spark, data_dir, "mifir_headers").uri
        custom_settings = replace(
            settings["mifir"],
            name_convention=LENIENT_CLIENT_NAMES,
            header_source=header_uri,
        )
        job = create_scratch_job(
            spark, data_dir, custom_settings, load_field_map(spark, data_dir)
        )
        job.load("submission_file")
        file_name_parts = custom_settings.file_names.client_parts()
        return job.read("submission_file").select(
            "file_path", *file_name_parts, REPORTING_DATE
        )

    sftr_files, mifir_files = run_concurrently(
        spark, operator.call, [load_sftr_headers, publish_mifir_envelopes]
    )
    return union_with_label("regime", {"sftr": sftr_files, "mifir": mifir_files})


def large_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan EMIR files of any size in parallel for each row's position, trade ID and notional."""
    scratch = Scratch.new(spark, "scan")
    landing = FileArea(scratch, EMIR.landing_path)
    files = (scratch / "files").store(landing.unpack(_landing(spark, data_dir, EMIR)))
    rows = scan_rows(files, landing.folder.uri, EMIR.row_tag).filter("fault IS NULL")
    fields_by_column = {
        "trade_id": "trade_id",
        "notional_text": "notional_first_leg_amount",
        "notional_ccy": "notional_first_leg_ccy",
    }
    paths = {
        column: emir.TRADE_FIELDS.fields[field].paths[0].removesuffix("._VALUE")
        for column, field in fields_by_column.items()
    }
    return with_extracted_text(rows, strip_namespaces(F.col("xml")), paths).select(
        "file_path", "row_no", *paths
    )


def _landing(spark: SparkSession, data_dir: str, settings: RegimeSettings) -> DataFrame:
    return read_table(spark, data_dir, f"{settings.regime}_landing")


def _create_job_with_landing_files(
    spark: SparkSession,
    data_dir: str,
    settings: RegimeSettings,
    field_map: FieldMap | None = None,
) -> RegimeIngestionJob:
    """Create a job and populate its landing folder from the regime's landing table."""
    job = create_scratch_job(spark, data_dir, settings, field_map)
    job.deliver(_landing(spark, data_dir, settings))
    return job


def _run_load_and_cleanup(
    spark: SparkSession, data_dir: str, settings: RegimeSettings
) -> RegimeIngestionJob:
    """Load all files, apply retention as of the latest arrival time, and return the job."""
    job = _create_job_with_landing_files(
        spark, data_dir, replace(settings, publish_silver=False)
    )
    job.update(discover=False, now=_get_last_arrival_time(job.arrivals.read()))
    return job


def _get_last_arrival_time(files: DataFrame) -> datetime:
    micros = files.agg(F.unix_micros(F.max("file_modification_time"))).first()[0]
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros or 0)


def _load_raw_rows(
    spark: SparkSession, data_dir: str, settings: RegimeSettings
) -> DataFrame:
    job = _create_job_with_landing_files(spark, data_dir, settings)
    job.load(settings.raw_table, settings.unread_table)
    return job.read(settings.raw_table).select("*", _is_valid_row())


def _load_headers(
    spark: SparkSession, data_dir: str, settings: RegimeSettings
) -> DataFrame:
    job = _create_job_with_landing_files(spark, data_dir, settings)
    job.load(settings.header_table)
    return job.read(settings.header_table).withColumn("has_header", F.isnotnull(HEADER))


def _summarize_loaded_files(job: RegimeIngestionJob) -> DataFrame:
    header_counts = _count_rows_by_file(
        job.read(job.settings.header_table), "header_rows"
    )
    raw_counts = _count_rows_by_file(job.read(job.settings.raw_table), "raw_rows")
    return header_counts.join(raw_counts, "file_path", "left").fillna(0)


def _count_rows_by_file(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("file_path").agg(F.count("*").alias(name))


def _count_valid_and_rejected(
    job: RegimeIngestionJob, suffix: str, *extra_aggs: Column
) -> DataFrame:
    return (
        job.read(job.settings.raw_table)
        .groupBy("file_path")
        .agg(
            F.count_if(F.isnull("corrupted_record")).alias(f"good_{suffix}"),
            F.count("corrupted_record").alias(f"bad_{suffix}"),
            *extra_aggs,
        )
    )


def _count_rows_by_day(tables: dict[str, DataFrame], file_date: Column) -> DataFrame:
    """Count rows per table by `file_date`, or by reporting date if it has no file timestamp."""

    def select_day(df: DataFrame) -> DataFrame:
        has_file_timestamp = "file_modification_time" in df.columns
        return df.select(
            (file_date if has_file_timestamp else F.col(REPORTING_DATE)).alias("day")
        )

    rows = union_with_label(
        "table_name", {name: select_day(df) for name, df in tables.items()}
    )
    return rows.groupBy("table_name", "day").agg(F.count("*").alias("row_count"))


def _is_valid_row() -> Column:
    return F.isnull("corrupted_record").alias("is_good")
