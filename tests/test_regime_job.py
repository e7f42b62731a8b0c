"""Lifecycle tests for the ingestion job: new files, crash recovery, cleanup and schema releases."""

import os
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from regmill import cli
from regmill.functions.file_names import NamingConvention
from regmill.operators.mapping import FieldMap
from regmill.plans.table import TablePlan
from regmill.schemas.catalog import SchemaCatalog
from regmill.settings import read_settings
from regmill.sources.tables import stream_parquet
from regmill.streaming.regime import (
    MissingFilesError,
    RegimeIngestionJob,
    SchemaReleaseChangedError,
)
from regmill.streaming.repairs import BrokenFileRecovery
from regmill.streaming.tables import StreamingTables
from tests.compare import collect_records
from tests.demo_regime import (
    SCHEMA_FILES,
    RELEASE,
    SETTINGS,
    build_payments_submission,
    build_submission,
    write_files,
    write_release,
)

NOW = datetime(2024, 6, 30, tzinfo=UTC)
WEEK = timedelta(days=7)


@pytest.fixture
def new_job(spark, folder, tmp_path):
    """Return a job factory. Each job starts from on-disk state only, simulating a restart."""
    write_release(tmp_path, 1)
    lowercase_id_xsd = SCHEMA_FILES["payload_xsd"].replace("[A-Z]$?", "[a-z]")
    write_release(tmp_path, 2, SCHEMA_FILES | {"payload_xsd": lowercase_id_xsd})
    catalog = SchemaCatalog.from_volume(spark, folder.uri)
    warehouse = folder / "out"

    def create_job(field_map=None, pages_per_batch=None, **overrides):
        settings = replace(
            SETTINGS, **{"publish_silver": "silver_path" in overrides} | overrides
        )
        return RegimeIngestionJob(
            settings, catalog, folder, warehouse, field_map, pages_per_batch
        )

    return create_job


@pytest.fixture
def land(tmp_path):
    def write_landing_files(files, arrived_at=NOW):
        write_files(tmp_path / "demo/landing", files)
        for name in files:
            os.utime(tmp_path / "demo/landing" / name, (arrived_at.timestamp(),) * 2)

    return write_landing_files


def loaded(job):
    """Return the accepted IDs, the quarantined row count and the file paths in the header table."""
    valid_rows = (
        job.read("demo_raw")
        .filter("corrupted_record IS NULL")
        .select("payload.Id")
        .collect()
    )
    header_rows = job.read("demo_file_headers").collect()
    return (
        sorted(row.Id for row in valid_rows),
        job.read("demo_quarantine").count(),
        sorted(row.file_path.removeprefix("demo/landing/") for row in header_rows),
    )


def list_files(folder):
    return sorted(
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    )


def test_ingests_each_file_once_regardless_of_age(new_job, land, tmp_path):
    new_job().update()
    assert loaded(new_job()) == ([], 0, [])

    land(
        {
            "x/a (1+2)%20.xml": build_payments_submission("A1", "b1"),
            "empty.xml": "",
            ".upload": "<",
            "_DONE": "",
        }
    )
    new_job().update()
    land({"y/_z/old.xml": build_payments_submission("A1", "A2")}, NOW - 100 * WEEK)
    new_job().update()
    paths = ["empty.xml", "x/a (1+2)%20.xml", "y/_z/old.xml"]
    assert loaded(new_job()) == (["A1", "A1", "A2"], 1, paths)

    files_before = [
        name for name in list_files(tmp_path / "out") if name.endswith(".parquet")
    ]
    new_job().update()
    assert [
        name for name in list_files(tmp_path / "out") if name.endswith(".parquet")
    ] == files_before


def test_rows_are_timestamped_and_partitioned_by_date(new_job, land, tmp_path):
    land({"a.xml": build_payments_submission("A1", "b1")})
    land({"b-240105_.xml": build_payments_submission("A2", "b2")}, NOW - WEEK)
    job = new_job(publish_silver=True)
    started_at = datetime.now(UTC)
    job.update()
    ended_at = datetime.now(UTC)
    for table in ("report", "submission_file"):
        for row in collect_records(job.read(table)):
            assert (
                started_at
                <= row["ingested_at"]
                < row["silver_processed_at"]
                <= ended_at
            )
        partitions = ["reporting_date=2024-01-05", "reporting_date=2024-06-30"]
        assert job.tables.location(table).names() == ["_spark_metadata", *partitions]
    assert sorted(job.read("report").dropna(subset="id").select("id").collect()) == [
        ("A1",),
        ("A2",),
    ]

    for path in tmp_path.glob("out/demo/*/demo_*/arrival_date=2024-06-23/*.parquet"):
        path.write_bytes(b"not Parquet: reading this file would fail the test")
    filtered_dfs = (
        job.read(name).filter("arrival_date = '2024-06-30'")
        for name in job.bronze_names
    )
    assert [df.count() for df in filtered_dfs] == [2, 1, 1, 0]


def test_batches_are_sized_by_input_bytes_and_respect_batch_limits(
    new_job, land, monkeypatch
):
    monkeypatch.setattr(
        "regmill.sources.landing.TASK_BYTES",
        2 * len(build_payments_submission("A0")) + 1,
    )
    land({f"{i}.xml": build_payments_submission(f"A{i}") for i in range(8)})
    job = new_job(pages_per_batch=1)
    job.discover()
    job.admit()
    batch_limits = {"demo_file_headers": 1, "demo_raw": 3}
    assert job.tables.update_partly(batch_limits) == list(batch_limits)
    assert [job.read(name).count() for name in batch_limits] == [2, 6]
    assert job.tables.update_partly(batch_limits) == ["demo_file_headers"]
    assert [job.read(name).count() for name in batch_limits] == [4, 8]
    new_job().update()
    assert [job.read(name).count() for name in batch_limits] == [8, 8]


def test_unreadable_file_stays_pending(new_job, land, tmp_path):
    land(
        {
            "a.xml": build_payments_submission("A1"),
            "b.xml": build_payments_submission("A2"),
        }
    )
    new_job().discover()
    moved_path = (tmp_path / "demo/landing/b.xml").rename(tmp_path / "away.xml")
    new_job().update()
    assert loaded(new_job()) == (["A1"], 0, ["a.xml"])
    moved_path.rename(tmp_path / "demo/landing/b.xml")
    new_job().update(discover=False)
    assert loaded(new_job()) == (["A1", "A2"], 0, ["a.xml", "b.xml"])


def test_large_malformed_file_is_preserved_and_its_rows_recovered(
    new_job, land, folder, tmp_path
):
    # The file is intentionally malformed: its second row has an unescaped ampersand.
    rows = [
        f"<Pmt><Id>A{n}</Id><By><Name>{'é' * 2_500}</Name></By></Pmt>"
        for n in range(2_000)
    ]
    rows[1], rows[5] = "<Pmt><Id>& </Id></Pmt>", "<Pmt><Id>invalid</Id></Pmt>"
    content = build_submission("".join(rows)).encode()
    land(
        {
            "bulk.xml": content,
            "cut.xml": build_payments_submission("A1").partition("</Doc>")[0],
        }
    )
    job = new_job(clean_source_mode="MOVE")
    job.update(now=NOW + WEEK)
    assert list_files(tmp_path / "demo/landing") == []

    unparsed_df = job.read("demo_unread_text")
    chunks = sorted(
        unparsed_df.filter("file_name = 'bulk.xml'")
        .select("chunk_no", "content")
        .collect()
    )
    assert len(chunks) == 10
    assert (
        b"".join(chunk for _, chunk in chunks)
        == content[content.index(rows[1].encode()) :]
    )
    reasons = dict(
        job.read("demo_quarantine")
        .select("file_name", "xsd_validation_result")
        .collect()
    )
    assert reasons["cut.xml"].endswith("no element found")
    assert f"at byte {content.index(b'&') + 1}: not well-formed" in reasons["bulk.xml"]

    for _ in range(2):
        recovery = BrokenFileRecovery(folder / "recovered", RELEASE)
        recovery.update(unparsed_df)
    recovered_rows = sorted(
        recovery.read().select("row_no", "payload.Id", "file_name").collect()
    )
    assert recovered_rows == [
        (n, None if n in (1, 5) else f"A{n}", "bulk.xml") for n in range(1, 2_000)
    ]
    quarantine_df = recovery.read_quarantine().select("row_no", "corrupted_record")
    assert sorted(quarantine_df.collect()) == [(1, rows[1]), (5, rows[5])]


def test_retention_can_be_measured_from_load_time(new_job, land, tmp_path):
    land({"old.xml": build_payments_submission("A1")}, NOW - 10 * WEEK)
    for now, expected_files in (
        (NOW, ["old.xml"]),
        (NOW + WEEK / 2, ["old.xml"]),
        (NOW + WEEK, []),
    ):
        new_job(clean_source_mode="MOVE", retention_from="LOADED").update(now=now)
        assert list_files(tmp_path / "demo/landing") == expected_files


def test_full_refresh_reads_archive_and_keeps_silver_path(
    spark, new_job, land, tmp_path
):
    def read_published_ids():
        return sorted(
            row.id or ""
            for row in spark.read.parquet(f"{tmp_path}/out/s/report").collect()
        )

    land({"old.xml": build_payments_submission("A1", "b1")}, NOW - WEEK)
    land({"young.xml": build_payments_submission("b2")})
    new_job(clean_source_mode="MOVE", silver_path="s").update(now=NOW)
    assert read_published_ids() == ["", "", "A1"]

    moved_path = (tmp_path / "demo/processed/old.xml").rename(tmp_path / "away.xml")
    with pytest.raises(MissingFilesError, match="old.xml"):
        new_job(schema_release=2, silver_path="s").full_refresh()
    assert read_published_ids() == ["", "", "A1"] and loaded(new_job())[0] == ["A1"]

    moved_path.rename(tmp_path / "demo/processed/old.xml")
    new_job(schema_release=2, silver_path="s").full_refresh()
    assert read_published_ids() == ["", "b1", "b2"]
    assert loaded(new_job(schema_release=2)) == (
        ["b1", "b2"],
        1,
        ["old.xml", "young.xml"],
    )


def test_rejects_silver_path_with_tables_the_job_does_not_own(new_job, tmp_path):
    write_files(tmp_path / "out/s/report", {"theirs.parquet": ""})
    with pytest.raises(FileExistsError):
        new_job(silver_path="s").update()
    assert list_files(tmp_path / "out/s") == ["report/theirs.parquet"]


def test_naming_convention_is_configurable_per_regime(spark, new_job, land):
    patterns = {"version": r"v(\d+)", "day": r"^20(\d{6})"}
    settings_df = spark.createDataFrame(
        [vars(SETTINGS) | {"name_convention": patterns}]
    )
    convention = read_settings(settings_df)["demo"].name_convention
    assert convention == NamingConvention(**patterns)

    land({"20240102v12.xml": build_payments_submission("A1")})
    job = new_job(name_convention=convention, publish_silver=True)
    job.update()
    assert job.read("demo_file_headers").first().file_version == "12"
    assert str(job.read("report").first().reporting_date) == "2024-01-02"


def test_rejects_mapped_path_missing_from_all_releases(spark, new_job):
    columns = "target_table target_column spark_type source_paths rule_kind rule_labels".split()
    rule = ("report", "amount", "string", ["Amt._VALUE", "Amnt._VALUE"], "value", [""])
    with pytest.raises(ValueError, match=r"\['Amnt._VALUE'\]"):
        new_job(FieldMap(spark.createDataFrame([rule], columns)))


def test_tables_can_be_joined_in_sql(spark, new_job, land):
    land({"a.xml": build_payments_submission("A1")})
    job = new_job()
    job.update()
    job.tables.create_views()
    joined_df = spark.sql(
        "SELECT payload.Id, hdr_pyld_metadata.Hdr.Msg.Id"
        " FROM demo_raw JOIN demo_file_headers USING (file_path)"
    )
    assert joined_df.collect() == [("A1", "M1")]


def test_expired_files_are_archived_without_overwriting(new_job, land, tmp_path):
    land(
        {
            "x/a.xml": build_payments_submission("A1"),
            "y/a.xml": "junk",
            "taken.xml": build_payments_submission(),
        },
        NOW - WEEK,
    )
    land(
        {"young.xml": build_payments_submission("A2")},
        NOW - WEEK + timedelta(seconds=1),
    )
    write_files(tmp_path / "demo/processed", {"taken.xml": "archived earlier"})
    for _ in range(2):
        new_job(clean_source_mode="MOVE").update(now=NOW)
        assert list_files(tmp_path / "demo/landing") == ["taken.xml", "young.xml"]
        assert list_files(tmp_path / "demo/processed") == [
            "taken.xml",
            "x/a.xml",
            "y/a.xml",
        ]
    assert (tmp_path / "demo/processed/taken.xml").read_text() == "archived earlier"
    assert loaded(new_job())[:2] == (["A1", "A2"], 1)


def test_cleanup_skips_files_not_yet_ingested(new_job, land, tmp_path):
    land({"unseen.xml": build_payments_submission("A1")}, NOW - 2 * WEEK)
    new_job(clean_source_mode="MOVE").update(discover=False, now=NOW)
    assert list_files(tmp_path / "demo/landing") == ["unseen.xml"]


def test_user_files_are_added_to_purge_list_but_not_deleted(
    spark, new_job, land, tmp_path
):
    land({"old.xml": build_payments_submission("A1")}, NOW - WEEK)
    land({"young.xml": build_payments_submission("A2")})
    for _ in range(2):
        new_job(clean_source_mode="DELETE").update(now=NOW)
    purge_rows = spark.read.parquet(str(tmp_path / "out/demo/purge_list")).collect()
    assert [row.file_path for row in purge_rows] == ["demo/landing/old.xml"]
    assert list_files(tmp_path / "demo/landing") == ["old.xml", "young.xml"]


def test_schema_release_change_requires_full_refresh(new_job, land):
    land({"a.xml": build_payments_submission("A1", "b1", "b2")})
    new_job().update()
    with pytest.raises(SchemaReleaseChangedError):
        new_job(schema_release=2).update()
    new_job(schema_release=2).full_refresh()
    land({"b.xml": build_payments_submission("b3")})
    new_job(schema_release=2).update()
    assert loaded(new_job(schema_release=2)) == (
        ["b1", "b2", "b3"],
        1,
        ["a.xml", "b.xml"],
    )


def test_unpack_prevents_path_traversal(spark, new_job, tmp_path):
    files_df = spark.createDataFrame(
        [("demo/landing/../escaped.xml", "escaped.xml", NOW, "")],
        "file_path string, file_name string, file_modification_time timestamp, content string",
    )
    (arrival,) = new_job().landing.unpack(files_df).collect()
    assert arrival.file_path == "demo/landing/../escaped.xml"
    assert list_files(tmp_path / "demo/landing") == [arrival.stored_as]
    assert not (tmp_path / "demo/escaped.xml").exists()


def test_mid_write_crash_does_not_lose_or_duplicate_rows(spark, folder):
    source = folder / "source"
    for start in (0, 10, 20):
        spark.range(start, start + 10, numPartitions=1).write.parquet(
            source.uri, mode="append"
        )

    def create_tables(failing_id):
        def copy_or_fail(df):
            return df.filter(F.assert_true(F.col("id") != failing_id).isNull())

        inputs = {
            "source": stream_parquet(source, spark.range(0).schema, files_per_batch=1)
        }
        plans = [
            TablePlan("first", "source", copy_or_fail),
            TablePlan("second", "first", lambda df: df),
        ]
        return StreamingTables(folder / "tables", inputs, plans)

    with pytest.raises(StreamingQueryException):
        create_tables(failing_id=15).update()
    assert create_tables(-1).read("first").count() == 10
    assert not spark.streams.active
    create_tables(-1).update()
    assert sorted(row.id for row in create_tables(-1).read("second").collect()) == list(
        range(30)
    )


def test_crash_before_first_batch_does_not_block_restart(new_job, land, tmp_path):
    land({"a.xml": build_payments_submission("A1")})
    stale_offset_path = (
        "out/demo/build-0001-release-1/_progress/demo_raw/000000/offsets/.0.tmp"
    )
    write_files(tmp_path, {stale_offset_path: ""})
    new_job().update()
    assert loaded(new_job()) == (["A1"], 0, ["a.xml"])


def test_command_line(spark, new_job, land, folder, tmp_path, capsys):
    def run_cli(command_line):
        args = cli.parse_arguments(command_line.split())
        args.command(spark, args)

    land({"a.xml": build_payments_submission("A1", "b1")})
    settings = vars(SETTINGS) | {"name_convention": {"day": "(x)"}}
    spark.createDataFrame([settings]).write.parquet(f"{folder}/regime_settings.parquet")
    run_cli(f"load --config {folder} --volume {folder} --warehouse {folder}/out")
    assert loaded(new_job()) == (["A1"], 1, ["a.xml"])

    release_args = "--regime demo --release 1 --row-tag Pmt"
    run_cli(
        f"prepare-schemas --volume {folder} {release_args} --output {folder}/prepared"
    )
    assert (folder / "prepared").names() == ["header.json", "row.json", "row.xsd"]

    cli.main(["list"])
    assert "emir_end_to_end" in capsys.readouterr().out
