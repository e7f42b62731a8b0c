"""Test that stateful table results are independent of batch boundaries and crash timing."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from regmill.plans.bronze import LINEAGE_COLUMNS
from regmill.queries.inputs import get_next_release
from regmill.queries.sql import render_query_sql
from regmill.settings import EMIR
from regmill.sinks.batch_tables import (
    COMMITS_PER_LEVEL,
    BatchTable,
    MergedTable,
    PartitionedTable,
)
from regmill.sources.tables import (
    read_table,
    stream_parquet,
    stream_table,
    get_table_folder,
)
from regmill.streaming import state
from regmill.streaming.repairs import QuarantineReplay, RecordCounts
from tests.compare import assert_same_rows, run_sql

TABLES = {
    "stream_transaction_dedup": (state.DistinctReports, ["mifir_bronze"]),
    "stream_transaction_state": (state.TransactionStates, ["mifir_bronze"]),
    "stream_transaction_envelope": (
        state.EnvelopedTransactions,
        ["mifir_bronze", "mifir_headers"],
    ),
    "trade_state_upsert": (state.OpenTrades, ["emir_bronze"]),
    "stream_rejection_windows": (
        lambda folder: state.HourlyRejections(folder, ["emir", "mifir"]),
        ["emir_bronze", "mifir_bronze"],
    ),
}


def inject_crash_after_one_batch(table):
    original_apply = table.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped before the progress was saved")

    table.apply = apply_and_crash
    return table


def read_table_after_crash_recovery(spark, data_dir, folder, table_factory, sources):
    streams = []
    for source in sources:
        source_df = read_table(spark, data_dir, source)
        source_df.repartition(4).write.parquet((folder / source).uri)
        streams.append(
            stream_parquet(folder / source, source_df.schema, files_per_batch=1)
        )

    with pytest.raises(StreamingQueryException):
        inject_crash_after_one_batch(table_factory(folder / "table")).update(*streams)
    for _ in range(2):
        table_factory(folder / "table").update(*streams)
    return table_factory(folder / "table").read()


@pytest.mark.parametrize("name", TABLES)
def test_batch_replay_after_crash_is_idempotent(spark, scrambled_dir, folder, name):
    result_df = read_table_after_crash_recovery(
        spark, scrambled_dir, folder, *TABLES[name]
    )
    expected = run_sql(render_query_sql(name), scrambled_dir)
    assert_same_rows(result_df.select(*expected[0]), expected)


def test_file_register_has_no_duplicates_after_crash(spark, scrambled_dir, folder):
    result_df = read_table_after_crash_recovery(
        spark, scrambled_dir, folder, state.FileRegister, ["mifir_bronze"]
    )
    expected = run_sql("SELECT DISTINCT file_path FROM mifir_bronze", scrambled_dir)
    assert_same_rows(result_df.select("file_path"), expected)


def test_batch_reads_only_affected_buckets_after_many_commits(spark, folder, tmp_path):
    def build_batch(*file_numbers):
        file_path_col = F.explode(
            F.lit([f"{number}.xml" for number in file_numbers])
        ).alias("file_path")
        placeholder_cols = (F.lit(0).alias(column) for column in LINEAGE_COLUMNS[1:])
        return register.changes(
            spark.range(1, numPartitions=1).select(file_path_col, *placeholder_cols)
        )

    register = state.FileRegister(folder)
    max_live_commits = 0
    for batch_id in range(29):
        register.apply(build_batch(batch_id, batch_id // 2), batch_id)
        max_live_commits = max(
            max_live_commits, len(BatchTable(folder / "files").live_commits())
        )
    assert max_live_commits <= 2 * COMMITS_PER_LEVEL

    affected_buckets = {f"bucket={row.bucket}" for row in build_batch(3, 29).collect()}
    unaffected_files = {
        p: p.read_bytes()
        for p in tmp_path.rglob("*.parquet")
        if p.parent.name not in affected_buckets
    }
    for path in unaffected_files:
        path.write_bytes(b"not Parquet: reading this file would fail the test")
    register.apply(build_batch(3, 29), 29)
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert len(unaffected_files) > 20
    assert (
        register.read().count()
        == register.read().select("file_path").distinct().count()
        == 30
    )


def test_rejects_bucket_count_change(spark, data_dir, folder):
    raw_stream = stream_table(spark, data_dir, "mifir_bronze")
    state.FileRegister(folder, buckets=2).update(raw_stream)
    with pytest.raises(ValueError, match="2 buckets"):
        state.FileRegister(folder, buckets=3).update(raw_stream)


def test_interrupted_backfill_resumes(spark, scrambled_dir, folder):
    source = get_table_folder(spark, scrambled_dir, "mifir_bronze")
    with pytest.raises(StreamingQueryException):
        inject_crash_after_one_batch(state.TransactionStates(folder)).backfill(
            source, 3
        )
    for _ in range(2):
        state.TransactionStates(folder).backfill(source, 3)
    expected = run_sql(render_query_sql("stream_transaction_state"), scrambled_dir)
    assert_same_rows(state.TransactionStates(folder).read(), expected)


def test_batch_append_is_atomic(spark, folder):
    table = BatchTable(folder)
    table.append(spark.range(3), 0)
    with pytest.raises(Exception, match="not true"):
        table.append(
            spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()), 1
        )
    assert table.read().count() == 3
    table.append(spark.range(5), 1)
    assert table.read().count() == 8


def test_merged_table_is_compacted_periodically(spark, folder):
    table = MergedTable(
        folder, ["id"], lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    batch_df = spark.range(3).withColumn("n", F.lit(1).cast("long"))
    for batch_id in (0, 1, 1, 2, 3, 4, 6):
        table.append(batch_df, batch_id)
    assert sorted(table.read().collect()) == [(0, 6), (1, 6), (2, 6)]
    assert [commit.level for commit in table.live_commits()] == [1, 0, 0]
    with pytest.raises(ValueError, match="older"):
        table.append(batch_df, 5)


def test_partition_read_and_overwrite_skip_other_partitions(spark, folder, tmp_path):
    table = PartitionedTable(folder, "day")
    df = spark.range(300, numPartitions=20).withColumn("day", F.col("id") % 3)
    table.replace(df)
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(tmp_path).rglob("*.parquet")
    }
    assert len(original_mtimes) == 3

    table.replace(df.filter("day = 2 AND id < 30"))
    assert dict(table.read().groupBy("day").count().collect()) == {
        0: 100,
        1: 100,
        2: 10,
    }
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )
    for path in original_mtimes:
        if "day=1" not in str(path):
            path.write_bytes(b"not Parquet: reading this file would fail the test")
    assert table.read().filter("day = 1").count() == 100


def test_record_count_updates_are_idempotent(spark, data_dir, folder):
    raw_df = read_table(spark, data_dir, "mifir_bronze")
    envelopes_df = raw_df.select("file_path", "file_name").distinct()
    counts = RecordCounts(folder)
    counts.add_envelopes(envelopes_df.limit(0), 0)
    counts.add_rows(raw_df, 1)
    counts.add_rows(raw_df, 1)
    assert counts.read().isEmpty()
    counts.add_envelopes(envelopes_df, 2)
    assert counts.read().agg(F.sum("number_of_records")).first()[0] == raw_df.count()


def test_quarantine_replay_is_idempotent(spark, data_dir, catalog, folder):
    for _ in range(2):
        raw_stream = stream_table(spark, data_dir, "emir_bronze")
        replay = QuarantineReplay(
            folder, raw_stream, get_next_release(catalog, EMIR).row_xsd
        )
        replay.update()
    rejected_df = read_table(spark, data_dir, "emir_bronze").filter(
        "corrupted_record IS NOT NULL"
    )
    assert replay.read().count() == rejected_df.count()
