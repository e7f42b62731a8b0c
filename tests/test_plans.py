"""Physical plan checks that keep the reports efficient on large tables."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DataType

from regmill.plans import bronze, emir, mifir
from regmill.queries.directory import discover_queries
from regmill.queries.inputs import get_current_release
from regmill.schemas.paths import leaves
from regmill.settings import EMIR, MIFIR
from regmill.sources.landing import ARRIVAL_SCHEMA
from regmill.sources.tables import read_table
from tests.demo_regime import RELEASE

CONFIG_TABLES = ("schema_files", "regime_settings", "field_map")


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with auto-broadcast disabled."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def empty_dir(data_root, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("empty")
    for path in (data_root / "sf0.001").glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem in CONFIG_TABLES else table[:0], target_dir / path.name
        )
    return str(target_dir)


def count_scanned_leaf_fields(plan):
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    return [len(list(leaves(DataType.fromDDL(schema)))) for schema in schemas]


@pytest.mark.parametrize(
    ("name", "most_leaves", "shuffles"),
    [
        ("latest_trade_state", 13, 1),
        ("trade_history", 11, 6),
        ("two_sided_reconciliation", 13, 2),
        ("transaction_sequence_errors", 7, 4),
        ("instrument_turnover", 13, 2),
        ("person_conflicts", 18, 2),
        ("schedule_continuity", 19, 1),
        ("payment_flows", 14, 2),
        ("field_search", 12, 1),
        ("approx_delay_quantiles", 5, 1),
    ],
)
def test_reports_use_single_scan_with_column_pruning(
    spark, data_dir, plan_of, name, most_leaves, shuffles
):
    plan = plan_of(discover_queries()[name](spark, data_dir))
    (leaf_count,) = count_scanned_leaf_fields(plan)
    assert leaf_count <= most_leaves
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert "IsNull(corrupted_record)" in plan or name == "field_search"
    assert "Python" not in plan and "SinglePartition" not in plan


def test_child_tables_scan_parent_once_without_shuffle(spark, data_dir, plan_of):
    schedules_df = emir.trade_schedule(read_table(spark, data_dir, "emir_bronze"))
    parties_df = mifir.transaction_party(
        read_table(spark, data_dir, "mifir_bronze"), MIFIR
    )
    for plan in (plan_of(schedules_df), plan_of(parties_df)):
        (leaf_count,) = count_scanned_leaf_fields(plan)
        assert leaf_count < 45 and "Exchange" not in plan


def test_raw_load_matches_namespaces_only_during_scan(spark, folder, plan_of):
    files_df = spark.createDataFrame([], ARRIVAL_SCHEMA)
    plan = plan_of(
        bronze.raw(files_df, folder.uri, "Pmt", RELEASE.row_type, RELEASE.row_xsd)
    )
    assert "regexp_replace" in plan and "rowValidationXSDPath" in plan
    assert "RLIKE" not in plan


def count_python_operators(plan):
    return len(re.findall(r"^\(\d+\) \w*(?:Python|Arrow|Pandas)", plan, re.MULTILINE))


@pytest.mark.parametrize("name", ["xsd_violations", "submission_feedback"])
def test_rejected_row_reports_use_one_python_operator_per_regime(
    spark, data_dir, plan_of, name
):
    assert (
        count_python_operators(plan_of(discover_queries()[name](spark, data_dir))) == 2
    )


@pytest.mark.parametrize("settings", [EMIR, MIFIR], ids=["emir", "mifir"])
def test_quarantine_uses_one_python_operator(
    spark, data_dir, catalog, plan_of, settings
):
    raw_df = read_table(spark, data_dir, f"{settings.regime}_bronze")
    quarantine_df = bronze.quarantine(
        raw_df, get_current_release(catalog, settings).row_xsd
    )
    assert count_python_operators(plan_of(quarantine_df)) == 1


def test_presence_check_scans_one_leaf_per_struct(spark, data_dir, plan_of):
    raw_df = read_table(spark, data_dir, "mifir_bronze")
    assert count_scanned_leaf_fields(
        plan_of(mifir.TRANSACTION_FIELDS.select(raw_df, "action_type"))
    ) == [2]


@pytest.mark.parametrize("name", discover_queries())
def test_queries_handle_empty_tables(query_result, empty_dir, name):
    summary_row_counts = {
        "all_regimes_load": 3,
        "approx_distinct_counts": 1,
        "schema_conformance": 10,
    }
    summary_row_counts["silver_without_field_map"] = (
        419 + 138 + 13
    )  # Leaf field counts per regime
    assert len(query_result(empty_dir)) == summary_row_counts.get(name, 0)
