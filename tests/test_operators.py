from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from itertools import accumulate
from random import Random
from statistics import median
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from regmill.functions.dates import next_business_day, utc_date, seconds_between
from regmill.functions.file_names import FileNameParser
from regmill.operators.graph import connected_components, find_roots
from regmill.operators.mapping import FieldRule, ColumnMapping, value
from regmill.operators.nested import (
    drop_and_prune,
    extract_rows,
    parse_nested_xml,
    unwrap_root,
)
from regmill.operators.ordered import (
    exact_medians,
    first_after,
    sum_before,
    with_window_aggregates,
)
from regmill.operators.skew import lookup_join
from regmill.storage import Scratch, materialize
from tests.compare import collect_records
from tests.sessions import LARGE_TABLE_CONF, configured

SENT = datetime(2024, 1, 31, 10, 15, tzinfo=UTC)


def test_mapping_rules_distinguish_null_from_empty(spark):
    schema = (
        "id int, p struct<A struct<x int>, B struct<x int>, L array<struct<v int>>>"
    )
    rows = [(1, None), (2, ((None,), None, [])), (3, (None, (7,), [None, (8,)]))]
    mapping = ColumnMapping(
        "p",
        [
            value("either", "A.x", "Dropped.x", "B.x"),
            value("first", "L[0].v"),
            value("every", "L[].v"),
            FieldRule("present", ("A",), "present"),
            FieldRule("size", ("L",), "size"),
            FieldRule("tag", ("A", "B"), "tag", ("A", "B", "it's neither")),
            FieldRule(
                "shape",
                ("L[].v", "L[].w"),
                "shape",
                ("v", "w"),
                "array<struct<v int, w date>>",
            ),
            FieldRule("dropped", ("Dropped.x",), spark_type="date"),
        ],
    )
    flat_df = mapping.select(spark.createDataFrame(rows, schema), "id", *mapping)
    assert sorted(flat_df.collect()) == [
        (1, None, None, None, False, None, "it's neither", None, None),
        (2, None, None, [], True, 0, "A", [], None),
        (3, 7, None, [None, 8], False, 2, "B", [(None, None), (8, None)], None),
    ]
    assert dict(flat_df.dtypes)["dropped"] == "date"


def test_leaf_column_names_are_unique_ignoring_case(spark):
    df = spark.createDataFrame(
        [], "p struct<A struct<B int>, a_b int, File struct<Path int>>"
    )
    assert list(ColumnMapping.of_leaves(df.schema["p"])) == [
        "a_b",
        "a_b_2",
        "file_path_2",
    ]


def test_nested_documents_are_unwrapped_and_split(spark):
    rows_ddl = "array<struct<V int, R string>>"
    schema = f"id int, d struct<Root struct<H struct<T string>, L array<struct<R {rows_ddl}, N int>>>>"
    documents = [
        (1, ((("",), [([(1, "inner"), None], None), ([(2, None)], 5)]),)),
        (2, None),
    ]
    unwrapped_df = unwrap_root(spark.createDataFrame(documents, schema), "d")
    assert unwrap_root(unwrapped_df, "d").schema == unwrapped_df.schema
    assert sorted(extract_rows(unwrapped_df, "d", "R").collect()) == [
        (1, (1, "inner")),
        (1, (2, None)),
    ]
    assert sorted(drop_and_prune(unwrapped_df, "d", "R").collect()) == [
        (1, (None, [(5,)])),
        (2, None),
    ]
    assert drop_and_prune(unwrapped_df, "d", "T").schema["d"].dataType.names == ["L"]


def test_parse_nested_xml_preserves_siblings_and_null_ancestors(spark):
    rows = [
        (1, None),
        (2, (None,)),
        (3, (("<s><n>4</n></s>", "k"),)),
        (4, (("<s>", "k"),)),
    ]
    nested_df = spark.createDataFrame(
        rows, "id int, h struct<m struct<s string, other string>>"
    )
    parsed_df = parse_nested_xml(
        nested_df, "h.m.s", spark.range(0).toDF("n").schema.toNullable()
    )
    assert sorted(parsed_df.collect()) == [
        *rows[:2],
        (3, (((4,), "k"),)),
        (4, ((None, "k"),)),
    ]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "S1_EMIR_002003-1-240618_7.xml",
            ["002", "003", "1", "24-06-18", date(2024, 6, 18)],
        ),
        ("001010-1_240131_x.xml", ["001", "010", "1", "--", None]),
        ("001010-240230_a.xml", ["001", "010", "2", "24-02-30", None]),
        ("٠٠١٠١٠-١.xml", ["", "", "", "--", None]),
        (None, [None] * 5),
    ],
)
def test_parses_batch_file_names(spark, name, expected):
    files_df = spark.range(1).select(F.lit(name).cast("string").alias("file_name"))
    parser = FileNameParser()
    row = files_df.select(*parser.batch_parts().values(), parser.batch_date()).first()
    assert list(row) == expected


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("7_20240131101500_003_", ["7", "20240131101500", SENT, 3]),
        ("7_20240131101560_99999999999_", ["7", "20240131101560", None, None]),
        ("7_2024_3_x.xml", ["7", "", None, None]),
        ("export.xml", ["", "", None, None]),
    ],
)
def test_parses_client_file_names(spark, name, expected):
    files_df = spark.range(1).select(F.lit(name).alias("file_name"))
    (row,) = collect_records(
        files_df.withColumns(FileNameParser().client_parts()).drop("file_name")
    )
    assert list(row.values()) == expected


def test_date_functions_floor_pre_epoch_values_and_skip_weekends(spark):
    pre_epoch = F.timestamp_micros(F.lit(-1))
    epoch = F.timestamp_micros(F.lit(0))
    business_days = [
        next_business_day(F.lit(date(2024, 6, day))) for day in (6, 7, 8, 9)
    ]
    seconds = seconds_between(epoch, pre_epoch)
    row = spark.range(1).select(utc_date(pre_epoch), seconds, *business_days).first()
    assert list(row) == [
        date(1969, 12, 31),
        -1,
        date(2024, 6, 7),
        *[date(2024, 6, 10)] * 3,
    ]


@pytest.mark.parametrize(("hot_keys", "row_count"), [(1, 3_000_000), (2_000, 600_000)])
def test_lookup_join_distributes_hot_keys_across_partitions(spark, hot_keys, row_count):
    # A third of the rows share one key and have no other columns, so they compress to almost nothing.
    other_keys = F.col("id") % hot_keys if hot_keys > 1 else F.col("id") / 20_000
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(other_keys).cast("long")
    skewed_df = spark.range(row_count, numPartitions=24).select(join_key.alias("key"))
    lookup_df = spark.range(2_000).groupBy(F.col("id").alias("key")).count()
    with configured(spark, LARGE_TABLE_CONF):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"]).filter("count > 0")
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert sum(size for _, size in partition_sizes) == row_count
    assert max(size for _, size in partition_sizes) < row_count * 7 / 30


def test_lookup_join_is_lazy(spark):
    failing_df = spark.range(3).select(
        F.raise_error("evaluated").cast("long").alias("id")
    )
    assert lookup_join(failing_df, spark.range(3), ["id"]).columns == ["id"]


def test_window_aggregates_span_blocks_and_distribute_skewed_groups(spark):
    key = F.least(F.col("id") % 3, F.lit(1))
    sparse = F.when(F.col("id") % 700 < 2, F.col("id"))
    df = spark.range(6_000).select("id", key.alias("key"), sparse.alias("sparse"))
    df = df.withColumn("block", F.floor(F.col("id") / 50))
    aggregates = {"total": sum_before("id"), "following": first_after("sparse")}
    with configured(spark, LARGE_TABLE_CONF):
        windowed_df = with_window_aggregates(df, ["key"], ["id"], "block", aggregates)
        actual = sorted(
            windowed_df.withColumn("task", F.spark_partition_id()).collect()
        )
    for group in ([row for row in actual if row.key == key] for key in (0, 1)):
        non_null_ids = [row.id for row in group if row.sparse is not None]
        assert [row.total for row in group] == [
            0,
            *accumulate(row.id for row in group),
        ][:-1]
        assert all(
            r.following == min((i for i in non_null_ids if i > r.id), default=None)
            for r in group
        )
    assert max(Counter(row.task for row in actual).values()) < 1_400


def test_exact_medians(spark):
    rng, groups = Random(3), defaultdict(list)
    for _ in range(900):
        groups[rng.choice([0, rng.randrange(60)])].append(rng.randrange(-50, 200))
    df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], "key int, value int"
    )
    actual = exact_medians(df, ["key"], "value").collect()
    assert {
        row.key: (row.size, (row.low_middle + row.high_middle) / 2) for row in actual
    } == {key: (len(values), median(values)) for key, values in groups.items()}


def test_find_roots_handles_long_chains_dangling_edges_and_cycles(spark):
    chain = [(node, node - 1 or None) for node in range(1, 131)]
    dangling = [(201, 200), (202, 201)]
    cycles = [(300, 301), (301, 300), (302, 300), (310, 311), (311, 312), (312, 310)]
    edges_df = spark.createDataFrame(chain + dangling + cycles, "node int, parent int")
    root_rows = find_roots(edges_df).collect()
    actual = {row.node: (row.root, row.depth, row.root_is_node) for row in root_rows}
    expected = {node: (1, node - 1, True) for node, _ in chain}
    expected |= {201: (200, 1, False), 202: (200, 2, False)}
    assert actual == expected | {node: (None, None, None) for node, _ in cycles}


def test_connected_components_handles_long_paths_and_star_graph(spark):
    nodes = list(range(300))
    Random(5).shuffle(nodes)
    components = [nodes[:120], nodes[120:122], nodes[122:]]
    edges = [edge for path in components[:2] for edge in zip(path, path[1:])]
    edges += [
        (max(components[2]), node)
        for node in components[2]
        if node != max(components[2])
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high int, low int"
    )
    expected = [
        (node, min(component)) for component in components for node in component
    ]
    assert sorted(connected_components(edges_df).collect()) == sorted(expected)


def test_scratch_tables_are_stored_under_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert urlparse(file).path.startswith(urlparse(checkpoint_dir).path)
    with pytest.raises(ValueError):
        Scratch.new(spark, "test") / "../.."
    with pytest.raises(ValueError, match="not made by this run"):
        Scratch(spark, checkpoint_dir)
