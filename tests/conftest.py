from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from regmill.queries.directory import discover_queries
from regmill.schemas.catalog import SchemaCatalog
from regmill.sources.tables import read_table
from regmill.storage import Folder, Scratch
from tests.compare import collect_records
from tests.damage import write_corrupted_dataset
from tests.scramble import write_fuzzed_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """An untuned session with a large UTC offset. Results must not depend on tuning or time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    Scratch.of_run(session).discard()
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    """Path to the test dataset. Set TEST_SCALE to use a different scale factor."""
    return str(data_root / os.environ.get("TEST_SCALE", "sf0.01"))


@pytest.fixture(scope="session")
def scrambled_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    target = tmp_path_factory.mktemp("scrambled")
    write_fuzzed_dataset(data_root / "sf0.01", target)
    return str(target)


@pytest.fixture(scope="session")
def damaged_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    target = tmp_path_factory.mktemp("damaged")
    write_corrupted_dataset(data_root / "sf0.01", target)
    return str(target)


@pytest.fixture(params=["data_dir", "damaged_dir"])
def xml_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the standard dataset and the corrupted XML dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def catalog(spark: SparkSession, data_dir: str) -> SchemaCatalog:
    return SchemaCatalog(read_table(spark, data_dir, "schema_files"))


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder.at(spark, str(tmp_path))


@pytest.fixture(scope="module")
def started_queries() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def query_result(
    spark: SparkSession, request: pytest.FixtureRequest, started_queries: tuple
) -> Callable[[str], list[dict]]:
    """Return a function that runs the query in the test's `name` parameter on a data directory.

    Small queries leave most cores idle, so a test's first case submits the queries for all cases.
    """
    pool, futures = started_queries

    def run_query(name: str, input_dir: str) -> list[dict]:
        return collect_records(discover_queries()[name](spark, input_dir))

    def get_result(input_dir: str) -> list[dict]:
        test_id = request.node.nodeid.partition("[")[0]
        for case in request.session.items:
            if case.nodeid.startswith(f"{test_id}[") and case.nodeid not in futures:
                futures[case.nodeid] = pool.submit(
                    run_query, case.callspec.params["name"], input_dir
                )
        return futures[request.node.nodeid].result()

    return get_result
