import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from loanshelf.operators.frames import MIN_SLICE_ROWS_SETTING
from loanshelf.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession that splits even a few dozen rows across multiple partitions and slices."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
            "spark.ui.showConsoleProgress": "false",
            MIN_SLICE_ROWS_SETTING: "4",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture
def folder(tmp_path_factory):
    """Return a factory that writes lists of rows to a new input directory. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("input"), **tables)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture(scope="session")
def _background(spark, tmp_path_factory):
    tmp_path_factory.getbasetemp()  # Create the base temp directory up front; its lazy creation is not thread-safe.
    with ThreadPoolExecutor(6) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def with_other_cases(request, _background):
    """Run ``action(case)`` concurrently for all selected cases of a parametrised test and return this case's result.

    A small Spark job uses only about one core, so running the cases in parallel saves most of the wall-clock time.
    """
    pool, futures = _background

    def run_concurrently(action):
        cases = [
            test for test in request.session.items if test.function is request.function
        ]
        for test in cases:
            if test.nodeid not in futures:
                futures[test.nodeid] = pool.submit(
                    action, *test.callspec.params.values()
                )
        return futures[request.node.nodeid].result()

    return run_concurrently
