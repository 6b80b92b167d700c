import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from farehouse.session import create_session
from tests.awkward_tables import generate_edge_case_rows
from tests.support import session_with_low_limits, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with daylight saving exposes any step that treats a wall-clock time as an instant.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # The tests run thousands of tiny jobs, so fast JIT compilation and codegen caching matter more than peak speed.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["default limits", "tight limits"])
def either_way(request, spark):
    """Run a test twice: with default limits, and with low limits that force the code paths for large or skewed data."""
    return (
        spark if request.param == "default limits" else session_with_low_limits(spark)
    )


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", autouse=True)
def job_results(request, spark):
    """Map each ``(job, tables)`` pair required by the selected tests to a future holding its result.

    Jobs on small tables spend most of their time waiting, so they are submitted up front and run concurrently in the
    background while the other tests execute.
    """

    def run_job(job, tables, data_dir):
        return job(
            (
                session_with_low_limits(spark)
                if tables == "awkward_dir"
                else spark.newSession()
            ),
            data_dir,
        ).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for item in filter(_is_background_test, request.session.items):
        job, tables = item.callspec.params["job"], item.callspec.params["tables"]
        if (job, tables) not in futures:
            futures[job, tables] = pool.submit(
                run_job, job, tables, request.getfixturevalue(tables)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


def _is_background_test(item):
    return item.get_closest_marker("background") is not None


def pytest_collection_modifyitems(items):
    items.sort(key=_is_background_test)
