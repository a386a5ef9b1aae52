import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from orderlens.session import build_session
from orderlens.sources.workspace import CHECKPOINT_SETTING
from tests import awkward_data

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a DST time zone and tiny partitions, so small inputs span partition boundaries."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.conf.set(
            CHECKPOINT_SETTING, str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Build input tables with nulls, edge-case labels, and a hot key that accounts for a third of the rows."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward_data.build_edge_case_dataset(data_root / "sf0.01", folder)
    return str(folder)


@pytest.fixture(scope="session")
def ask(spark, awkward_dir):
    """Provide a concurrent query runner. It returns a function that gets a query's result or re-raises its error."""

    def run_queries(*queries, folder=awkward_dir):
        def collect_result(query):
            return query(spark, str(folder)).toArrow().to_pandas()

        with ThreadPoolExecutor(4) as pool:
            futures = {query: pool.submit(collect_result, query) for query in queries}
        return lambda query: futures[query].result()

    return run_queries
