"""Shared pytest fixtures and hooks for the Spark session, test data and concurrent execution."""

from __future__ import annotations

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from shelfcast.plans.derived import DerivedTables
from shelfcast.session import build_session
from shelfcast.sources.scratch import materialize
from tests.made_up_chain import write_chain

# On small test data, code generation and compilation take far longer than query execution.
SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "6g",
    "spark.buffer.pageSize": "1m",
    "spark.ui.showConsoleProgress": "false",
}
# These fixtures modify or capture global state, so tests that use them must run serially.
EXCLUSIVE_FIXTURES = {"configure", "monkeypatch", "caplog", "capsys"}
OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="module")
def side_by_side(request, tmp_path_factory):
    """Run a module's tests in a thread pool, since small serial Spark jobs leave cores idle.

    Tests may use parametrized arguments, ``tmp_path`` and fixtures with module scope or wider.
    """

    def resolve_argument(item: pytest.Function, name: str) -> object:
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        return (
            tmp_path_factory.mktemp("t")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    with ThreadPoolExecutor(8) as pool:
        for item in request.session.items:
            if item.module is request.module and EXCLUSIVE_FIXTURES.isdisjoint(
                item.fixturenames
            ):
                param_names = inspect.signature(item.function).parameters
                arguments = [resolve_argument(item, name) for name in param_names]
                item.stash[OUTCOME_KEY] = pool.submit(item.function, *arguments)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the result of a test that ran in the thread pool, re-raising any exception."""
    if OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def chain(tmp_path_factory) -> str:
    """Return the raw data directory of a small synthetic retail chain with many edge cases."""
    raw_dir = tmp_path_factory.mktemp("chain")
    write_chain(raw_dir)
    return str(raw_dir)


@pytest.fixture(scope="session")
def chain_features(spark, chain):
    """Return the materialized feature table for the synthetic retail chain."""
    return materialize(DerivedTables(spark, chain).features)


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them on teardown."""
    original_options = {}

    def set_options(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_options.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_options.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate large-table plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
