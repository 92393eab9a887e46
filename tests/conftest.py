from __future__ import annotations

from concurrent.futures import ProcessPoolExecutor
from functools import cache
from multiprocessing import get_context

import pytest
from pyspark.sql import DataFrameWriter

from catchwork import catalog
from catchwork.sinks.tables import OutputFolder
from tests.awkward import generate_edge_case_tables
from tests.support import (
    data_dir,
    collect_shuffle_stats,
    local_session,
    collect_sorted,
    run_query,
    make_table,
    write_tables,
)

QUERY_PROCESSES = 3


def pytest_collection_modifyitems(items):
    """Run tests that wait for catalog queries last, so the queries execute concurrently with the other tests."""
    items.sort(key=lambda item: "start_query" in item.fixturenames)


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8)


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory) -> dict[str, str]:
    """Return the input directory for each dataset: a realistic campaign, edge cases and empty tables."""
    return {
        "campaign": data_dir("sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def start_query(datasets):
    """Submit a catalog query on a dataset, once per session, and return a future of its rows.

    Queries run in separate processes to isolate them from the failures and limits that other tests patch in.
    """
    pool = ProcessPoolExecutor(QUERY_PROCESSES, get_context("spawn"))
    yield cache(lambda name, dataset: pool.submit(run_query, name, datasets[dataset]))
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def head_start(request):
    """Submit the queries named in the selected tests' parameters at session start."""
    for item in request.session.items:
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if "start_query" in item.fixturenames and {"name", "dataset"} <= params.keys():
            request.getfixturevalue("start_query")(params["name"], params["dataset"])


@pytest.fixture(scope="session")
def query_rows(start_query):
    return lambda name, dataset: start_query(name, dataset).result().to_pylist()


@pytest.fixture(params=["campaign", "awkward", "empty"])
def dataset(request) -> str:
    return request.param


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on inline tables, each given as its column names followed by its rows."""

    def run_on_tables(name: str, columns: str = "*", **tables: tuple) -> list[tuple]:
        rows_by_table = {
            key: make_table(spark, key, *spec).toArrow().to_pylist()
            for key, spec in tables.items()
        }
        return collect_sorted(
            catalog.queries()[name](spark, write_tables(tmp_path, rows_by_table)),
            columns,
        )

    return run_on_tables


@pytest.fixture
def shuffles(monkeypatch):
    """Collect shuffle stats for a result and for all tables the test has written so far."""
    write_stats = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        write_stats.extend(collect_shuffle_stats(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return lambda result: [*write_stats, *collect_shuffle_stats(result)]


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
