"""Shared fixtures: the Spark session, sample exports and empty warehouses."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from rosterlake.jobs.setup import create_tables
from rosterlake.operators.joins import BROADCAST_LIMIT_SETTING
from rosterlake.session import build_session
from rosterlake.warehouse import Warehouse
from rosterlake.warehouse.tables import StagedChange
from tests.comparison import physical_plan
from tests.odd_export import write_edge_case_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("managed")),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_export() -> Callable[[str], str]:
    """Return a function that maps a scale factor to its sample export folder."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], f"sf{scale}")


@pytest.fixture(scope="session")
def odd_export(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_export")
    write_edge_case_export(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def mixed_export(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory, sample_export
) -> str:
    """Write the smallest sample export with edge-case rows added, and return its folder."""
    data_dir = tmp_path_factory.mktemp("mixed_export")
    write_edge_case_export(data_dir, sample_export("0.001"))
    return str(data_dir)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    empty_warehouse = Warehouse.scratch(spark)
    create_tables(empty_warehouse)
    return empty_warehouse


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> dict[str, str]:
    """Capture the physical plan of the latest write to each table, keyed by table name."""
    plans, original_write = {}, StagedChange._write

    def capture_plan_and_write(change, table, df, *args):
        plans[table.name] = physical_plan(df)
        return original_write(change, table, df, *args)

    monkeypatch.setattr(StagedChange, "_write", capture_plan_and_write)
    return plans


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force large-input code paths by disabling broadcasts and shuffle partition coalescing."""
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default settings and once with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
