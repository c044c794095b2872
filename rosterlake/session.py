"""Spark session defaults, concurrent actions and task code serialization."""

from __future__ import annotations

import math
import sys
import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# These settings do not affect results; the library works with any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, a stream launches one listing task per new file in a micro-batch.
    LISTING_TASKS_SETTING: "64",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SCAN_LIMIT_SETTING = "spark.rosterlake.scanLimitBytes"
DEFAULT_SCAN_LIMIT = 16 * 1024 * 1024
SMALL_FILES_PER_TASK = 64
# Typed staffing rows are about four times as large in a shuffle as in Parquet.
SHUFFLE_EXPANSION_FACTOR = 4
# The second setting, if set, overrides the first.
PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

_partitions_lock = threading.Lock()


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_scan_limit(spark: SparkSession) -> int:
    """Return the maximum number of file bytes that one task should read."""
    return int(spark.conf.get(SCAN_LIMIT_SETTING, str(DEFAULT_SCAN_LIMIT)))


def limit_scan_tasks(spark: SparkSession) -> None:
    """Cap the session's input partition size at the scan limit, preserving lower settings.

    Staffing rows are about twenty times as large in memory as in Parquet, and a task sorts its
    entire input to deduplicate or write partitions, so Spark's 128 MB would expand to gigabytes.
    The change persists because Spark splits files only at action time and has no per-reader option.
    """
    limit = get_scan_limit(spark)
    cap_size_setting(spark, "spark.sql.files.maxPartitionBytes", limit)
    cap_size_setting(
        spark, "spark.sql.files.openCostInBytes", limit // SMALL_FILES_PER_TASK
    )


def limit_shuffle_tasks(spark: SparkSession, file_bytes: int) -> None:
    """Ensure the session has enough shuffle partitions for ``file_bytes`` of Parquet input.

    A task also sorts its entire shuffle input, and AQE coalesces an aggregate's partitions but
    never splits them. The partition count must therefore scale with the input, and coalescing must
    stop at the target size of twice the scan limit. A higher partition count or lower advisory size
    is preserved. The change persists for the same reason as in ``limit_scan_tasks``.
    """
    target_bytes = 2 * get_scan_limit(spark)
    min_partitions = math.ceil(file_bytes * SHUFFLE_EXPANSION_FACTOR / target_bytes)
    if min_partitions <= 1:
        return
    # Tables are built concurrently; a small one must not overwrite the settings a large one needs.
    with _partitions_lock:
        cap_size_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", target_bytes
        )
        for name in PARTITION_SETTINGS:
            if int(spark.conf.get(name) or min_partitions) < min_partitions:
                spark.conf.set(name, str(min_partitions))


def mute_warnings(spark: SparkSession, logger: str) -> None:
    """Set a Spark logger's level to ERROR. Remote executors keep their own settings."""
    log4j = getattr(spark._jvm, "org.apache.logging.log4j.core.config.Configurator")
    log4j.setLevel(logger, "ERROR")


def concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so that small table writes overlap with large ones.

    All actions finish before the first failure is raised, so no writes are left running.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def cap_size_setting(spark: SparkSession, name: str, max_bytes: int) -> None:
    """Cap a session size setting at ``max_bytes``, leaving a lower value unchanged."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    if parse_bytes(spark.conf.get(name)) > max_bytes:
        spark.conf.set(name, str(max_bytes))


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
