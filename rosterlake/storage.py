"""Utilities for the shared scratch folder, reliable checkpoints and small state files.

Paths are resolved through the Hadoop FileSystem API, so any location Spark can read is supported.
"""

from __future__ import annotations

import functools
import re
import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager, suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Object stores expose a file only once it is fully written, and do not support atomic renames.
OBJECT_STORES = ("s3", "s3a", "gs")
# With at least this many files in a folder, request the folder size instead of each file size.
FOLDER_ESTIMATE_THRESHOLD = 4

_checkpoint_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which is accessible to all executors.

    The folder is configured by ``spark.checkpoint.dir``. The setting is optional only in local
    mode, which falls back to a temporary folder that lasts for the lifetime of the process.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_lock:
        current_dir = context.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            f"{qualify_path(spark, configured_dir)}/"
        ):
            context.setCheckpointDir(configured_dir)
        elif not current_dir:
            context.setCheckpointDir(_local_temp_dir(context.master).name)
    return configured_dir or context.getCheckpointDir()


@functools.cache
def _local_temp_dir(master: str) -> tempfile.TemporaryDirectory:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.TemporaryDirectory(prefix="rosterlake-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staging_folder(
    spark: SparkSession, parent: str, keep_if: Callable[[], bool] = lambda: False
) -> Iterator[str]:
    """Yield a new folder under ``parent`` and delete it on exit unless ``keep_if()`` is true."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    file_system, path = _resolve_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        if not keep_if():
            file_system.delete(path, True)


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as temporary Parquet files that are deleted on exit.

    Prefer this to ``materialize`` for large, wide DataFrames, since Parquet is compressed and
    supports column pruning.
    """
    spark = rows.sparkSession
    with staging_folder(spark, get_shared_folder(spark).rstrip("/")) as folder:
        rows.write.parquet(f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(escape_glob(f"{folder}/rows"))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would use."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def escape_glob(location: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_path(spark, location)
    file_system.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def estimate_size_bytes(spark: SparkSession, files: Iterable[str]) -> int:
    """Return an upper bound on the total size of ``files``, ignoring missing ones.

    When many of the files share a folder, the size of the entire folder is used instead.
    """
    files_by_folder = defaultdict(list)
    for file in files:
        files_by_folder[file[: file.rindex("/") + 1]].append(file)
    total_bytes = 0
    for folder, folder_files in files_by_folder.items():
        for location in (
            [folder] if len(folder_files) >= FOLDER_ESTIMATE_THRESHOLD else folder_files
        ):
            file_system, path = _resolve_path(spark, location)
            if file_system.exists(path):
                total_bytes += file_system.getContentSummary(path).getLength()
    return total_bytes


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to ``target``, which must not already exist."""
    file_system, path = _resolve_path(spark, target)
    file_system.mkdirs(path.getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], path):
        raise OSError(f"could not move {source} to {target}")


def list_entry_names(spark: SparkSession, location: str) -> list[str]:
    """List the file and folder names directly under ``location`` (empty if it does not exist)."""
    return sorted(entry.getPath().getName() for entry in _entries(spark, location))


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """List the names of the folders directly under ``location``."""
    folders = (entry for entry in _entries(spark, location) if entry.isDirectory())
    return sorted(entry.getPath().getName() for entry in folders)


def list_partition_dates(spark: SparkSession, location: str, column: str) -> set[date]:
    """Parse dates from ``<column>=<yyyy-MM-dd>`` folders under ``location``, ignoring others."""
    dates = set()
    for name in list_subfolders(spark, location):
        if match := re.fullmatch(rf"{column}=(\d{{4}}-\d\d-\d\d)", name, re.ASCII):
            with suppress(ValueError):
                dates.add(date.fromisoformat(match[1]))
    return dates


def read_state(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small state file, or None if it does not exist."""
    file_system, path = _resolve_state_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_state(spark: SparkSession, location: str, text: str) -> None:
    """Atomically overwrite a small state file, so a crash leaves the old or new contents intact."""
    file_system, path = _resolve_state_path(spark, location)
    is_object_store = file_system.getUri().getScheme() in OBJECT_STORES
    write_path = path if is_object_store else path.suffix(".draft")
    with closing(file_system.create(write_path, True)) as stream:
        stream.write(bytearray(text.encode()))
    if not is_object_store:
        rename_over(spark, write_path.toString(), location)


def rename_over(spark: SparkSession, source: str, target: str) -> None:
    """Atomically replace ``target`` with ``source``. On HDFS this requires the FileContext API."""
    (file_system, src), (_, dst) = (
        _resolve_state_path(spark, path) for path in (source, target)
    )
    if not file_system.rename(src, dst):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(src, dst, options)


def _entries(spark: SparkSession, location: str):
    file_system, path = _resolve_path(spark, location)
    return file_system.listStatus(path) if file_system.exists(path) else []


def _resolve_state_path(spark: SparkSession, location: str):
    """Resolve a state file path, using the raw file system for local paths.

    This avoids checksum files, which cannot be renamed atomically with the state file.
    """
    file_system, path = _resolve_path(spark, location)
    is_local = file_system.getUri().getScheme() == "file"
    return file_system.getRawFileSystem() if is_local else file_system, path


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
