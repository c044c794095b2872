"""Executor-side file I/O: write to exact paths, list files and read individual lines.

Spark's writers generate their own file names, and its readers cannot stop after one line or handle
every file name, so these helpers use Arrow file systems. They support local and mounted
directories, HDFS, S3 and GCS. Every ``path`` is relative to the function's ``root`` argument.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from rosterlake.session import cap_size_setting, register_module_by_value
from rosterlake.storage import qualify_path

register_module_by_value(__name__)

# Concurrent requests per task, to hide object store latency.
IO_THREADS = 8
ROWS_PER_BATCH = 10_000
# A worker needs about three times the batch size in memory. Larger files are still sent whole.
CONTENT_BYTES_PER_BATCH = 4 * 1024 * 1024
MAX_NAME_BYTES = 255
# Maps each compressed file extension to its magic bytes and codec.
COMPRESSIONS = {
    ".gz": (b"\x1f\x8b", "gzip"),
    ".bz2": (b"BZh", "bz2"),
    ".zst": (b"\x28\xb5\x2f\xfd", "zstd"),
}
# The characters that Spark's CSV reader ignores when it decides whether a line is blank.
_BLANK_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` as UTF-8 to its ``path`` when an action runs.

    Return the rows with ``content`` replaced by the ``sha256`` of the written bytes. Invalid file
    names are skipped and get a null hash. Writes are atomic, so task retries and speculative
    execution are safe. As a side effect, this caps the session's Arrow batch size.
    """
    spark = files.sparkSession
    cap_size_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", CONTENT_BYTES_PER_BATCH
    )
    base = qualify_path(spark, root)

    def write_file(path: str, content: str | None) -> str | None:
        if posixpath.isabs(path) or ".." in path.split("/"):
            raise ValueError(f"{path!r} does not lie beneath {base}")
        if "\0" in path or max(map(len, path.encode().split(b"/"))) > MAX_NAME_BYTES:
            return None
        data = (content or "").encode()
        _replace_file(f"{base}/{path}", data)
        return hashlib.sha256(data).hexdigest()

    passthrough_columns = [name for name in files.columns if name != "content"]
    return _map_files(
        files, write_file, ["path", "content"], passthrough_columns, "sha256"
    )


def list_files(paths: DataFrame, root: str) -> DataFrame:
    """List the ``path`` and content ``version`` of every file at or under the given paths.

    The version combines file size and modification time.
    """
    base = qualify_path(paths.sparkSession, root)

    def walk(path: str) -> Iterator[tuple[str, str]]:
        file_system, root_path = _open(base)
        for info in _entries(file_system, f"{root_path}/{path}"):
            if info.is_file:
                yield info.path[len(root_path) + 1 :], f"{info.size}@{info.mtime_ns}"

    return _expand_paths(paths, walk, "version")


def with_header(files: DataFrame, root: str) -> DataFrame:
    """Add a ``header`` column with the first non-blank line of each ``path``, if any."""
    base = qualify_path(files.sparkSession, root)

    def read_header(path: str) -> str | None:
        with closing(_read_nonblank_lines(f"{base}/{path}")) as lines:
            return next(lines, None)

    return _map_files(files, read_header, ["path"], files.columns, "header")


def lines_after_header(files: DataFrame, root: str) -> DataFrame:
    """Return each non-blank data ``line`` with its ``path``. Files are not split across tasks."""
    base = qualify_path(files.sparkSession, root)

    def read_data_lines(path: str) -> Iterator[tuple[str, str]]:
        return (
            (path, line)
            for line in itertools.islice(
                _read_nonblank_lines(f"{base}/{path}"), 1, None
            )
        )

    return _expand_paths(files, read_data_lines, "line")


def _map_files(
    files: DataFrame,
    func: Callable[..., str | None],
    input_columns: Sequence[str],
    passthrough_columns: Sequence[str],
    output_column: str,
) -> DataFrame:
    def process_row(*values: pa.Scalar) -> str | None:
        # A value may hold an entire file, so convert it to a Python string only when processed.
        return func(*(value.as_py() for value in values))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(IO_THREADS) as pool:
            for batch in batches:
                results = pool.map(
                    process_row, *(batch[name] for name in input_columns)
                )
                yield batch.select(passthrough_columns).append_column(
                    output_column, pa.array(results, pa.string())
                )

    fields = [
        *(files.schema[name] for name in passthrough_columns),
        StructField(output_column, StringType()),
    ]
    return files.mapInArrow(process_batches, StructType(fields))


def _expand_paths(
    files: DataFrame,
    func: Callable[[str], Iterable[tuple[str, str]]],
    output_column: str,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        rows = itertools.chain.from_iterable(map(func, paths))
        while chunk := list(itertools.islice(rows, ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk, strict=True))), ["path", output_column]
            )

    return files.select("path").mapInArrow(
        process_batches, f"path string, {output_column} string"
    )


def _entries(file_system: fs.FileSystem, path: str) -> Iterator[fs.FileInfo]:
    """Yield entries at or under a path. Local scans are lazy, avoiding Arrow's eager listing."""
    info = file_system.get_file_info(path)
    if info.type != fs.FileType.Directory:
        yield info
    elif file_system.type_name == "local":
        with os.scandir(info.path.encode()) as entries:
            for entry in entries:
                yield from _entries(
                    file_system, posixpath.join(info.path, entry.name.decode())
                )
    else:
        yield from file_system.get_file_info(fs.FileSelector(info.path, recursive=True))


def _replace_file(location: str, data: bytes) -> None:
    file_system, path = _open(location)
    folder = posixpath.dirname(path)
    # Object store uploads are atomic; other file systems need a temporary file and a rename.
    needs_rename = file_system.type_name not in ("s3", "gcs")
    write_path = f"{folder}/.{uuid.uuid4().hex}.partial" if needs_rename else path
    if needs_rename:
        file_system.create_dir(folder)
    with file_system.open_output_stream(write_path, compression=None) as stream:
        stream.write(data)
    if needs_rename:
        file_system.move(write_path, path)


def _read_nonblank_lines(location: str) -> Iterator[str]:
    """Yield non-blank lines without their trailing LF or CRLF."""
    file_system, path = _open(location)
    stream = file_system.open_input_stream(
        path, compression=_detect_codec(file_system, path)
    )
    with io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="\n") as lines:
        for line in lines:
            if line.strip(_BLANK_CHARS):
                yield line.removesuffix("\n").removesuffix("\r")


def _detect_codec(file_system: fs.FileSystem, path: str) -> str | None:
    """Return the compression codec if both the extension and magic bytes match, else None."""
    for extension, (magic_bytes, codec) in COMPRESSIONS.items():
        if path.lower().endswith(extension):
            with file_system.open_input_stream(path, compression=None) as stream:
                return codec if stream.read(len(magic_bytes)) == magic_bytes else None
    return None


_file_system_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def _open(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop location, which is not percent-encoded, to a file system and path."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    authority, _, path = path.removeprefix("//").partition("/")
    root = f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    if root not in _file_system_cache:
        _file_system_cache[root] = fs.FileSystem.from_uri(root)
    file_system, base = _file_system_cache[root]
    return file_system, f"{base.rstrip('/')}/{path}"
