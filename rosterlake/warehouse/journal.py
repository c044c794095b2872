"""Crash-safe commits of staged files, using renames and a write-ahead journal.

Multiple folders cannot be swapped atomically, so a change is fully staged next to the tables,
recorded in a journal, and only then moved into place. The journal entry is the commit point: a
crash before it leaves the tables unchanged, and after it the next writer completes the change.

Replaced data is moved to ``_replaced`` rather than deleted. Streams use it to detect partitions
with deleted rows, and it allows a rollback until the storage retention policy expires it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from rosterlake import storage
from rosterlake.functions.dates import utc_now


@dataclass(frozen=True)
class JournalEntry:
    """A change staged in ``folder``. Paths are relative to both that folder and the journal root.

    ``tables`` holds the metadata needed to register the changed tables afterwards.
    """

    folder: str
    staged: list[str] = field(default_factory=list)
    dropped: list[str] = field(default_factory=list)
    tables: dict[str, dict] = field(default_factory=dict)


@dataclass(frozen=True)
class Journal:
    """Write-ahead journal for the changes one writer, ``name``, makes to folders under ``root``."""

    spark: SparkSession
    root: str
    name: str

    def staging_folder(self) -> AbstractContextManager[str]:
        return storage.staging_folder(
            self.spark, self._staging, keep_if=self.is_pending
        )

    def is_pending(self) -> bool:
        return bool(storage.read_state(self.spark, self._note))

    def note(self, entry: JournalEntry) -> None:
        """Commit the change by writing its journal entry."""
        storage.write_state(self.spark, self._note, json.dumps(asdict(entry)))

    def complete(self, register: Callable[[JournalEntry], None]) -> None:
        """Apply the remaining steps of the pending change, if any."""
        if not (entry_json := storage.read_state(self.spark, self._note)):
            return
        entry = JournalEntry(**json.loads(entry_json))
        backup_dir = (
            f"{self._replaced}/{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        for path in entry.staged:
            if storage.exists(self.spark, f"{entry.folder}/{path}"):
                self._set_aside(path, backup_dir)
                storage.move(
                    self.spark, f"{entry.folder}/{path}", f"{self.root}/{path}"
                )
        for path in entry.dropped:
            self._set_aside(path, backup_dir)
        register(entry)
        storage.write_state(self.spark, self._note, "")

    def replacements(self) -> dict[str, str]:
        """Return the backup folders of replaced data, keyed by names that sort chronologically."""
        names = storage.list_subfolders(self.spark, self._replaced)
        return {name: f"{self._replaced}/{name}" for name in names}

    def _set_aside(self, path: str, backup_dir: str) -> None:
        if storage.exists(self.spark, f"{self.root}/{path}"):
            storage.move(self.spark, f"{self.root}/{path}", f"{backup_dir}/{path}")

    @property
    def _staging(self) -> str:
        return f"{self.root}/_staging/{self.name}"

    @property
    def _replaced(self) -> str:
        return f"{self.root}/_replaced/{self.name}"

    @property
    def _note(self) -> str:
        return f"{self._staging}/pending.json"
