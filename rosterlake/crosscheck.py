"""Reference SQL for cross-checking query results against a second engine.

Each package stores one DuckDB statement per result in its ``sql`` folder. A statement reads the
exported tables and any other statements it declares as dependencies with ``-- uses: a, b``.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Mapping
from pathlib import Path

from rosterlake.plans.silver_sql import SILVER_SQL


def read_statements(folder: Path) -> dict[str, str]:
    """Recursively read the ``.sql`` files under a folder, keyed by file stem."""
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in sorted(folder.rglob("*.sql"))
    }


@functools.cache
def _load_builtin_statements() -> dict[str, str]:
    return SILVER_SQL | read_statements(Path(__file__).parent)


def build_reference_sql(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a single query for the named statement, with its dependencies as CTEs.

    ``overrides`` adds statements or replaces existing ones.
    """
    statements = _load_builtin_statements() | dict(overrides or {})
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", statements[cte_name], re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{statements[cte_name]}\n)")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
