"""DuckDB statements that state what each query returns, used to test the Spark jobs.

Each ``<name>.sql`` file beside the plan modules (and beside the streaming
jobs) is written against the history tables registered as views under their
own names.  A statement may use other statements by name (``silver_types``,
``gold_profile``, helpers whose names start with ``_``); ``duckdb_statement``
prepends those as common table expressions in dependency order.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIRS = [Path(__file__).parent, Path(__file__).parent.parent / "streaming"]


def _files() -> dict[str, Path]:
    found = {}
    for folder in _DIRS:
        for path in sorted(folder.glob("*.sql")):
            found[path.stem] = path
    return found


def statements() -> list[str]:
    """Names of the queries that have a DuckDB statement."""
    return [name for name in _files() if not name.startswith("_")]


def _body(name: str) -> str:
    return _files()[name].read_text().strip().rstrip(";")


def _dependencies(name: str, known: dict[str, Path], seen: list[str]) -> None:
    text = _body(name)
    for other in known:
        if other != name and other not in seen and re.search(rf"\b{re.escape(other)}\b", text):
            _dependencies(other, known, seen)
            if other not in seen:
                seen.append(other)


def duckdb_statement(name: str) -> str:
    """The full DuckDB statement for query ``name``, dependencies included."""
    known = _files()
    deps: list[str] = []
    _dependencies(name, known, deps)
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_body(dep)}\n)" for dep in deps)
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM (\n{body}\n) AS result"
