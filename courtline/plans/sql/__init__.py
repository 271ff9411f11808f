"""Specification SQL for the jobs, one statement per file, in DuckDB's dialect.

Each file states what one job returns, written directly from its definition,
over views named like the landed tables (``stat_lines``, ``player_snapshots``,
``api_pages``, ``landing_files``). A statement may read another statement by
its name; ``statement`` inlines those as common table expressions so the
result runs on its own. The tests compare every Spark job with its statement.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

HERE = Path(__file__).parent


@cache
def _sources() -> dict[str, str]:
    return {p.stem: p.read_text().strip().rstrip(";") for p in sorted(HERE.glob("*.sql"))}


def _refs(name: str) -> list[str]:
    text = re.sub(r"--[^\n]*", "", _sources()[name])
    return [other for other in _sources() if other != name and re.search(rf"\b{other}\b", text)]


def names() -> list[str]:
    """Names of all statements, helpers included."""
    return list(_sources())


def statement(name: str) -> str:
    """The statement ``name`` with every statement it reads inlined as a CTE."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _refs(n):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    main = _sources()[name]
    if not deps:
        return main
    ctes = ",\n".join(f"{d} AS (\n{_sources()[d]}\n)" for d in deps)
    body = re.sub(r"^(\s*--[^\n]*\n)*\s*", "", main)
    if re.match(r"(?i)with\b", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{main}"
