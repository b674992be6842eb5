"""Plain-SQL statements of what some jobs return, kept beside their code.

Each ``<job>.sql`` file next to an operator module states that job's result
over the base tables (registered as views under their table names) in
portable SQL. The tests run it on an independent engine and compare.

Statements that share common table expressions (the display's inputs, for
instance) keep them in fragment files whose names start with ``_``; a line
``-- include: <fragment>`` is replaced by that fragment's text.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_INCLUDE = "-- include:"


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def _expand(text: str, files: dict[str, Path], depth: int = 0) -> str:
    if depth > 8:
        raise ValueError("fragments include each other too deeply")
    out = []
    for line in text.splitlines():
        if line.strip().startswith(_INCLUDE):
            name = line.strip()[len(_INCLUDE):].strip()
            out.append(_expand(files[name].read_text(), files, depth + 1).rstrip())
        else:
            out.append(line)
    return "\n".join(out) + "\n"


def expected_sql(name: str) -> str | None:
    """The SQL statement of job ``name``, or None when it has none."""
    files = _files()
    if name.startswith("_") or name not in files:
        return None
    return _expand(files[name].read_text(), files)


def expected_sql_all() -> dict[str, str]:
    """Every job's SQL statement, by job name."""
    files = _files()
    return {name: _expand(p.read_text(), files) for name, p in files.items() if not name.startswith("_")}
