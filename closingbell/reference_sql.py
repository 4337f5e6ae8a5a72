"""Reference SQL for the reports that plain SQL can state.

Each ``.sql`` file beside the module that computes the same result is written
for DuckDB over the stored tables registered as views under their own names.
Tests run both and compare the rows; the SQL is a check, never the
implementation.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators/sql", "sources/sql", "plans/sql")


def sql_files() -> dict[str, Path]:
    """Query name to file; files starting with '_' are shared fragments, not queries."""
    out: dict[str, Path] = {}
    for folder in _FOLDERS:
        for path in sorted((_ROOT / folder).glob("*.sql")):
            if not path.stem.startswith("_"):
                out[path.stem] = path
    return out


def _expand(path: Path) -> str:
    """Replace each ``-- include: NAME`` line with the fragment ``_NAME.sql`` of the same folder."""
    lines = []
    for line in path.read_text().splitlines():
        if line.startswith("-- include: "):
            lines.append((path.parent / f"_{line.split(':', 1)[1].strip()}.sql").read_text().rstrip())
        else:
            lines.append(line)
    return "\n".join(lines) + "\n"


def load(name: str) -> str:
    return _expand(sql_files()[name])


def all_sql() -> dict[str, str]:
    return {name: _expand(path) for name, path in sql_files().items()}
