"""SQL (DuckDB dialect) stating what several jobs return, over the input tables
registered as views under their own names.  Used to test the jobs independently."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    """The text of ``<name>.sql``, without its leading comment line."""
    lines = (_HERE / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("-- "))


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
