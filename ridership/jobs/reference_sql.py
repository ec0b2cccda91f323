"""Reference SQL of the report jobs, for checking them on another engine.

Each ``sql/<query>.sql`` file states what the job of the same name returns,
written for DuckDB over the project's tables registered as views under their
own names. Files starting with '_' hold the shared trip definitions that every
statement is prefixed with.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", name).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Query name to its complete DuckDB statement."""
    prefix = _read("_trips.sql").rstrip()
    out = {}
    folder = resources.files(__package__).joinpath("sql")
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if not entry.name.endswith(".sql") or entry.name.startswith("_"):
            continue
        body = entry.read_text(encoding="utf-8").strip()
        out[entry.name[: -len(".sql")]] = f"{prefix}\n{body}\n"
    return out
