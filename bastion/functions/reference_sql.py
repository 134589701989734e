"""Reference SQL files kept beside the operators they describe.

Each ``<name>.sql`` file states, in DuckDB SQL over the stored tables
(registered as views under their table names), what one query returns.
Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ["bastion.sources", "bastion.operators", "bastion.plans"]


def load(name: str) -> str | None:
    """The text of ``<name>.sql`` from the first package that has it, else None."""
    for package in SQL_PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    return None


def available() -> dict[str, str]:
    """Every reference SQL file, by query name."""
    out = {}
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out.setdefault(entry.name[:-4], entry.read_text(encoding="utf-8"))
    return out
