"""Reference SQL for jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file is a DuckDB query over the landed tables
(registered as views under their table names) that returns what the job of
the same name returns; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("voltide.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def sql(name: str) -> str:
    return resources.files("voltide.plans").joinpath("sql", f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: sql(n) for n in names()}
