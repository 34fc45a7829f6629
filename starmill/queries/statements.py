"""Reference SQL implementations of the predefined jobs.

The statements run on DuckDB, over views named after the source tables. They favour clarity over
performance, and the tests compare the output of the Spark jobs against them.

A SQL file declares its dependencies in a line such as ``-- uses: clean_sales``. An entry such as
``raw_sales=filed_sales`` substitutes ``filed_sales`` for ``raw_sales`` in all later dependencies.
"""

from __future__ import annotations

import re
from importlib.resources import files

_FOLDER = files(__package__) / "sql"


def statement_names() -> set[str]:
    """Return the names of the available SQL statements."""
    return {file.name.removesuffix(".sql") for file in _FOLDER.iterdir()}


def statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _define(name, name, ctes)
    definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _define(alias: str, name: str, ctes: dict[str, str]) -> None:
    if alias in ctes:
        return
    sql = (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    for line in re.findall("^-- uses: (.*)$", sql, re.MULTILINE):
        for entry in line.split(", "):
            dependency, _, override = entry.partition("=")
            _define(dependency, override or dependency, ctes)
    ctes[alias] = sql
