"""Reference SQL for DuckDB that specifies the expected result of each query.

Each package stores its specs in its `sql` directory, one file per result. They favour clarity over
scalability, and the tests compare the Spark jobs against them. A spec may select from other specs by
name; it declares these dependencies on its first line as `-- uses: a, b`.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    return name in _files()


def build_spec_sql(name: str) -> str:
    """Build a self-contained query over the input tables for the named spec, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(spec_name: str) -> None:
        if spec_name in ctes:
            return
        sql = _files()[spec_name].read_text(encoding="utf-8")
        if sql.startswith(USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes[spec_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{spec_name} AS (\n{sql})" for spec_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
