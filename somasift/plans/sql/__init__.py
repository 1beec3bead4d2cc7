"""Independent DuckDB SQL reference queries that the tests compare with each job's output.

Each file contains one query over the input tables. A first line such as `-- uses: a, b as c`
declares dependencies, exposing the query in `a.sql` as CTE `a` and the one in `b.sql` as CTE `c`.
"""

from collections.abc import Iterator
from pathlib import Path

_USES_PREFIX = "-- uses:"


def expected_sql(name: str) -> str:
    """Return the query in `name.sql` and its dependencies as a single statement."""
    return with_ctes(_read_query(name))


def with_ctes(query: str) -> str:
    """Prepend the direct and transitive dependencies of `query` as CTEs."""
    dependencies = dict(_iter_dependencies(query))
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _iter_dependencies(query: str) -> Iterator[tuple[str, str]]:
    first_line = query.lstrip().partition("\n")[0]
    if first_line.startswith(_USES_PREFIX):
        for dependency in first_line.removeprefix(_USES_PREFIX).split(","):
            name, _, alias = dependency.strip().partition(" as ")
            yield from _iter_dependencies(_read_query(name))
            yield alias or name, _read_query(name)


def _read_query(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text()
