"""Reference SQL definitions of each job's output, in single-node DuckDB SQL.

The queries are stored in `sql/` directories next to the jobs. They ignore scalability, so they
serve as concise specifications of what each job computes, and the tests check the jobs against them.
A first line of `-- uses: a, b` declares dependencies on other queries, which are included as CTEs.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


def get_definition(name: str) -> str:
    """Return the query `name` with its dependencies as CTEs, so that it reads only the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_definition_names() -> set[str]:
    return set(_read_sql_files())


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _read_sql_files()[name].partition("\n")[0]
    dependencies = (
        first_line.removeprefix(_USES_PREFIX).split(",")
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dependency in dependencies
                    for cte_name in _resolve_dependencies(dependency.strip())
                ),
                name,
            ]
        )
    )
