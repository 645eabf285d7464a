"""Reference DuckDB SQL definitions used to verify the results of the named queries.

Each file in ``sql/`` defines one relation over the raw tables. An optional first line such as
``-- uses: a, b`` lists the relations it depends on.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_USES_PREFIX = "-- uses:"


def _collect_with_dependencies(name: str, cte_bodies: dict[str, str]) -> None:
    """Add a relation and its dependencies to ``cte_bodies`` in topological order."""
    if name in cte_bodies:
        return
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    if sql.startswith(_USES_PREFIX):
        header, _, sql = sql.partition("\n")
        for dependency in header.removeprefix(_USES_PREFIX).split(","):
            _collect_with_dependencies(dependency.strip(), cte_bodies)
    cte_bodies[name] = sql


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition file."""
    return (_SQL_DIR / f"{name}.sql").exists()


def sql_definition(name: str) -> str:
    """Build a self-contained statement that computes the relation from views of the raw tables."""
    cte_bodies: dict[str, str] = {}
    _collect_with_dependencies(name, cte_bodies)
    ctes = ",\n".join(
        f"{relation} AS (\n{body})" for relation, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
