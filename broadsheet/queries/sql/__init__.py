"""Reference DuckDB SQL statements that the tests use to verify the query results.

The statements favour readability over scalability. `{{name}}` references the result of name.sql.
"""

import re
from importlib.resources import files

_STATEMENT_REF_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return {
        path.name[:-4]
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    }


def render_statement(name: str) -> str:
    """Render a statement with its dependencies, ready to run on views of the input tables."""
    return expand_query("SELECT * FROM {{" + name + "}}")


def expand_query(query: str) -> str:
    """Resolve a query's statement references recursively and prepend them as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_references(sql: str) -> str:
        for dependency in _STATEMENT_REF_PATTERN.findall(sql):
            if dependency not in ctes:
                source = (
                    files(__name__)
                    .joinpath(f"{dependency}.sql")
                    .read_text(encoding="utf-8")
                )
                ctes[dependency] = resolve_references(source)
        return _STATEMENT_REF_PATTERN.sub(r"\1", sql)

    body = resolve_references(query)
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM ({body})"
