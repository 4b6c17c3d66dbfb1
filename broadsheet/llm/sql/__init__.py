"""Reference DuckDB SQL for selected queries, used by the tests to verify their results."""

from importlib.resources import files


def get_statement(name: str) -> str:
    """Return the reference SQL for query function `name`, to run on views of the input tables."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
