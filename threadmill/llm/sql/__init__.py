"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from importlib.resources import files


def load_statement(query_name: str) -> str:
    return (files(__name__) / f"{query_name}.sql").read_text(encoding="utf-8")
