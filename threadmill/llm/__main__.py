"""CLI entry point for the corpus queries: ``python -m threadmill.llm QUERY SOURCE``."""

from threadmill.catalog import discover_queries
from threadmill.cli import main
from threadmill.llm import queries

if __name__ == "__main__":
    main(queries=discover_queries(queries))
