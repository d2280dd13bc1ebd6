"""CLI entry point for `python -m tickertone.llm`, with one command per corpus query."""

from tickertone.cli import main
from tickertone.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
