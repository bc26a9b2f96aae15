"""CLI entry point for the corpus queries: ``python -m tallyworks.llm list`` and ``run NAME``."""

from tallyworks.cli import main

if __name__ == "__main__":
    main(modules=["llm.queries"])
