"""CLI entry point for the corpus operators: ``python -m tallygrid.llm``."""

from tallygrid.cli import main

if __name__ == "__main__":
    main(modules=["tallygrid.llm.queries"])
