"""Entry point for ``python -m tallygrid`` and ``spark-submit``."""

from tallygrid.cli import main

if __name__ == "__main__":
    main()
