"""CLI entry point for ``python -m snowtrawl`` and ``spark-submit``."""

from snowtrawl.cli import main

if __name__ == "__main__":
    main()
