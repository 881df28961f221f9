"""CLI entry point for ``python -m shelfcast`` and ``spark-submit``."""

from shelfcast.cli import main

if __name__ == "__main__":
    main()
