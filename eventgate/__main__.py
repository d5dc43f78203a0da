"""CLI entry point for ``python -m eventgate`` and ``spark-submit``."""

from eventgate.cli import main

if __name__ == "__main__":
    main()
