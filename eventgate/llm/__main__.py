"""CLI entry point for running the corpus operators via ``python -m eventgate.llm`` or ``spark-submit``."""

from eventgate.llm.cli import main

if __name__ == "__main__":
    main()
