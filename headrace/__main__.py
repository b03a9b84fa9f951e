"""CLI entry point for ``python -m headrace`` and ``spark-submit``."""

from headrace.cli import main

if __name__ == "__main__":
    main()
