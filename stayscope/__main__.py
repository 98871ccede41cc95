"""CLI entry point for ``python -m stayscope`` and ``spark-submit``."""

from stayscope.cli import main

if __name__ == "__main__":
    main()
