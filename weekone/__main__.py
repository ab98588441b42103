"""CLI entry point for ``python -m weekone`` and ``spark-submit``."""

from weekone.cli.main import main

if __name__ == "__main__":
    main()
