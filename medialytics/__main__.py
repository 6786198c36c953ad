"""CLI entry point for ``python -m medialytics`` and ``spark-submit``."""

from medialytics.cli import main

main()
