"""CLI entry point: run ``python -m tillmark`` or pass this file to ``spark-submit``."""

from tillmark.cli import main

main()
