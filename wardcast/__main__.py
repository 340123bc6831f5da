"""CLI entry point for ``python -m wardcast`` and spark-submit."""

from wardcast.cli import main

main()
