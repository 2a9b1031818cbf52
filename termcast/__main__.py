"""CLI entry point for `python -m termcast` and spark-submit."""

from termcast.cli import main

main()
