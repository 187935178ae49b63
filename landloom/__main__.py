"""CLI entry point. Run with `python -m landloom`, or pass this file to spark-submit."""

from landloom.cli import main

main()
