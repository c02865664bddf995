"""CLI entry point. Run with `python -m playlog` or pass this file to spark-submit."""

from playlog.cli import main

main()
