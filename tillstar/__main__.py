"""CLI entry point. Run `python -m tillstar` or pass this file to `spark-submit`."""

from tillstar.cli import main

main()
