"""Entry point for `python -m shopcensus` and `spark-submit`."""

from shopcensus.cli import main

main()
