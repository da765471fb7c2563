"""Entry point for `python -m docgrid` and spark-submit."""

from docgrid.cli import main

main()
