"""CLI entry point for ``python -m cupel`` and ``spark-submit cupel/__main__.py``."""

from cupel.cli import main

main()
