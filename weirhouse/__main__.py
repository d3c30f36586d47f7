"""CLI entry point for ``python -m weirhouse``."""

from weirhouse.cli import main

main()
