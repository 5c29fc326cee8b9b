"""CLI entry point for ``python -m secondcart``."""

from secondcart.cli import main

main()
