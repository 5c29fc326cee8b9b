"""Expose each corpus query as a subcommand of ``python -m secondcart.llm``."""

from secondcart.cli import main

main(packages=["llm"])
