"""CLI entry point for the corpus jobs: `python -m tillhouse.llm --help`."""

from tillhouse.cli import main
from tillhouse.llm.jobs import JOBS

main(commands=JOBS)
