"""Command-line entry point for the corpus jobs: ``python -m larder.llm``."""

import sys

from larder.cli import main
from larder.llm import queries

JOBS = {name: getattr(queries, name) for name in queries.__all__}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
