"""Command-line entry point for the corpus jobs: ``python -m rolescout.llm JOB DATA_DIR OUTPUT_DIR``."""

import sys

from rolescout.cli import main
from rolescout.llm.queries import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
