"""CLI entry point for corpus jobs: python -m ratechart.llm <job> <data_dir> [options]."""

import sys

from ratechart.cli import main
from ratechart.jobs import get_module_jobs
from ratechart.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
