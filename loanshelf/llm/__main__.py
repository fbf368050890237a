"""Command-line entry point for the corpus jobs: ``python -m loanshelf.llm JOB DATA_DIR [options]``."""

from loanshelf.cli import main
from loanshelf.llm import jobs
from loanshelf.plans.registry import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
