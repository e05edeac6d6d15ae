"""Command-line entry point: ``python -m sitesieve.llm JOB DATA_DIR``."""

from sitesieve.cli import discover_jobs, main
from sitesieve.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs))
