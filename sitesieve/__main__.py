"""CLI entry point: ``python -m sitesieve JOB DATA_DIR``."""

from sitesieve.cli import main

if __name__ == "__main__":
    main()
