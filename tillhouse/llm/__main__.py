"""CLI entry point: `python -m tillhouse.llm JOB DATA_DIR [options]`."""

from tillhouse.catalog import discover_jobs
from tillhouse.cli import main
from tillhouse.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
