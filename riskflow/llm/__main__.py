"""Command-line entry point for the text jobs: ``python -m riskflow.llm JOB``."""

from riskflow.cli import discover_module_jobs, main
from riskflow.llm import jobs

if __name__ == "__main__":
    main(offered=discover_module_jobs(jobs))
