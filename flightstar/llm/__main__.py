"""Command-line entry point: `python -m flightstar.llm JOB DATA_DIR [options]`."""

from flightstar.cli import main
from flightstar.llm import jobs

if __name__ == "__main__":
    main(packages=[jobs])
