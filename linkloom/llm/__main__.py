"""Run a corpus job: python -m linkloom.llm JOB DATA_DIR."""

from linkloom.cli import main
from linkloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
