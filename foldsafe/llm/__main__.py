"""CLI for the corpus jobs: `python -m foldsafe.llm JOB --input FOLDER --output FOLDER`."""

import sys

from foldsafe.cli import main
from foldsafe.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
