"""Run a corpus job from the command line: ``python -m parcelwatt.llm JOB DATA_DIR``."""

from parcelwatt.cli import main
from parcelwatt.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
