"""Run a job from the command line: `python -m footfall --help`."""

import sys

from footfall.cli import main

if __name__ == "__main__":
    sys.exit(main())
