"""Run a job with `python -m flagwright`."""

import sys

from flagwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
