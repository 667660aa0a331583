"""Entry point for `python -m tablewright` and for spark-submit."""

import sys

from tablewright.cli import main

if __name__ == "__main__":
    sys.exit(main())
