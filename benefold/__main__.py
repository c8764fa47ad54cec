"""CLI entry point for `python -m benefold` and `spark-submit`."""

import sys

from benefold.cli import main

if __name__ == "__main__":
    sys.exit(main())
