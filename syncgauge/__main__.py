"""CLI entry point for `python -m syncgauge` and `spark-submit`."""

import sys

from syncgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
