"""Entry point for `python -m fundwatch` and for spark-submit."""

import sys

from fundwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
