"""CLI entry point. Run `python -m tickflow ...` or pass this file to `spark-submit`."""

import sys

from tickflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
