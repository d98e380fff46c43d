"""CLI entry point for ``python -m tickwire`` and ``spark-submit``."""

import sys

from tickwire.cli import main

if __name__ == "__main__":
    sys.exit(main())
