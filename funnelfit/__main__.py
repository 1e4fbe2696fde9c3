"""CLI entry point for ``python -m funnelfit`` and ``spark-submit``."""

import sys

from funnelfit.cli import main

if __name__ == "__main__":
    sys.exit(main())
