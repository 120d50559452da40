"""Entry point for ``python -m slipgauge`` and ``spark-submit``."""

import sys

from slipgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
