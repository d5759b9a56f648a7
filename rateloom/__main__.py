"""Entry point for ``python -m rateloom`` and for ``spark-submit``."""

import sys

from rateloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
