"""Entry point for ``python -m skerry`` and ``spark-submit``."""

import sys

from skerry.cli import main

if __name__ == "__main__":
    sys.exit(main())
