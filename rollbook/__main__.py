"""Entry point for ``python -m rollbook`` and ``spark-submit``."""

import sys

from rollbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
