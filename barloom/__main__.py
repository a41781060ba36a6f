"""Entry point for ``python -m barloom`` and for ``spark-submit``."""

import sys

from barloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
