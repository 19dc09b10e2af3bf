"""Entry point for ``python -m degreewatch`` and ``spark-submit``."""

import sys

from degreewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
