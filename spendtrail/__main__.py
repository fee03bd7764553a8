"""CLI entry point. Run ``python -m spendtrail`` or pass this file to ``spark-submit``."""

import sys

from spendtrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
