"""Entry point for ``python -m tallyhouse``; this file can also be passed to ``spark-submit``."""

import sys

from tallyhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
