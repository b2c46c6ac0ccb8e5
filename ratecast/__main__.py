"""Entry point for ``python -m ratecast`` and ``spark-submit``."""

import sys

from ratecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
