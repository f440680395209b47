"""Entry point for ``python -m wordgrove`` and ``spark-submit``."""

import sys

from wordgrove.cli import main

if __name__ == "__main__":
    sys.exit(main())
