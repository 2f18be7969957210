"""Entry point for ``python -m crowdside`` and ``spark-submit``."""

import sys

from crowdside.cli import main

if __name__ == "__main__":
    sys.exit(main())
