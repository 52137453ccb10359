"""Entry point for ``python -m playmart`` and ``spark-submit``."""

import sys

from playmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
