"""Entry point for ``python -m tiermail`` and ``spark-submit``."""

import sys

from tiermail.cli import main

if __name__ == "__main__":
    sys.exit(main())
