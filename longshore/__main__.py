"""Entry point for ``python -m longshore`` and spark-submit."""

import sys

from longshore.cli import main

if __name__ == "__main__":
    sys.exit(main())
