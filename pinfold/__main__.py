"""Entry point for ``python -m pinfold`` and ``spark-submit``."""

import sys

from pinfold.cli import main

if __name__ == "__main__":
    sys.exit(main())
