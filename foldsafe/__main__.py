"""Entry point for `python -m foldsafe` and for spark-submit."""

import sys

from foldsafe.cli import main

if __name__ == "__main__":
    sys.exit(main())
