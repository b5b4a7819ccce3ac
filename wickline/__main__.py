"""CLI entry point for ``python -m wickline``."""

import sys

from wickline.cli import main

if __name__ == "__main__":
    sys.exit(main())
