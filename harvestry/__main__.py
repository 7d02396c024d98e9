"""CLI entry point for ``python -m harvestry``."""

import sys

from harvestry.cli import main

if __name__ == "__main__":
    sys.exit(main())
