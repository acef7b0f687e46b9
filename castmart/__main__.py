"""CLI entry point for ``python -m castmart`` and ``spark-submit``."""

import sys

from castmart.cli import main

sys.exit(main())
