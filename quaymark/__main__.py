"""CLI entry point for ``python -m quaymark`` and ``spark-submit``."""

import sys

from quaymark.cli import main

sys.exit(main())
