"""CLI entry point for ``python -m closebook`` and ``spark-submit``."""

import sys

from closebook.cli import main

sys.exit(main())
