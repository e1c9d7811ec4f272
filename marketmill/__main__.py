"""CLI entry point for ``python -m marketmill`` and ``spark-submit``."""

import sys

from marketmill.cli import main

sys.exit(main())
