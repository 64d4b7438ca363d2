"""CLI entry point for ``python -m docferry`` and ``spark-submit docferry/__main__.py``."""

import sys

from docferry.cli import main

sys.exit(main())
