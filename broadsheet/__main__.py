"""CLI entry point for `python -m broadsheet` and spark-submit."""

import sys

from broadsheet.cli import main

sys.exit(main())
