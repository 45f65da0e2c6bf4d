"""CLI entry point: `python -m playmart` or `spark-submit playmart/__main__.py`."""

import sys

from playmart.cli import main

sys.exit(main())
