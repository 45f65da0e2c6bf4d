"""CLI entry point: `python -m playmart.llm` or `spark-submit playmart/llm/__main__.py`."""

from playmart.llm.cli import main

main()
