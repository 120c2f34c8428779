"""Entry point for ``python -m staywise`` and ``spark-submit``."""

from staywise.cli import main

main()
