"""Entry point for ``python -m refundry`` and ``spark-submit``."""

from refundry.cli import main

main()
