"""CLI entry point for ``python -m rarescore`` and ``spark-submit``."""

from rarescore.cli import main

raise SystemExit(main())
