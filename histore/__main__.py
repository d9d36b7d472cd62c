"""CLI entry point for ``python -m histore`` and ``spark-submit``."""

from histore.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
