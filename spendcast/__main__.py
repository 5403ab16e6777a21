"""CLI entry point for ``python -m spendcast`` and spark-submit."""

from spendcast.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
