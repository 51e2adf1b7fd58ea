"""CLI entry point for `python -m shelfloom` and spark-submit."""

from shelfloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
