"""Command-line entry point: ``python -m basketry <job> [options]``."""

from basketry.plans.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
