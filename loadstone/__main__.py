"""CLI entry point: ``python -m loadstone <command>``."""

from loadstone.cli import main

raise SystemExit(main())
