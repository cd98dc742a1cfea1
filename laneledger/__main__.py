"""CLI entry point for `python -m laneledger` and `spark-submit`."""

from laneledger.cli import main

raise SystemExit(main())
