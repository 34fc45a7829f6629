"""CLI entry point: ``python -m starmill``, or ``spark-submit starmill/__main__.py`` on a cluster."""

import sys

from starmill.cli import main

sys.exit(main())
