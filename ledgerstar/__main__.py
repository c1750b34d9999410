"""CLI entry point: ``python -m ledgerstar JOB DATA_DIR [options]``."""

import sys

from ledgerstar.cli import main

sys.exit(main())
