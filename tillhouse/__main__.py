"""CLI entry point: ``python -m tillhouse --help``."""

import sys

from tillhouse.cli import main

sys.exit(main())
