"""Entry point for `python -m strata` and spark-submit."""

import sys

from strata.cli import main

sys.exit(main())
