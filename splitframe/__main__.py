"""Entry point for running jobs with ``python -m splitframe`` or ``spark-submit``."""

import sys

from splitframe.cli import main

sys.exit(main())
