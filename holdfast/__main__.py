"""Run a job: ``python -m holdfast JOB ...`` or ``spark-submit holdfast/__main__.py JOB ...``."""

import sys

from holdfast.cli import main

if __name__ == "__main__":
    sys.exit(main())
