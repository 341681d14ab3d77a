"""Entry point for ``python -m ticscope``. With ``spark-submit``, pass this file as the application."""

import sys

from ticscope.cli import main

sys.exit(main())
