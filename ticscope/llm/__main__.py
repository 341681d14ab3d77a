"""Entry point for ``python -m ticscope.llm``. With ``spark-submit``, pass this file as the application."""

import sys

from ticscope.llm.cli import main

sys.exit(main())
