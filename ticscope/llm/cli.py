"""Run one corpus job over a folder of Parquet tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from ticscope import cli, llm
from ticscope.jobs import discover_jobs


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ticscope.llm", description=__doc__)
    cli.add_job_commands(
        parser,
        discover_jobs(llm),
        target_help="a new folder to write to (default: one in the shared folder)",
    )
    return cli.main(argv, parser)
