"""Reference implementations of each job in single-node SQL (DuckDB).

The statements live in the ``sql`` directory next to each job's code and reference tables by name.
They omit skew handling, which keeps them short enough to review, and the tests compare the Spark
jobs' output against them. A leading ``-- uses: a, b`` directive includes other statements as
common table expressions (CTEs).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively inlining its dependencies as CTEs."""
    sql = _files()[name].read_text(encoding="utf-8")
    dependencies = ", ".join(_USES_DIRECTIVE.findall(sql))
    body = _USES_DIRECTIVE.sub("", sql)
    if not dependencies:
        return body
    ctes = ",\n".join(
        f"{dependency} AS (\n{load_statement(dependency)})"
        for dependency in dependencies.split(", ")
    )
    for keyword in ("WITH RECURSIVE", "WITH"):
        if body.startswith(keyword):
            return f"{keyword} {ctes},{body.removeprefix(keyword)}"
    return f"WITH {ctes}\n{body}"
