"""Reference SQL (DuckDB dialect) stating what some analyses return.

Each constant is a query over the landed tables registered as views under
their own names.  The tests run it next to the Spark plan and compare rows.
"""

from __future__ import annotations

import glob
import os

_DIR = os.path.join(os.path.dirname(__file__), "plans")


def all_sql() -> dict[str, str]:
    """Every reference query, keyed by the analysis it states."""
    out = {}
    for path in sorted(glob.glob(os.path.join(_DIR, "*.sql"))):
        with open(path, encoding="utf-8") as fh:
            out[os.path.splitext(os.path.basename(path))[0]] = fh.read()
    return out
