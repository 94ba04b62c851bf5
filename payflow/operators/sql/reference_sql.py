"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``<query>.sql`` file beside this module is either complete, or begins
with a ``-- uses:`` line naming shared files of common table expressions:
``screened_rows.sql`` (kept lines, cleaned rows, rule flags, screened and
normal rows), ``star_tables.sql`` (dimensions keyed in first-seen order and the
facts) and ``usd_amounts.sql`` (screened rows with US dollars).  After that line a file continues with ``SELECT`` or with further
``, name AS (...)`` expressions.  The tables are read as views named after them.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)
SHARED = ("screened_rows", "star_tables", "usd_amounts")
USES = "-- uses:"


def _read(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def query_sql(name: str) -> str:
    """Complete SQL text of query ``name``."""
    text = _read(name)
    if not text.startswith(USES):
        return text
    first, body = text.split("\n", 1)
    shared = [_read(n).split("\n", 1)[1].strip() for n in first[len(USES):].split()]
    return "WITH " + "\n".join(shared) + "\n" + body.strip()


def all_queries() -> dict[str, str]:
    names = sorted(f[:-4] for f in os.listdir(HERE)
                   if f.endswith(".sql") and f[:-4] not in SHARED)
    return {n: query_sql(n) for n in names}
