"""Reference SQL for DuckDB, one file per query, used to test the Spark jobs.

Each ``<query>.sql`` file beside this module states in SQL what the query of
the same name returns, over views named after the corpus tables.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
