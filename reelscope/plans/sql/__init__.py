"""DuckDB SQL that states the result of a query independently of Spark.

Each ``<query>.sql`` file reads the input tables as views named after them
and returns the rows the Spark job of the same name must return.  Common
table expressions shared by several files live in ``fragments/`` and are
pulled in by a line ``-- include: <fragment>``.  The test suite runs both
sides and compares the rows.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))
_FRAGMENTS = os.path.join(_HERE, "fragments")
_INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.MULTILINE)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def expand(sql: str) -> str:
    """Replace every include line by the fragment it names."""
    return _INCLUDE.sub(
        lambda m: _read(os.path.join(_FRAGMENTS, m.group(1) + ".sql")).rstrip(), sql)


def load_sql() -> dict[str, str]:
    """Query name to complete DuckDB SQL, includes expanded."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            out[name[:-4]] = expand(_read(os.path.join(_HERE, name)))
    return out
