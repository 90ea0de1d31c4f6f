"""Expected-result SQL (DuckDB dialect) stating what each query returns.

Each ``NAME.sql`` beside this file computes the query ``NAME`` over the
input tables registered as views under their own names.  Tests run both
and compare the results.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def expected_sql() -> dict[str, str]:
    """All expected-result statements, by query name."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
