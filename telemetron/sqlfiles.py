"""Oracle SQL that states what some queries return, kept beside their code.

Each ``<query>.sql`` file is portable SQL over the telemetry tables registered
as views under their own names.  The test suite runs it in DuckDB and compares
the result with the Spark query.  ``{{package.query}}`` in a file stands for another query's SQL.
"""

from __future__ import annotations

import re
from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` in ``package`` (e.g. ``telemetron.operators``), with the queries it builds on."""
    text = resources.files(package).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{([\w.]+)\.(\w+)\}\}", lambda m: f"(\n{load_sql(m[1], m[2])}\n)", text)
