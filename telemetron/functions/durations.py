"""Null-safe lookup of the stage durations in a progress report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The stages a progress report times, in milliseconds.  Newer Spark versions
# report ``latestOffset`` where older ones reported ``getOffset``.
DURATION_SCHEMA = "triggerExecution BIGINT, getBatch BIGINT, getOffset BIGINT, latestOffset BIGINT"


def parse_durations(duration_json: Column | str) -> Column:
    """Struct ``trigger_ms, get_batch_ms, get_offset_ms`` from a ``durationMs`` JSON object.

    A missing key, a JSON null or a null document gives null; ``get_offset_ms``
    falls back to ``latestOffset`` when ``getOffset`` is null.
    """
    c = F.col(duration_json) if isinstance(duration_json, str) else duration_json
    d = F.from_json(c, DURATION_SCHEMA)
    return F.struct(
        d["triggerExecution"].alias("trigger_ms"),
        d["getBatch"].alias("get_batch_ms"),
        F.coalesce(d["getOffset"], d["latestOffset"]).alias("get_offset_ms"),
    )
