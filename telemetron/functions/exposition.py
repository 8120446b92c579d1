"""Text pieces of the Prometheus exposition format and of push-gateway URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_sample_value(value: Column | str) -> Column:
    """Sample value text: shortest round-trip decimal, ``NaN``, ``+Inf`` or ``-Inf``."""
    v = _col(value)
    return (
        F.when(F.isnan(v), F.lit("NaN"))
        .when(v == F.lit(float("inf")), F.lit("+Inf"))
        .when(v == F.lit(float("-inf")), F.lit("-Inf"))
        .otherwise(v.cast("string"))
    )


def escape_help(text: Column | str) -> Column:
    """Help text escaping: backslash as ``\\\\`` and newline as ``\\n``."""
    t = _col(text)
    return F.replace(F.replace(t, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def escape_label_value(text: Column | str) -> Column:
    """Label value escaping: backslash, double quote and newline."""
    t = escape_help(text)
    return F.replace(t, F.lit('"'), F.lit('\\"'))


def url_path_value(text: Column | str) -> Column:
    """Percent-encode a grouping-key value for a URL path segment.

    Every UTF-8 byte except ``A-Z a-z 0-9 . - * _`` becomes ``%XX`` in upper-case
    hex.  ``url_encode`` writes a space as ``+``; a literal ``+`` is already
    ``%2B``, so the remaining ``+`` signs are spaces.
    """
    return F.replace(F.url_encode(_col(text)), F.lit("+"), F.lit("%20"))
