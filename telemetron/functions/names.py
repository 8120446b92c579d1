"""Metric-name rules: strip the YARN application prefix, sanitise, find the executor.

On YARN a registry name reads ``application_<id>.<executor>.<metric>``.  The
exporter drops the first two dotted parts so that one metric keeps one name
across applications and executors, and it takes the executor label from the
second part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

APP_PREFIX = "application"
"""Names that start with this text (case-sensitive) carry an application id."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_app_prefix(name: Column | str, prefix: str = APP_PREFIX) -> Column:
    """Drop everything through the second dot of names starting with ``prefix``.

    Names with fewer than two dots, and other id forms such as ``app-...`` or
    ``local-...``, are returned unchanged.
    """
    pattern = "^" + _regex_literal(prefix) + r"[^.]*\.[^.]*\."
    return F.regexp_replace(_col(name), pattern, "")


def sanitize_metric_name(name: Column | str, prefix: str = APP_PREFIX) -> Column:
    """A valid lower-case exposition metric name.

    After prefix stripping, every code point outside ``[a-zA-Z0-9:_]`` becomes
    one ``_`` (runs are not collapsed, leading digits stay), then ASCII letters
    are lower-cased.  The result has the stripped name's length in code points.
    """
    return F.lower(F.regexp_replace(strip_app_prefix(name, prefix), "[^a-zA-Z0-9:_]", "_"))


def executor_id(name: Column | str, prefix: str = APP_PREFIX) -> Column:
    """The second dotted part of a name starting with ``prefix``, else null.

    Kept as text: it is ``driver`` or a number.  An empty part (a name ending
    in its first dot) or a name without a dot gives null.
    """
    pattern = "^" + _regex_literal(prefix) + r"[^.]*\.([^.]*)"
    part = F.regexp_extract(_col(name), pattern, 1)
    return F.when(part != "", part)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in text)
