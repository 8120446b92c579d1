"""Scalar ``Column -> Column`` rules, all built from JVM-side Spark functions."""

from telemetron.functions.durations import parse_durations
from telemetron.functions.exposition import (
    escape_help,
    escape_label_value,
    format_sample_value,
    url_path_value,
)
from telemetron.functions.names import (
    APP_PREFIX,
    executor_id,
    sanitize_metric_name,
    strip_app_prefix,
)
from telemetron.functions.network import is_site_local
from telemetron.functions.ticks import period_micros, tick_start

__all__ = [
    "APP_PREFIX",
    "escape_help",
    "escape_label_value",
    "executor_id",
    "format_sample_value",
    "is_site_local",
    "parse_durations",
    "period_micros",
    "sanitize_metric_name",
    "strip_app_prefix",
    "tick_start",
    "url_path_value",
]
