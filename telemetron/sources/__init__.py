"""Readers for the telemetry tables and raw progress documents."""

from telemetron.sources.progress_docs import parse_progress_docs, progress_docs_quarantine, read_progress
from telemetron.sources.tables import read_readings, read_table

__all__ = [
    "parse_progress_docs",
    "progress_docs_quarantine",
    "read_progress",
    "read_readings",
    "read_table",
]
