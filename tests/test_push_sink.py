"""The push sink by name sends what the other exports render, in batches and streams."""

from __future__ import annotations

import pytest

from telemetron.operators import export, progress
from telemetron.operators.labels import process_labels
from telemetron.sources.tables import read_table
from telemetron.streaming import queries
from tests.conftest import assert_same_rows, spark_rows


def outbox(spark, folder):
    return sorted(r["value"] for r in spark.read.text(folder, wholetext=True).collect())


def test_requests_of_a_metrics_row_equal_grouped_ones(spark, sf_dir):
    events = read_table(spark, sf_dir, "progress")
    blocks = export.progress_exposition(events)
    assert_same_rows(export.progress_push_requests(events, "gw"), spark_rows(export.progress_requests_from(blocks, "gw")))
