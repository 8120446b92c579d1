"""The command-line entry point runs a query and writes its result."""

from __future__ import annotations

from telemetron.cli import _entry_points, main
from telemetron.session import fresh_dir


def test_every_entry_point_is_reachable():
    points = _entry_points()
    assert {"progress_metrics", "read_readings", "progress_metrics_stream", "registry_report_job"} <= set(points)


def test_cli_writes_result(spark, small_dir):
    out = fresh_dir(spark, "cli")
    assert main(["periodic_report", small_dir, out, "--period", "1 minute"]) == 0
    assert spark.read.parquet(out).count() > 0
