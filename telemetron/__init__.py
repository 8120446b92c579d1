"""Fleet telemetry analytics for Spark applications, built on PySpark.

The package turns tables and streams of Spark metric readings and Structured
Streaming progress reports into Prometheus-style samples, progress roll-ups,
periodic reports and push requests.  Every operator is a plain function:
``Column -> Column`` for scalar rules and ``DataFrame -> DataFrame`` for the
rest, so the same code runs in batch jobs and, where Spark allows, in streams.
"""

KEY = ["cluster_id", "driver", "instance", "job_id"]
"""Grouping key of a progress report: the labels the exporter pushes under."""

__all__ = ["KEY"]
