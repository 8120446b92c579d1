"""Streaming entry points: read a table under ``base_dir`` as a stream, run until caught up.

Each run keeps its checkpoint and outputs in a fresh folder under the
session's ``spark.checkpoint.dir`` (or in ``out_dir``; running again with the
same folder resumes from the checkpoint) and returns the current result read
back from the outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.operators.labels import process_labels
from telemetron.session import fresh_dir, qualified_path
from telemetron.sinks import  register_push_sink
from telemetron.sources.tables import read_table
from telemetron.streaming import alerts, jobs

GATEWAY = "gw.invalid:9091"


def _stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None) -> DataFrame:
    return read_table(spark, base_dir, name, streaming=True, max_files_per_trigger=max_files)


def progress_metrics_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    out = out_dir or fresh_dir(spark, "progress_metrics_stream")
    jobs.progress_metrics_stream(_stream(spark, base_dir, "progress", max_files), out)
    return jobs.finish_progress_metrics(spark, out)


def heartbeat_metrics_stream(spark: SparkSession, base_dir: str, off: list[tuple[str, str]] | None = None,
                             out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The nine metrics with query statistics switched off while an event's time lies in an interval of ``off``.

    Intervals are UTC and half-open.  Batches always count; the other metrics ignore events inside them.
    """
    out = out_dir or fresh_dir(spark, "heartbeat_metrics_stream")
    on = F.lit(True)
    for start, end in off or []:
        on = on & ~((F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp")))
    jobs.progress_metrics_stream(_stream(spark, base_dir, "progress", max_files), out, on)
    return jobs.finish_progress_metrics(spark, out)


def heartbeat_metrics_paused(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`heartbeat_metrics_stream` with statistics off from 4 to 5 March 2026."""
    return heartbeat_metrics_stream(spark, base_dir, [("2026-03-04 00:00:00", "2026-03-06 00:00:00")])


def progress_stream_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    out = out_dir or fresh_dir(spark, "progress_stream_job")
    jobs.progress_metrics_stream(_stream(spark, base_dir, "progress", max_files), out)
    return jobs.finish_progress_metrics(spark, out)


def progress_state_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the progress files that have landed into the kept metrics, twice: a run merges only what is new."""
    out = out_dir or fresh_dir(spark, "progress_state")
    for _ in range(2):
        jobs.progress_metrics_stream(_stream(spark, base_dir, "progress", None), out)
    return jobs.finish_progress_metrics(spark, out)


def registry_state_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the readings files that have landed into the current registry, twice: a run merges only what is new."""
    out = out_dir or fresh_dir(spark, "registry_state")
    for _ in range(2):
        jobs.registry_state_stream(_stream(spark, base_dir, "readings", None), out)
    return jobs.finish_registry_state(spark, out)


def periodic_report_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int | None = None,
                           period: str = "10 seconds", delay: str = "2 hours") -> DataFrame:
    out = out_dir or fresh_dir(spark, "periodic_report_stream")
    query = jobs.periodic_report_stream(_stream(spark, base_dir, "readings", max_files), out, period, delay)
    jobs.close_periodic_report(query, read_table(spark, base_dir, "readings"), out, period)
    return jobs.finish_periodic_report(spark, out)


def collect_samples_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int | None = None,
                           dedup_watermark: str | None = None) -> DataFrame:
    """Readings converted as they land; ``dedup_watermark`` bounds the copy-detection state."""
    out = out_dir or fresh_dir(spark, "collect_samples_stream")
    jobs.collect_samples_stream(_stream(spark, base_dir, "readings", max_files), out, dedup_watermark)
    return jobs.finish_collect_samples(spark, out)


def accumulate_counts_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    out = out_dir or fresh_dir(spark, "accumulate_counts_stream")
    jobs.accumulate_counts_stream(_stream(spark, base_dir, "observations", max_files), out)
    return jobs.finish_accumulate_counts(spark, out)


def snapshot_quantiles_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int | None = None,
                              accuracy: int = 10_000) -> DataFrame:
    """Quantile sketches per histogram and timer kept current; rank error at most 1/``accuracy``."""
    out = out_dir or fresh_dir(spark, "snapshot_quantiles_stream")
    jobs.snapshot_quantiles_stream(_stream(spark, base_dir, "observations", max_files), out, accuracy)
    return jobs.finish_snapshot_quantiles(spark, out)


def executor_labels_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    out = out_dir or fresh_dir(spark, "executor_labels_stream")
    jobs.executor_labels_stream(_stream(spark, base_dir, "readings", max_files), out)
    return jobs.finish_executor_labels(spark, out)


def read_progress_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    out = out_dir or fresh_dir(spark, "read_progress_stream")
    jobs.read_progress_stream(_stream(spark, base_dir, "progress_docs", max_files), out)
    return jobs.finish_read_progress(spark, out)


def merge_pushes_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    out = out_dir or fresh_dir(spark, "merge_pushes_stream")
    jobs.merge_pushes_stream(_stream(spark, base_dir, "jvm_samples", max_files), out)
    return jobs.finish_merge_pushes(spark, out)


def alert_stream_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Alerts on exported metrics, each reported when it fires and when it resolves; returns all up to the last reading."""
    out = out_dir or fresh_dir(spark, "alert_stream")
    alerts.alert_stream(_stream(spark, base_dir, "readings", max_files), out)
    return alerts.finish_alerts(spark, out)
