"""End-to-end jobs: read the tables, compute, write every output, return the main table.

Each job writes under ``out_dir`` (a fresh folder under the session's
checkpoint root when not given) and returns its main output read back from
storage, which also cuts the lineage of whatever runs on it next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetron import KEY
from telemetron.operators.backfill import history_blocks
from telemetron.operators.context import batch_context
from telemetron.operators.convert import QUANTILE_COLUMNS, TIMER_FACTOR, gauge_value, to_samples
from telemetron.operators.export import (
    exposition_blocks,
    exposition_texts,
    merge_pushes,
    progress_blocks,
    progress_requests_from,
    push_requests_from,
    push_url,
    requests_from_texts,
    standard_exposition_blocks,
)
from telemetron.operators.gateway import delete_requests, last_pushes, pushed_families, scraped_families
from telemetron.operators.labels import attach_labels, grouping_key_path, process_labels
from telemetron.operators.observations import accumulate_counts, fleet_latency, snapshot_quantiles
from telemetron.operators.offsets import offset_faults, source_offsets
from telemetron.operators.progress import fold_progress, progress_metrics, progress_samples
from telemetron.operators.reports import (
    current_report,
    latest_push,
    periodic_report,
    standard_push_labels,
)
from telemetron.operators.rollup import daily_rollup
from telemetron.operators.summaries import daily_latency, rolling_latency
from telemetron.operators.totals import application_totals
from telemetron.operators.usage import application_usage, query_capacity
from telemetron.session import fresh_dir, qualified_path
from telemetron.sinks.delivery import FileTransport, deliver
from telemetron.sinks.text_files import write_text_files
from telemetron.sources.progress_docs import TYPED_COLUMNS, parse_progress_docs
from telemetron.sources.tables import read_readings, read_table, table_path

DEFAULT_GATEWAY = "pushgateway.invalid:9091"

LABEL_COLUMNS = ["cluster_id", "driver", "instance", "job_id", "executor"]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or fresh_dir(spark, name)


def _labels(spark: SparkSession, base_dir: str, readings: DataFrame, out: str | None = None) -> DataFrame:
    """Labels of every process; staged under ``out`` when given, since jobs use them twice."""
    labels = process_labels(read_table(spark, base_dir, "processes"), read_table(spark, base_dir, "addresses"), readings)
    if out is None:
        return labels
    labels.write.mode("overwrite").parquet(f"{out}/labels")
    return spark.read.parquet(f"{out}/labels")


def registry_report_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        period: str = "10 seconds", gateway: str = DEFAULT_GATEWAY) -> DataFrame:
    """Every periodic report of every process as labelled samples, exposition text and push requests.

    Writes ``samples``, ``exposition`` (one text per grouping key and tick),
    ``requests`` (one push per grouping key and tick) and ``skipped`` (gauges that
    could not be converted: recorded, not failed).  Where processes share a
    grouping key and a family, the greatest process id's samples are sent, as
    the gateway would keep one of them only.
    """
    out = _out(spark, out_dir, "registry_report")
    readings = read_readings(spark, table_path(base_dir, "readings"))
    labels = _labels(spark, base_dir, readings, out)
    report = periodic_report(readings, period)
    samples = attach_labels(report, labels).select(
        "process_id", "tick", "raw_name", "kind", "sample_index", "family", "type", "name", "quantile", "value",
        *LABEL_COLUMNS,
    )
    samples.write.mode("overwrite").parquet(f"{out}/samples")
    written = spark.read.parquet(f"{out}/samples")

    # One push per grouping key and tick; its body is that report's exposition text.
    addressed = grouping_key_path(written).withColumn("url", push_url(gateway)).withColumn("help", F.lit(""))
    last = F.max("process_id").over(Window.partitionBy("url", "tick", "family"))
    texts = exposition_texts(
        addressed.withColumn("_last", last).where(F.col("process_id") == F.col("_last")), ["url", "tick"]
    )
    texts.select("url", "tick", F.lit("POST").alias("method"), F.col("text").alias("body"), "n_families").write.mode(
        "overwrite"
    ).parquet(f"{out}/requests")
    spark.read.parquet(f"{out}/requests").select("url", "tick", F.col("body").alias("text")).write.mode(
        "overwrite"
    ).parquet(f"{out}/exposition")
    skipped = readings.where((F.col("kind") == "gauge") & gauge_value().isNull()).select(
        "process_id", "seq", "raw_name", "gauge_type", "gauge_text", F.lit("skipped").alias("status")
    ).distinct()
    skipped.write.mode("overwrite").parquet(f"{out}/skipped")
    return written.select(
        "process_id", "tick", "raw_name", "kind", "family", "type", "name", "quantile", "value", *LABEL_COLUMNS
    )


def progress_metrics_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         gateway: str = DEFAULT_GATEWAY) -> DataFrame:
    """Nine typed samples per grouping key, with one exposition text and one push request per key."""
    out = _out(spark, out_dir, "progress_metrics")
    samples = progress_samples(progress_metrics(read_table(spark, base_dir, "progress")))
    samples.write.mode("overwrite").parquet(f"{out}/samples")
    written = spark.read.parquet(f"{out}/samples")
    blocks = progress_blocks(written)
    requests = progress_requests_from(blocks, gateway)
    requests.select(*KEY, F.col("body").alias("text")).write.mode("overwrite").parquet(f"{out}/exposition")
    requests.write.mode("overwrite").parquet(f"{out}/requests")
    return written.select(*KEY, "name", "type", "help", "value")


def progress_log_ingest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed progress rows from raw documents; non-reports go to ``quarantine`` with a reason."""
    out = _out(spark, out_dir, "progress_ingest")
    parsed = parse_progress_docs(read_table(spark, base_dir, "progress_docs"))
    parsed.write.mode("overwrite").parquet(f"{out}/parsed")
    staged = spark.read.parquet(f"{out}/parsed")
    staged.where(F.col("status") != "report").select(
        "doc_id", "path", F.col("status").alias("reason")
    ).write.mode("overwrite").parquet(f"{out}/quarantine")
    staged.where(F.col("status") == "report").select(*TYPED_COLUMNS).write.mode("overwrite").parquet(
        f"{out}/progress"
    )
    return spark.read.parquet(f"{out}/progress")


def progress_doc_metrics_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw documents to the nine metrics per grouping key; latest by (seq, doc_id)."""
    typed = progress_log_ingest_job(spark, base_dir, out_dir)
    events = typed.select(*KEY, "seq", "doc_id", "num_input_rows", "input_rows_per_second",
                          "processed_rows_per_second", "trigger_ms", "get_batch_ms", "get_offset_ms")
    return fold_progress(events, KEY, F.struct("seq", "doc_id"))


def on_demand_report_job(spark: SparkSession, base_dir: str, as_of: str | dt.datetime,
                         out_dir: str | None = None, gateway: str = DEFAULT_GATEWAY) -> DataFrame:
    """One report now per process: converted registry then its latest standard push, labelled.

    The registry part is computed once and staged; the report and the push
    bodies (``requests``, one per process) are both built from it.
    """
    out = _out(spark, out_dir, "on_demand_report")
    readings = read_readings(spark, table_path(base_dir, "readings"))
    labels = _labels(spark, base_dir, readings, out)
    current_report(readings, as_of).write.mode("overwrite").parquet(f"{out}/registry")
    registry_samples = spark.read.parquet(f"{out}/registry")
    push = latest_push(read_table(spark, base_dir, "jvm_samples"), as_of)
    registry = registry_samples.select(
        "process_id", F.lit("registry").alias("source"), "raw_name", "family", "type", "name",
        F.lit(None).cast("string").alias("labels"), "quantile", "value",
    )
    standard = push.select(
        "process_id", F.lit("standard").alias("source"), F.lit(None).cast("string").alias("raw_name"),
        "family", "type", "name", standard_push_labels().alias("labels"),
        F.lit(None).cast("string").alias("quantile"), "value",
    )
    report = attach_labels(registry.unionByName(standard), labels).select(
        "process_id", "source", "raw_name", "family", "type", "name", "labels", "quantile", "value", *LABEL_COLUMNS
    )
    report.write.mode("overwrite").parquet(f"{out}/report")
    blocks = standard_exposition_blocks(push).unionByName(
        exposition_blocks(registry_samples, ["process_id"]).select("process_id", "family", "block")
    )
    push_requests_from(blocks, labels, gateway, ["process_id"]).write.mode("overwrite").parquet(f"{out}/requests")
    return spark.read.parquet(f"{out}/report")


def observations_report_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registry values rebuilt from raw observations, exported as labelled samples per process."""
    out = _out(spark, out_dir, "observations_report")
    observations = read_table(spark, base_dir, "observations")
    readings = read_table(spark, base_dir, "readings")
    counts = accumulate_counts(observations).select(
        "process_id", "raw_name", "kind", F.col("count").cast("double").alias("v0"),
        *[F.lit(None).cast("double").alias(f"v{i}") for i in range(1, 7)],
    )
    quantiles = snapshot_quantiles(observations)
    factor = F.when(F.col("kind") == "timer", F.lit(TIMER_FACTOR)).otherwise(F.lit(1.0))
    summaries = quantiles.select(
        "process_id", "raw_name", "kind",
        *[(F.col(c) * factor).alias(f"v{i}") for i, c in enumerate(QUANTILE_COLUMNS)],
        F.col("count").cast("double").alias("v6"),
    )
    keep = ["process_id", "raw_name", "kind"]
    samples = to_samples(counts.unionByName(summaries), keep)
    labelled = attach_labels(samples, _labels(spark, base_dir, readings)).select(
        "process_id", "raw_name", "kind", "family", "type", "name", "quantile", "value", *LABEL_COLUMNS
    )
    labelled.write.mode("overwrite").parquet(f"{out}/samples")
    return spark.read.parquet(f"{out}/samples")


def gateway_state_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Push-gateway state per process after all additive pushes of standard JVM samples."""
    out = _out(spark, out_dir, "gateway_state")
    state = merge_pushes(
        read_table(spark, base_dir, "jvm_samples"),
        ["process_id", "family", "type", "help", "name", "label_name", "label_value", "value", "push_seq"],
    )
    state.write.mode("overwrite").parquet(f"{out}/state")
    return spark.read.parquet(f"{out}/state")


def delivery_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 gateway: str = DEFAULT_GATEWAY, transport=None) -> DataFrame:
    """Send every current registry push and every progress push; one status row per request.

    Without a transport, requests are dropped as files into ``outbox`` under
    the job folder (for a shipper to forward).  Failures are recorded, not
    retried, and the other requests go on.
    """
    out = _out(spark, out_dir, "delivery")
    readings = read_readings(spark, table_path(base_dir, "readings"))
    labels = _labels(spark, base_dir, readings, out)
    registry = requests_from_texts(
        exposition_texts(current_report(readings), ["process_id"]), labels, gateway, ["process_id"]
    ).select("url", "method", "body")
    progress = progress_requests_from(
        progress_blocks(progress_samples(progress_metrics(read_table(spark, base_dir, "progress")))), gateway
    ).select("url", "method", "body")
    requests = registry.unionByName(progress)
    statuses = deliver(requests, transport or FileTransport(qualified_path(spark, f"{out}/outbox")), key=["url"])
    statuses.write.mode("overwrite").parquet(f"{out}/statuses")
    return spark.read.parquet(f"{out}/statuses")


def gateway_scrape_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What a monitoring server scrapes once the whole fleet has pushed; the pushed families are in ``families``."""
    out = _out(spark, out_dir, "gateway_scrape")
    readings = read_readings(spark, table_path(base_dir, "readings"))
    labels = _labels(spark, base_dir, readings, out)
    jvm_samples, progress = read_table(spark, base_dir, "jvm_samples"), read_table(spark, base_dir, "progress")
    pushed_families(readings, jvm_samples, progress, labels).write.mode("overwrite").parquet(f"{out}/families")
    scraped_families(spark.read.parquet(f"{out}/families")).write.mode("overwrite").parquet(f"{out}/scrape")
    return spark.read.parquet(f"{out}/scrape")


def gateway_cleanup_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        gateway: str = DEFAULT_GATEWAY, silence: str = "24 hours") -> DataFrame:
    """Delete requests for grouping keys that nobody has pushed to for ``silence``; all keys are in ``pushes``."""
    out = _out(spark, out_dir, "gateway_cleanup")
    readings = read_readings(spark, table_path(base_dir, "readings"))
    jvm_samples, progress = read_table(spark, base_dir, "jvm_samples"), read_table(spark, base_dir, "progress")
    pushes = last_pushes(readings, jvm_samples, progress, _labels(spark, base_dir, readings))
    pushes.write.mode("overwrite").parquet(f"{out}/pushes")
    requests = delete_requests(spark.read.parquet(f"{out}/pushes"), gateway, silence)
    requests.write.mode("overwrite").parquet(f"{out}/requests")
    return spark.read.parquet(f"{out}/requests")


def registry_rollup_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        period: str = "10 seconds") -> DataFrame:
    """Daily history of every exported series, labelled, in a table with one folder per day."""
    out = _out(spark, out_dir, "registry_rollup")
    readings = read_readings(spark, table_path(base_dir, "readings"))
    history = attach_labels(daily_rollup(periodic_report(readings, period)), _labels(spark, base_dir, readings))
    history.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{out}/history")
    return spark.read.schema(history.schema).parquet(f"{out}/history").select(
        "process_id", "raw_name", "kind", "name", "quantile", "day", "samples", "min_value", "max_value", "avg_value",
        "last_value", "increase", *LABEL_COLUMNS,
    )


def offset_audit_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows that streaming queries skipped or read twice, per source partition.

    Sources whose offsets have another form are in ``set_aside``.
    """
    out = _out(spark, out_dir, "offset_audit")
    source_offsets(read_table(spark, base_dir, "progress")).write.mode("overwrite").parquet(f"{out}/offsets")
    offsets = spark.read.parquet(f"{out}/offsets")
    offsets.where(~F.col("readable")).select("driver", "seq", "source", "start_offset", "end_offset").distinct().write.mode(
        "overwrite"
    ).parquet(f"{out}/set_aside")
    offset_faults(offsets).write.mode("overwrite").parquet(f"{out}/audit")
    return spark.read.parquet(f"{out}/audit")


def fleet_latency_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily latency of each application over all its processes, from raw timer values."""
    out = _out(spark, out_dir, "fleet_latency")
    latency = fleet_latency(read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "processes"))
    latency.write.mode("overwrite").parquet(f"{out}/latency")
    return spark.read.parquet(f"{out}/latency")


def rolling_latency_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, days: int = 3) -> DataFrame:
    """Latency of applications and clusters over the last ``days`` days of each day, from daily ``summaries`` alone."""
    out = _out(spark, out_dir, "rolling_latency")
    summaries = daily_latency(read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "processes"))
    summaries.write.mode("overwrite").partitionBy("day").parquet(f"{out}/summaries")
    return rolling_latency(spark.read.schema(summaries.schema).parquet(f"{out}/summaries"), days)


def batch_context_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every streaming batch next to the state its driver was in when the batch began."""
    out = _out(spark, out_dir, "batch_context")
    readings = read_readings(spark, table_path(base_dir, "readings"))
    return batch_context(read_table(spark, base_dir, "progress"), readings, _labels(spark, base_dir, readings, out))


def application_totals_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly totals of every gauge and counter over each application's running processes."""
    out = _out(spark, out_dir, "application_totals")
    totals = application_totals(read_readings(spark, table_path(base_dir, "readings")), read_table(spark, base_dir, "processes"))
    totals.write.mode("overwrite").parquet(f"{out}/totals")
    return spark.read.parquet(f"{out}/totals")


def chargeback_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each application used per day, to share out a cluster's cost."""
    out = _out(spark, out_dir, "chargeback")
    application_usage(read_table(spark, base_dir, "jvm_samples"), read_table(spark, base_dir, "processes")).write.mode("overwrite").parquet(f"{out}/usage")
    return spark.read.parquet(f"{out}/usage")


def capacity_planning_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many rows a second each streaming query can take, and how close its busiest hour came to that."""
    out = _out(spark, out_dir, "capacity_planning")
    query_capacity(read_table(spark, base_dir, "progress")).write.mode("overwrite").parquet(f"{out}/capacity")
    return spark.read.parquet(f"{out}/capacity")


def history_backfill_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, period: str = "10 seconds") -> DataFrame:
    """The registry's exported history as text with timestamps: one file per process and day below ``texts``, and a table of its blocks."""
    out = _out(spark, out_dir, "history_backfill")
    readings = read_readings(spark, table_path(base_dir, "readings"))
    history_blocks(readings, _labels(spark, base_dir, readings, out), period).write.mode("overwrite").parquet(f"{out}/blocks")
    blocks = spark.read.parquet(f"{out}/blocks")
    write_text_files(blocks, "block", ["process_id", "day"], ["family"], f"{out}/texts")
    return blocks
