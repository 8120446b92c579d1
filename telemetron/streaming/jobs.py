"""Streaming jobs over telemetry tables read as streams.

Each job takes a streaming DataFrame and a folder; it keeps its checkpoint and
outputs there.  ``finish_*`` helpers return the current result: of an aggregation
from its state store, else from the outputs.  What an aggregation writes after each
micro-batch are the changed keys, for whoever follows the changes.  Stateful steps use Spark's state store: streaming aggregations for
folds that merge (sums, latest-by-seq, sketches) and ``dropDuplicates`` for
exactly-once conversion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from telemetron import KEY
from telemetron.functions.names import APP_PREFIX, executor_id
from telemetron.functions.ticks import period_micros, tick_start
from telemetron.operators.convert import (
    SAMPLE_COLUMNS,
    SLOT_COLUMNS,
    to_samples,
    with_slots,
)
from telemetron.operators.export import exposition_texts, progress_blocks, progress_requests, progress_requests_from, requests_from_texts
from telemetron.operators.observations import GROUP
from telemetron.operators.progress import METRIC_COLUMNS, fold_aggregates, progress_events, progress_samples
from telemetron.operators.reports import READING_COLUMNS, REPORT_COLUMNS, periodic_report
from telemetron.operators.sketches import sketch_quantiles, sketch_size
from telemetron.schemas import READINGS
from telemetron.sinks.delivery import deliver
from telemetron.sources.progress_docs import TYPED_COLUMNS, parse_progress_docs
from telemetron.streaming.sinks import epoch_writer, run_until_caught_up, write_epoch
from telemetron.streaming.state import current_state, kept_latest


def _writer(df: DataFrame, out_dir: str, mode: str):
    return df.writeStream.outputMode(mode).option("checkpointLocation", f"{out_dir}/checkpoint")


# -- progress ------------------------------------------------------------------


def progress_metrics_stream(progress: DataFrame, out_dir: str, stats_enabled: bool | Column = True):
    """Keep the nine metrics per grouping key current; each micro-batch emits the changed keys.

    The fold is order-independent (sums and latest-by-seq), so the state store
    holds one small row per key and any split or order of input files gives
    the same result.  ``stats_enabled`` (a literal or a column of the event's
    ``ts``) switches query statistics off: then only the batch counter moves.
    """
    metrics = progress_events(progress).groupBy(*KEY).agg(*fold_aggregates(stats_enabled=stats_enabled))
    return run_until_caught_up(
        _writer(metrics, out_dir, "update").foreachBatch(epoch_writer(f"{out_dir}/metrics"))
    )


_FOLD_STATE = ", ".join([
    "batches_total bigint, input_rows_total bigint, completed_non_empty_jobs bigint",
    *[kept_latest(c, "double" if c.endswith("per_second") else "bigint") for c in METRIC_COLUMNS[3:]],
])


def finish_progress_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    state = current_state(spark, f"{out_dir}/checkpoint", _FOLD_STATE)
    return state.select(*KEY, *METRIC_COLUMNS).fillna(0, METRIC_COLUMNS)


def progress_exposition_stream(progress: DataFrame, out_dir: str, host: str, transport,
                               stats_enabled: bool | Column = True):
    """Render and push fresh exposition text for every key whose metrics changed in a micro-batch.

    Each micro-batch writes its blocks and one delivery status per pushed key;
    a failed push is recorded and the stream goes on.  ``stats_enabled`` as in
    :func:`progress_metrics_stream`.
    """
    metrics = progress_events(progress).groupBy(*KEY).agg(*fold_aggregates(stats_enabled=stats_enabled))

    def run(batch: DataFrame, epoch_id: int) -> None:
        blocks = progress_blocks(progress_samples(batch)).persist()
        try:
            write_epoch(blocks, f"{out_dir}/blocks", epoch_id)
            requests = progress_requests_from(blocks, host)
            write_epoch(deliver(requests, transport, key=["url"]), f"{out_dir}/deliveries", epoch_id)
        finally:
            blocks.unpersist()

    return run_until_caught_up(_writer(metrics, out_dir, "update").foreachBatch(run))


def finish_progress_exposition(spark: SparkSession, out_dir: str) -> DataFrame:
    return progress_blocks(progress_samples(finish_progress_metrics(spark, out_dir)))


def progress_push_stream(progress: DataFrame, out_dir: str, host: str, sink: str):
    """Push a grouping key's nine metrics whenever they change, through the format ``sink``; nothing else is written.

    ``sink`` takes requests, as does the one that ``telemetron.sinks.register_push_sink`` makes.  Spark lets such
    sinks append only, so each micro-batch's changes are written to it as a batch.
    """
    metrics = progress_events(progress).groupBy(*KEY).agg(*fold_aggregates())

    def run(batch: DataFrame, epoch_id: int) -> None:
        batch.write.format(sink).mode("append").save()

    return run_until_caught_up(_writer(progress_requests(metrics, host), out_dir, "update").foreachBatch(run))


# -- registry readings -----------------------------------------------------------


def collect_samples_stream(readings: DataFrame, out_dir: str, dedup_watermark: str | None = None):
    """Convert readings as they arrive; a re-delivered reading is converted once.

    Copies are removed with ``dropDuplicates`` on ``(process_id, seq)`` in the
    state store, across micro-batches and restarts.  With ``dedup_watermark``
    the state is bounded, but readings later than that behind the newest one are
    dropped, copies or not: set it only where arrival delays are known.
    """
    keep = ["process_id", "seq", "raw_name", "kind"]
    df = readings.select(*keep, "ts", "gauge_type", "gauge_text", "count", "p50", "p75", "p95", "p98", "p99", "p999")
    if dedup_watermark:
        unique = df.withWatermark("ts", dedup_watermark).dropDuplicatesWithinWatermark(["process_id", "seq"])
    else:
        unique = df.dropDuplicates(["process_id", "seq"])
    samples = to_samples(with_slots(unique, keep), keep).select(*SAMPLE_COLUMNS)
    return run_until_caught_up(_writer(samples, out_dir, "append").format("parquet").option("path", f"{out_dir}/samples"))


def finish_collect_samples(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/samples")


def periodic_report_stream(readings: DataFrame, out_dir: str, period: str = "10 seconds",
                           delay: str = "2 hours"):
    """Periodic reports with bounded state: each tick is written once the watermark passes it.

    State holds the open ticks only: the latest slot values per process,
    metric and tick, aggregated as readings arrive.
    """
    report = _report_stream(readings, period, delay)
    return run_until_caught_up(_writer(report, out_dir, "append").format("parquet").option("path", f"{out_dir}/report"))


def _open_since(query, period: str, wait: str | None = None) -> Column | None:
    """Start of the latest tick that the stream's last watermark has finished; None when no watermark is known.

    ``wait`` is how long the stream holds a tick after its end.
    """
    progress = (query.lastProgress if query is not None else None) or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return None
    watermark = dt.datetime.fromisoformat(mark.replace("Z", "+00:00"))
    held = period_micros(period) + (period_micros(wait) if wait else 0)
    return F.timestamp_micros(F.lit(int(watermark.timestamp() * 1_000_000) - held))


def open_readings(query, readings: DataFrame, period: str, wait: str | None = None) -> DataFrame:
    """Rows of ``readings`` in ticks the stream may not have finished: those ending after its last watermark.

    Without a known watermark (no progress yet in this run) every row counts as open.
    """
    since = _open_since(query, period, wait)
    if since is None:
        return readings
    return readings.where(F.col("ts") > since).where(tick_start("ts", period) > since)  # the first prunes files


def close_periodic_report(query, readings: DataFrame, out_dir: str, period: str = "10 seconds") -> None:
    """At the end of a bounded input, write the ticks still open behind the watermark.

    ``readings`` is the same input read as a batch.  Groups the stream has
    already written are skipped, so every tick is written once.
    """
    group = ["process_id", "tick", "raw_name", "kind"]
    written = readings.sparkSession.read.parquet(f"{out_dir}/report").select(*group)
    since = _open_since(query, period)
    written = written if since is None else written.where(F.col("tick") > since)
    periodic_report(open_readings(query, readings, period), period).join(written, group, "left_anti").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/closing")


def finish_periodic_report(spark: SparkSession, out_dir: str) -> DataFrame:
    streamed = spark.read.parquet(f"{out_dir}/report")
    closing = spark.read.parquet(f"{out_dir}/closing")
    return streamed.unionByName(closing).select(*REPORT_COLUMNS)


def _report_stream(readings: DataFrame, period: str, delay: str) -> DataFrame:
    seconds = period_micros(period) / 1_000_000
    keep = ["process_id", "raw_name", "kind"]
    slotted = with_slots(readings.withWatermark("ts", delay), keep + ["ts", "seq"])
    latest = slotted.groupBy(F.window("ts", f"{seconds} seconds").alias("w"), *keep).agg(
        F.max("seq").alias("seq"), *[F.max_by(c, "seq").alias(c) for c in SLOT_COLUMNS]
    )
    ticked = latest.select(F.col("w.start").alias("tick"), *keep, "seq", *SLOT_COLUMNS)
    return to_samples(ticked, ["process_id", "tick", "raw_name", "kind"]).select(*REPORT_COLUMNS)


def _push_reports(report: DataFrame, labels: DataFrame, host: str, transport, out_dir: str, part: str) -> None:
    """Push requests (one per process and tick) for finished reports, delivered in tick order."""
    texts = exposition_texts(report.withColumn("help", F.lit("")), ["process_id", "tick"])
    requests = f"{out_dir}/requests/{part}"
    requests_from_texts(texts, labels, host, ["process_id", "tick"]).write.mode("overwrite").option("compression", "zstd").parquet(requests)
    deliver(report.sparkSession.read.parquet(requests), transport, key=["url"], order=["tick"]).write.mode("overwrite").parquet(
        f"{out_dir}/deliveries/{part}"
    )


def registry_push_stream(readings: DataFrame, labels: DataFrame, out_dir: str, host: str, transport,
                         period: str = "10 seconds", delay: str = "2 hours"):
    """Push every finished periodic report of every process as readings stream in.

    Ticks finish when the watermark passes them; each micro-batch turns its
    finished reports into labelled push requests (one per process and tick),
    writes them and delivers them, a process's ticks in order.  ``labels`` is a
    static table (one row per process).  A failed push is recorded and the
    stream goes on.
    """
    report = _report_stream(readings, period, delay)

    def run(batch: DataFrame, epoch_id: int) -> None:
        _push_reports(batch, labels, host, transport, out_dir, f"epoch={epoch_id}")

    return run_until_caught_up(_writer(report, out_dir, "append").foreachBatch(run))


def close_registry_push(query, readings: DataFrame, labels: DataFrame, out_dir: str, host: str, transport,
                        period: str = "10 seconds") -> None:
    """At the end of a bounded input, push the reports of ticks still open behind the watermark.

    Only ticks that the stream itself has pushed are skipped: what an earlier closing pushed is
    replaced as a whole, so resuming never loses a request.
    """
    report = periodic_report(open_readings(query, readings, period), period)
    try:  # a stream that pushed nothing yet leaves no requests folder
        pushed = (
            readings.sparkSession.read.parquet(f"{out_dir}/requests")
            .where(F.col("epoch").cast("string") != "closing")
            .select("process_id", "tick")
            .distinct()
        )
        report = report.join(pushed, ["process_id", "tick"], "left_anti")
    except AnalysisException:
        pass
    _push_reports(report, labels, host, transport, out_dir, "epoch=closing")


def finish_registry_push(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/requests").drop("epoch")


def executor_labels_stream(readings: DataFrame, out_dir: str, prefix: str = APP_PREFIX):
    """First-wins executor labels as gauges register; a lower seq arriving later still wins."""
    labels = (
        readings.where((F.col("kind") == "gauge") & F.col("raw_name").startswith(prefix))
        .select("process_id", "seq", executor_id("raw_name", prefix).alias("executor"))
        .where(F.col("executor").isNotNull())
        .groupBy("process_id")
        .agg(F.min_by("executor", "seq").alias("executor"))
    )
    return run_until_caught_up(_writer(labels, out_dir, "update").foreachBatch(epoch_writer(f"{out_dir}/labels")))


def finish_executor_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_state(spark, f"{out_dir}/checkpoint", kept_latest("executor", "string")).drop("executor_seq")


# -- the current registry ----------------------------------------------------------


_REGISTRY_KEY = ["process_id", "raw_name", "kind"]


def registry_state_stream(readings: DataFrame, out_dir: str):
    """Keep the latest reading of every metric; a reading that comes late or again changes nothing."""
    values = F.struct(*[c for c in READING_COLUMNS if c not in _REGISTRY_KEY])
    latest_reading = readings.groupBy(*_REGISTRY_KEY).agg(F.max_by(values, "seq").alias("reading")).select(*_REGISTRY_KEY, "reading.*")
    return run_until_caught_up(_writer(latest_reading, out_dir, "update").foreachBatch(epoch_writer(f"{out_dir}/changed")))


def finish_registry_state(spark: SparkSession, out_dir: str) -> DataFrame:
    fields = [f"{f.name}: {f.dataType.simpleString()}" for f in READINGS if f.name not in _REGISTRY_KEY]
    values = kept_latest("reading", f"struct<{', '.join(fields)}>")
    return current_state(spark, f"{out_dir}/checkpoint", values).select(*_REGISTRY_KEY, "reading.*").select(*READING_COLUMNS)


# -- observations ---------------------------------------------------------------


def _unique_observations(observations: DataFrame, kinds: list[str]) -> DataFrame:
    return (
        observations.where(F.col("kind").isin(*kinds) & F.col("value").isNotNull())
        .select("process_id", "seq", "raw_name", "kind", "value")
        .dropDuplicates(["process_id", "seq"])
    )


def accumulate_counts_stream(observations: DataFrame, out_dir: str):
    """Running counter and meter counts; copies count once even across micro-batches."""
    counts = _unique_observations(observations, ["counter", "meter"]).groupBy(*GROUP).agg(
        F.sum("value").cast("bigint").alias("count"), F.count(F.lit(1)).alias("n_updates")
    )
    return run_until_caught_up(_writer(counts, out_dir, "update").foreachBatch(epoch_writer(f"{out_dir}/counts")))


def finish_accumulate_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_state(spark, f"{out_dir}/checkpoint", "count bigint, n_updates bigint")


def snapshot_quantiles_stream(observations: DataFrame, out_dir: str, accuracy: int = 10_000):
    """Quantile sketches and exact counts per histogram and timer, kept in the state store.

    The rank of a quantile is off by at most 1/``accuracy`` of the count, at 99 % confidence.
    """
    sketch = F.kll_sketch_agg_bigint("value", F.lit(sketch_size(accuracy)))
    agg = _unique_observations(observations, ["histogram", "timer"]).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("count"), sketch.alias("sketch")
    )
    out = agg.select(*GROUP, "count", *sketch_quantiles("sketch"))
    return run_until_caught_up(_writer(out, out_dir, "update").foreachBatch(epoch_writer(f"{out_dir}/quantiles")))


def finish_snapshot_quantiles(spark: SparkSession, out_dir: str) -> DataFrame:
    state = current_state(spark, f"{out_dir}/checkpoint", "count bigint, sketch binary")
    return state.select(*GROUP, "count", *sketch_quantiles("sketch"))


# -- progress documents -----------------------------------------------------------


def read_progress_stream(docs: DataFrame, out_dir: str):
    """Parse documents as they land: typed rows and quarantined documents, per micro-batch."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        parsed = parse_progress_docs(batch).persist()
        try:
            write_epoch(parsed.where(F.col("status") == "report").select(*TYPED_COLUMNS),
                        f"{out_dir}/progress", epoch_id)
            write_epoch(parsed.where(F.col("status") != "report")
                        .select("doc_id", "path", F.col("status").alias("reason")),
                        f"{out_dir}/quarantine", epoch_id)
        finally:
            parsed.unpersist()

    return run_until_caught_up(_writer(docs, out_dir, "append").foreachBatch(run))


def finish_read_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/progress").drop("epoch")


def finish_progress_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine").drop("epoch")


# -- standard pushes ---------------------------------------------------------------

_STANDARD_SAMPLE = ["process_id", "family", "name", "label_value"]


def merge_pushes_stream(jvm_samples: DataFrame, out_dir: str):
    """Current gateway state as pushes stream in; an older push arriving late changes nothing.

    State is one row per sample, its value in the latest push that has it.
    """
    merged = jvm_samples.groupBy(*_STANDARD_SAMPLE).agg(
        F.max_by("value", "push_seq").alias("value"), F.max("push_seq").alias("push_seq")
    )
    return run_until_caught_up(_writer(merged, out_dir, "update").foreachBatch(epoch_writer(f"{out_dir}/changed")))


def finish_merge_pushes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Of each family the samples of its latest push; those that push lacks are gone."""
    samples = current_state(spark, f"{out_dir}/checkpoint", kept_latest("value", "double") + ", push_seq bigint").drop("value_seq")
    latest = samples.groupBy("process_id", "family").agg(F.max("push_seq").alias("push_seq"))
    return samples.join(latest, ["process_id", "family", "push_seq"], "left_semi").select(
        *_STANDARD_SAMPLE, "value", "push_seq"
    )
