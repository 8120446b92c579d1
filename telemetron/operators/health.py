"""Health views over the exported telemetry.

* ``gateway_staleness`` -- a push gateway keeps the last value of every family
  a process ever pushed.  When a process stops sending a family, the gateway
  goes on serving the old samples; this lists how far each family lags its
  process's latest push.
* ``progress_falling_behind`` -- a streaming query whose processing rate stays
  below its input rate accumulates a backlog; this counts such batches per
  query.

Both are single hash aggregations (plus a join of two per-process or per-key
aggregates), so they combine map-side and need no ordering of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetron import KEY
from telemetron.operators.history import DEFAULT_CHUNK_ROWS, assign_chunks
from telemetron.operators.progress import progress_events


def gateway_staleness(jvm_samples: DataFrame) -> DataFrame:
    """Per process and family: its last push, the process's last push, and how stale the family is.

    ``stale`` is true when the process's latest push lacks the family;
    ``stale_seconds`` is the time between the family's last push and the
    process's last push (0 when current).
    """
    families = jvm_samples.groupBy("process_id", "family").agg(
        F.max("push_seq").alias("last_push_seq"), F.max_by("ts", "push_seq").alias("last_pushed_at")
    )
    processes = jvm_samples.groupBy("process_id").agg(
        F.max("push_seq").alias("process_push_seq"), F.max_by("ts", "push_seq").alias("process_pushed_at")
    )
    return families.join(processes, "process_id").select(
        "process_id",
        "family",
        "last_push_seq",
        "last_pushed_at",
        "process_push_seq",
        "process_pushed_at",
        (F.col("last_push_seq") < F.col("process_push_seq")).alias("stale"),
        ((F.unix_micros("process_pushed_at") - F.unix_micros("last_pushed_at")) / F.lit(1e6)).alias("stale_seconds"),
    )


def progress_falling_behind(progress: DataFrame) -> DataFrame:
    """Per grouping key and query: batches whose input rate exceeded their processing rate.

    Only batches with both rates known (not NaN) are compared; an event delivered twice counts once.
    ``worst_ratio`` is the largest input/processing ratio among them (where
    processing is above 0); ``last_behind_seq`` the latest such batch.
    """
    ev = progress_events(progress, ["query_id"]).select(
        *KEY, "query_id", "seq", "input_rows_per_second", "processed_rows_per_second"
    ).distinct()
    i, o = F.col("input_rows_per_second"), F.col("processed_rows_per_second")
    behind = ~F.isnan(i) & ~F.isnan(o) & (i > o)
    return ev.groupBy(*KEY, "query_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(behind).alias("batches_behind"),
        (F.count_if(behind) / F.count(F.lit(1))).alias("behind_share"),
        F.max(F.when(behind & (o > 0), i / o)).alias("worst_ratio"),
        F.max(F.when(behind, F.col("seq"))).alias("last_behind_seq"),
    )


def counter_resets(readings: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Per counter or meter series: readings, decreases against the previous arrival, last decrease.

    A decrease is a reading whose count is below the count of the series'
    previous reading by ``seq`` (copies count once; null counts are skipped).
    Counters may go down by design, meters only on restart, so decreases
    separate the two.  "Previous" is found without one window per series: all
    rows are cut into chunks of equal size, each chunk's last count is carried to the
    next chunk, and ``lag`` runs inside chunks only.
    """
    series = F.struct("process_id", "raw_name", "kind").alias("series")
    rows = (
        readings.where(F.col("kind").isin("counter", "meter") & F.col("count").isNotNull())
        .select("process_id", "raw_name", "kind", "seq", "count")
        .distinct()
        .select(series, "seq", "count")
    )
    rows = assign_chunks(rows, "series", "seq", chunk_rows or DEFAULT_CHUNK_ROWS)
    lasts = rows.groupBy("series", "chunk").agg(F.max_by("count", "seq").alias("last_count"))
    before = Window.partitionBy("series").orderBy("chunk")
    carried = lasts.select("series", "chunk", F.lag("last_count").over(before).alias("carried"))
    inside = Window.partitionBy("series", "chunk").orderBy("seq")
    prev = rows.join(carried, ["series", "chunk"]).withColumn(
        "prev", F.coalesce(F.lag("count").over(inside), F.col("carried"))
    )
    down = F.col("count") < F.col("prev")
    return prev.groupBy("series").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(down).alias("n_decreases"),
        F.max(F.when(down, F.col("seq"))).alias("last_decrease_seq"),
    ).select("series.process_id", "series.raw_name", "series.kind", "n_readings", "n_decreases", "last_decrease_seq")


APP_PROCESS = r"^(.+)\.(driver|[0-9]+)$"
"""A process id ``<application id>.<executor>`` where the executor is ``driver`` or a number."""


def application_id(process_id):
    """The application part of a process id; ids without an executor suffix are their own application."""
    app = F.regexp_extract(process_id, APP_PROCESS, 1)
    return F.when(app != "", app).otherwise(process_id)


def executor_churn(processes: DataFrame, readings: DataFrame) -> DataFrame:
    """Per application: how many processes, executors and drivers it ran, when they started, and
    the span of their readings, with the processes that never reported.

    Readings reduce to one row per process (a hash aggregate) before the
    join, so a process with many readings costs one row.
    """
    seen = readings.groupBy("process_id").agg(
        F.min("ts").alias("first_reading_at"), F.max("ts").alias("last_reading_at")
    )
    suffix = F.regexp_extract("process_id", APP_PROCESS, 2)
    per_process = processes.select("process_id", "started_at").join(seen, "process_id", "left")
    return per_process.groupBy(application_id(F.col("process_id")).alias("app_id")).agg(
        F.count(F.lit(1)).alias("processes"),
        F.count_if(suffix.rlike("^[0-9]+$")).alias("executors"),
        F.count_if(suffix == "driver").alias("drivers"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        F.min("first_reading_at").alias("first_reading_at"),
        F.max("last_reading_at").alias("last_reading_at"),
        F.count_if(F.col("first_reading_at").isNull()).alias("silent_processes"),
    )
