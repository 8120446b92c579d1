"""Streaming-progress roll-ups: the nine metrics the progress listener exports.

Each progress event (one micro-batch of one streaming query) folds into three
counters and six gauges per grouping key:

* ``batches_total``             -- events, empty or not
* ``input_rows_total``          -- sum of input rows
* ``completed_non_empty_jobs``  -- events with more than zero rows
* ``num_input_rows_for_job``, ``input_rows_per_second``, ``processed_rows_per_second``
                                -- values of the latest event (a missing rate is NaN)
* ``query_duration_ms``, ``query_duration_get_batch_ms``, ``query_duration_get_offset_ms``
                                -- latest *present* trigger, get-batch and get-offset
                                   durations; 0 when never reported

"Latest" is arrival order (``seq``), never event time.  Every fold is a single
``groupBy().agg()`` whose functions all combine map-side, so a hot application
is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron import KEY
from telemetron.functions.durations import parse_durations
from telemetron.functions.ticks import tick_start

METRIC_PREFIX = "spark_structured_streaming_"

# The nine exported metrics in the listener's declaration order, with their
# types and fixed help texts.
PROGRESS_METRICS = [
    ("batches_total", "COUNTER", "Total number of batches."),
    ("completed_non_empty_jobs", "COUNTER", "Total number of non-zero jobs."),
    ("input_rows_total", "COUNTER", "Total number of input events."),
    ("num_input_rows_for_job", "GAUGE", "Input rows fetched per job"),
    ("input_rows_per_second", "GAUGE", "Input rows fetched per second"),
    ("processed_rows_per_second", "GAUGE", "Rows processed per second"),
    ("query_duration_ms", "GAUGE", "Total duration."),
    ("query_duration_get_batch_ms", "GAUGE", "Duration to get batch in ms."),
    ("query_duration_get_offset_ms", "GAUGE", "Duration to get offset in ms."),
]

METRIC_COLUMNS = [
    "batches_total", "input_rows_total", "completed_non_empty_jobs",
    "num_input_rows_for_job", "input_rows_per_second", "processed_rows_per_second",
    "query_duration_ms", "query_duration_get_batch_ms", "query_duration_get_offset_ms",
]

DURATION_COLUMNS = ["trigger_ms", "get_batch_ms", "get_offset_ms"]
_DURATION_METRICS = dict(zip(DURATION_COLUMNS, METRIC_COLUMNS[6:]))

NAN = float("nan")


def progress_events(progress: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Typed fold inputs: key, order columns, rows, rates (null as NaN) and durations."""
    d = parse_durations("duration_ms")
    return progress.select(
        *KEY,
        *(extra or []),
        "seq",
        "ts",
        "num_input_rows",
        F.coalesce("input_rows_per_second", F.lit(NAN)).alias("input_rows_per_second"),
        F.coalesce("processed_rows_per_second", F.lit(NAN)).alias("processed_rows_per_second"),
        d["trigger_ms"].alias("trigger_ms"),
        d["get_batch_ms"].alias("get_batch_ms"),
        d["get_offset_ms"].alias("get_offset_ms"),
    )


def stage_durations(progress: DataFrame) -> DataFrame:
    """Trigger, get-batch and get-offset durations per distinct (driver, seq) event."""
    d = parse_durations("duration_ms")
    return (
        progress.select("driver", "seq", "duration_ms").distinct()
        .select("driver", "seq", d["trigger_ms"].alias("trigger_ms"),
                d["get_batch_ms"].alias("get_batch_ms"), d["get_offset_ms"].alias("get_offset_ms"))
    )


def fold_aggregates(order: Column | str = "seq", stats_enabled: bool | Column = True) -> list[Column]:
    """The nine aggregate columns over typed events, latest by ``order``.

    ``stats_enabled`` (a literal or a per-event boolean column) masks every
    input but the batch counter, so with statistics off the other eight keep
    their initial value 0.
    """
    o = F.col(order) if isinstance(order, str) else order
    on = F.lit(stats_enabled) if isinstance(stats_enabled, bool) else stats_enabled
    rows = F.when(on, F.col("num_input_rows"))
    live = F.when(on, o)
    aggs = [
        F.count(F.lit(1)).alias("batches_total"),
        F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias("input_rows_total"),
        F.count_if(on & (F.col("num_input_rows") > 0)).alias("completed_non_empty_jobs"),
        F.coalesce(F.max_by("num_input_rows", live), F.lit(0)).cast("bigint").alias("num_input_rows_for_job"),
        F.coalesce(F.max_by("input_rows_per_second", live), F.lit(0.0)).alias("input_rows_per_second"),
        F.coalesce(F.max_by("processed_rows_per_second", live), F.lit(0.0)).alias("processed_rows_per_second"),
    ]
    for col, metric in _DURATION_METRICS.items():
        present = F.when(on & F.col(col).isNotNull(), o)
        aggs.append(F.coalesce(F.max_by(col, present), F.lit(0)).cast("bigint").alias(metric))
    return aggs


def fold_progress(events: DataFrame, keys: list[str], order: Column | str = "seq",
                  stats_enabled: bool | Column = True) -> DataFrame:
    """Group typed events by ``keys`` and fold them into the nine metrics."""
    return events.groupBy(*keys).agg(*fold_aggregates(order, stats_enabled))


def progress_metrics(progress: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The nine metrics per grouping key over all events; repeats count again."""
    keys = list(keys or KEY)
    extra = [k for k in keys if k not in KEY]
    return fold_progress(progress_events(progress, extra), keys)


def progress_metrics_by_query(progress: DataFrame) -> DataFrame:
    """The nine metrics per grouping key and streaming query id."""
    return progress_metrics(progress, KEY + ["query_id"])


FOLD_INPUTS = KEY + ["seq", "ts", "num_input_rows", "input_rows_per_second", "processed_rows_per_second",
                     "duration_ms"]


def progress_metrics_dedup(progress: DataFrame) -> DataFrame:
    """The nine metrics after keeping one copy of each (driver, seq) event.

    Copies agree on every column, so a ``distinct`` over just the fold's
    inputs removes them without shuffling the large source and state JSON.
    """
    return progress_metrics(progress.select(*FOLD_INPUTS).distinct())


def progress_metrics_by_time(progress: DataFrame) -> DataFrame:
    """The nine metrics when arrival order is unknown: latest by (ts, query_id, batch_id).

    A struct ordering makes this a sort-based aggregate; it still combines
    map-side before the shuffle.
    """
    events = progress_events(progress, ["query_id", "batch_id"])
    order = F.struct("ts", "query_id", "batch_id")
    return fold_progress(events, KEY, order)


def heartbeat_metrics(progress: DataFrame, stats_enabled: bool | Column = True) -> DataFrame:
    """The nine metrics when statistics may be off: then only ``batches_total`` moves."""
    return fold_progress(progress_events(progress), KEY, "seq", stats_enabled)


def progress_samples(metrics: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Nine typed, named samples per grouping key, with the fixed help texts."""
    keys = list(keys or KEY)
    entries = F.array(*[
        F.struct(
            F.lit(METRIC_PREFIX + metric).alias("name"),
            F.lit(mtype).alias("type"),
            F.lit(help_text).alias("help"),
            F.col(metric).cast("double").alias("value"),
        )
        for metric, mtype, help_text in PROGRESS_METRICS
    ])
    return metrics.select(*keys, F.inline(entries))


def progress_hourly_totals(progress: DataFrame) -> DataFrame:
    """Batches, input rows and non-empty batches per grouping key and UTC hour of ``ts``."""
    return (
        progress.select(*KEY, tick_start("ts", "1 hour").alias("hour"), "num_input_rows")
        .groupBy(*KEY, "hour")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.coalesce(F.sum("num_input_rows"), F.lit(0)).cast("bigint").alias("input_rows"),
            F.count_if(F.col("num_input_rows") > 0).alias("non_empty_batches"),
        )
    )
