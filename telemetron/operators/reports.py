"""Registry reports: what each periodic or on-demand report of a process sends.

A report holds the latest reading of every registered metric of a process.
"Latest" is the highest ``seq`` (arrival order).  The latest-reading step
aggregates the seven numeric sample slots with ``max_by(slot, seq)`` -- a hash
aggregate with map-side combining, so a process with many readings is reduced
in every task before the shuffle -- and names are derived once per group
afterwards.  Exact copies of a reading need no removal: they carry the same
values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetron.functions.names import APP_PREFIX
from telemetron.functions.ticks import period_micros, tick_start
from telemetron.operators.convert import (
    KIND_ORDER,
    SLOT_COLUMNS,
    converted_series,
    sample_names,
    to_samples,
    with_slots,
)
from telemetron.operators.labels import UNDEFINED

DEFAULT_PERIOD = "10 seconds"

READING_COLUMNS = [
    "process_id", "raw_name", "kind", "seq", "ts", "gauge_type", "gauge_text", "count",
    "p50", "p75", "p95", "p98", "p99", "p999",
]

REPORT_COLUMNS = [
    "process_id", "tick", "raw_name", "kind", "sample_index", "family", "type", "name", "quantile", "value",
]


def kind_rank(kind: Column | str = "kind") -> Column:
    """Position of a metric kind in a report: gauges, counters, histograms, timers, meters."""
    k = F.col(kind) if isinstance(kind, str) else kind
    rank = F.lit(len(KIND_ORDER))
    for i, name in reversed(list(enumerate(KIND_ORDER))):
        rank = F.when(k == name, F.lit(i)).otherwise(rank)
    return rank


def latest_slots(readings: DataFrame, group: list[str], prefix_filter: Column | None = None) -> DataFrame:
    """Per ``group``, the seven slot values of its highest-seq reading (and that seq)."""
    df = readings if prefix_filter is None else readings.where(prefix_filter)
    slotted = with_slots(df, group + ["seq"])
    return slotted.groupBy(*group).agg(
        F.max("seq").alias("seq"), *[F.max_by(c, "seq").alias(c) for c in SLOT_COLUMNS]
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """The current registry: per (process_id, raw_name, kind) its highest-seq readings row."""
    values = [c for c in READING_COLUMNS if c not in ("process_id", "raw_name", "kind")]
    latest = readings.groupBy("process_id", "raw_name", "kind").agg(
        F.max_by(F.struct(*values), "seq").alias("r")
    )
    return latest.select("process_id", "raw_name", "kind", *[F.col("r")[c].alias(c) for c in values])


def periodic_report(readings: DataFrame, period: str | int = DEFAULT_PERIOD, prefix: str = APP_PREFIX) -> DataFrame:
    """Per process and epoch-aligned tick, the latest reading of each metric, converted.

    A late row counts in the tick of its ``ts``.  Ticks without readings give no rows.
    """
    ticked = readings.withColumn("tick", tick_start("ts", period))
    keep = ["process_id", "tick", "raw_name", "kind"]
    return to_samples(latest_slots(ticked, keep), keep, prefix).select(*REPORT_COLUMNS)


def current_report(readings: DataFrame, as_of: str | dt.datetime | None = None,
                   prefix: str = APP_PREFIX) -> DataFrame:
    """Per process, the latest reading of each metric with ``ts <= as_of`` (all if None), converted."""
    cond = None if as_of is None else (F.col("ts") <= F.lit(as_of).cast("timestamp"))
    keep = ["process_id", "raw_name", "kind"]
    return to_samples(latest_slots(readings, keep, cond), keep, prefix)


def report_now(readings: DataFrame, as_of: str | dt.datetime, prefix: str = APP_PREFIX) -> DataFrame:
    """One report on demand: every process's latest reading of each metric as of ``as_of``."""
    return current_report(readings, as_of, prefix).select(
        "process_id", "raw_name", "kind", "sample_index", "family", "type", "name", "quantile", "value"
    )


def fill_ticks(readings: DataFrame, period: str | int = DEFAULT_PERIOD) -> DataFrame:
    """Every tick a metric is reported on, from its first reading to its process's last tick.

    ``seq`` is the reading the tick reports (the latest tick with an update at
    or before it); ``carried`` is true when the tick itself had no update.
    The window per series runs over its distinct update ticks, which are
    bounded by the time span, not by the number of readings.
    """
    step = period_micros(period)
    ticked = readings.select("process_id", "raw_name", "kind", "seq", tick_start("ts", period).alias("tick"))
    updates = ticked.groupBy("process_id", "raw_name", "kind", "tick").agg(F.max("seq").alias("seq"))
    last_tick = ticked.groupBy("process_id").agg(F.max("tick").alias("last_tick"))
    series = Window.partitionBy("process_id", "raw_name", "kind").orderBy("tick")
    spans = updates.withColumn("next_tick", F.lead("tick").over(series)).join(last_tick, "process_id")
    start = F.unix_micros("tick")
    stop = F.coalesce(F.unix_micros("next_tick") - F.lit(step), F.unix_micros("last_tick"))
    return spans.select(
        "process_id", "raw_name", "kind", "seq", "tick",
        F.explode(F.sequence(start, stop, F.lit(step))).alias("at"),
    ).select(
        "process_id", "raw_name", "kind",
        F.timestamp_micros("at").alias("tick"),
        "seq",
        (F.col("at") != F.unix_micros("tick")).alias("carried"),
    )


def order_within_report(report: DataFrame, by: list[str]) -> DataFrame:
    """Add ``position``: 1, 2, ... per ``by`` in emission order (kind, raw name, sample index)."""
    w = Window.partitionBy(*by).orderBy(kind_rank(), F.col("raw_name"), F.col("sample_index"))
    return report.withColumn("position", F.row_number().over(w))


def order_samples(readings: DataFrame, period: str | int = DEFAULT_PERIOD) -> DataFrame:
    """Position of every sample within its periodic report."""
    ordered = order_within_report(periodic_report(readings, period), ["process_id", "tick"])
    return ordered.select("process_id", "tick", "position", "kind", "raw_name", "name", "quantile")


def report_sizes(readings: DataFrame, period: str | int = DEFAULT_PERIOD) -> DataFrame:
    """Samples, families and colliding families of every periodic report."""
    per_family = periodic_report(readings, period).groupBy("process_id", "tick", "family").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("raw_name").alias("raw_names")
    )
    return per_family.groupBy("process_id", "tick").agg(
        F.sum("n").alias("samples"),
        F.count(F.lit(1)).alias("families"),
        F.count_if(F.col("raw_names") >= 2).alias("collisions"),
    )


def standard_push_labels() -> Column:
    """``label_name=label_value`` of a standard sample, null when it has no label."""
    return F.when(
        F.col("label_name").isNotNull(),
        F.concat(F.col("label_name"), F.lit("="), F.coalesce(F.col("label_value"), F.lit(""))),
    )


def latest_push(jvm_samples: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """The jvm_samples rows of each process's highest push_seq (with ``ts <= as_of`` if given)."""
    df = jvm_samples if as_of is None else jvm_samples.where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    last = df.groupBy("process_id").agg(F.max("push_seq").alias("push_seq"))
    return df.join(last, ["process_id", "push_seq"], "left_semi")


def full_report(jvm_samples: DataFrame, readings: DataFrame) -> DataFrame:
    """Per process: its latest standard push unchanged, then its converted current registry.

    ``position`` numbers a process's rows: standard rows by (name, labels),
    null labels first, then registry rows in emission order.
    """
    standard = latest_push(jvm_samples).select(
        "process_id",
        F.lit(0).alias("part_rank"),
        F.lit("standard").alias("part"),
        "family", "type", "name",
        standard_push_labels().alias("labels"),
        F.lit(None).cast("string").alias("quantile"),
        "value",
        F.lit(None).cast("int").alias("k_rank"),
        F.lit(None).cast("string").alias("raw_name"),
        F.lit(None).cast("int").alias("sample_index"),
    )
    registry = current_report(readings).select(
        "process_id",
        F.lit(1).alias("part_rank"),
        F.lit("registry").alias("part"),
        "family", "type", "name",
        F.lit(None).cast("string").alias("labels"),
        "quantile", "value",
        kind_rank().alias("k_rank"), "raw_name", "sample_index",
    )
    standard_name = F.when(F.col("part_rank") == 0, F.col("name"))
    w = Window.partitionBy("process_id").orderBy(
        "part_rank", standard_name.asc_nulls_first(), F.col("labels").asc_nulls_first(),
        "k_rank", "raw_name", "sample_index",
    )
    both = standard.unionByName(registry)
    return both.select(
        "process_id", F.row_number().over(w).alias("position"), "part", "family", "type", "name",
        "labels", "quantile", "value",
    )


def _process_clusters(processes: DataFrame) -> DataFrame:
    return processes.select("process_id", F.coalesce("cluster_id", F.lit(UNDEFINED)).alias("cluster_id"))


def series_cardinality(readings: DataFrame, processes: DataFrame) -> DataFrame:
    """Distinct exported series and processes per cluster and family, exactly.

    Two-level counting: distinct series first (spread by the whole series
    key), then per-family counts that combine map-side.
    """
    series = (
        converted_series(readings)
        .select("process_id", *sample_names())
        .select("process_id", "family", "name", "quantile")
        .distinct()
    )
    labelled = series.join(_process_clusters(processes), "process_id", "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", F.lit(UNDEFINED))
    )
    per_process = labelled.groupBy("cluster_id", "family", "process_id").agg(F.count(F.lit(1)).alias("n"))
    return per_process.groupBy("cluster_id", "family").agg(
        F.sum("n").alias("series"), F.count(F.lit(1)).alias("processes")
    )


def series_cardinality_approx(readings: DataFrame, processes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct series and processes per cluster and family (HyperLogLog++).

    Readings are reduced to the series they hold before names are derived; the
    sketches merge without another distinct shuffle.  They are fed a 64-bit hash
    of the series key instead of a concatenated string.  ``rsd`` 0.01 keeps a 5% error bound at about five standard errors.
    """
    series = converted_series(readings).select("process_id", *sample_names())
    labelled = series.join(_process_clusters(processes), "process_id", "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", F.lit(UNDEFINED))
    )
    series_id = F.xxhash64("process_id", "name", F.coalesce("quantile", F.lit("\u0002")))
    return labelled.groupBy("cluster_id", "family").agg(
        F.approx_count_distinct(series_id, rsd).cast("double").alias("approx_series"),
        F.approx_count_distinct("process_id", rsd).cast("double").alias("approx_processes"),
    )
