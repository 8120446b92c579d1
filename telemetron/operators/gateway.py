"""What a push gateway holds once every process and streaming query has pushed, and what to delete from it.

The gateway keeps families per grouping key (the five labels of a push) and
goes on serving them after their process is gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetron import KEY
from telemetron.functions.ticks import tick_start
from telemetron.operators.convert import SLOT_COLUMNS, to_samples
from telemetron.operators.export import merge_pushes, push_url
from telemetron.operators.history import DEFAULT_CHUNK_ROWS, assign_chunks, running
from telemetron.operators.labels import LABEL_ORDER, attach_labels, grouping_key_path, with_default_labels
from telemetron.operators.progress import fold_aggregates, progress_events, progress_samples
from telemetron.operators.reports import DEFAULT_PERIOD, kind_rank, latest_slots

SOURCES = ["standard", "registry", "progress"]
"""Kinds of pushes in the order of one report: of pushes in one tick, a later kind overwrites an earlier one."""

SAMPLE = ["family", "type", "name", "label_name", "label_value", "value"]


def last_pushes(readings: DataFrame, jvm_samples: DataFrame, progress: DataFrame, labels: DataFrame) -> DataFrame:
    """When each grouping key was last pushed to, by any of its processes or streaming queries."""
    reports = readings.select("process_id", "ts").unionByName(jvm_samples.select("process_id", "ts"))
    processes = attach_labels(reports.groupBy("process_id").agg(F.max("ts").alias("last_push")), labels)
    queries = with_default_labels(progress.groupBy(*KEY).agg(F.max("ts").alias("last_push")))
    keyed = processes.drop("process_id").unionByName(queries, allowMissingColumns=True)
    return keyed.groupBy(*LABEL_ORDER).agg(F.max("last_push").alias("last_push"))


def delete_requests(pushes: DataFrame, host: str, silence: str = "24 hours") -> DataFrame:
    """A DELETE for each grouping key whose last push lies more than ``silence`` before the latest push of all."""
    latest = pushes.agg(F.max("last_push")).scalar()
    silent = pushes.where(F.col("last_push") < latest - F.expr(f"INTERVAL {silence}"))
    return grouping_key_path(silent).select(
        push_url(host).alias("url"), F.lit("DELETE").alias("method"),
        "cluster_id", "driver", "instance", "job_id", "executor", "last_push",
    )


def _none() -> Column:
    return F.lit(None).cast("string")


def standard_families(jvm_samples: DataFrame) -> DataFrame:
    """Each process's standard families as of their latest push, with the tick of that push."""
    times = jvm_samples.groupBy("process_id", "push_seq").agg(F.min("ts").alias("ts"))
    state = merge_pushes(jvm_samples, ["process_id", "push_seq", *SAMPLE])
    return state.join(times, ["process_id", "push_seq"]).select("process_id", tick_start("ts", DEFAULT_PERIOD).alias("tick"), *SAMPLE)


def registry_families(readings: DataFrame) -> DataFrame:
    """Each process's registry families as of the latest periodic report that holds them.

    Of several metrics that give one family, the first in report order is kept.
    """
    metric = ["process_id", "raw_name", "kind"]
    ticked = readings.withColumn("tick", tick_start("ts", DEFAULT_PERIOD))
    reported = latest_slots(ticked, ["tick", *metric]).where(F.coalesce(*SLOT_COLUMNS).isNotNull())
    latest = reported.groupBy(*metric).agg(
        *[F.max_by(c, "tick").alias(c) for c in SLOT_COLUMNS], F.max("tick").alias("tick")
    )
    family = Window.partitionBy("process_id", "family").orderBy(F.desc("tick"), kind_rank(), "raw_name")
    samples = to_samples(latest, ["tick", *metric]).withColumn("place", F.rank().over(family))
    label = F.when(F.col("quantile").isNotNull(), "quantile")
    return samples.where("place = 1").select(
        "process_id", "tick", "family", "type", "name", label.alias("label_name"), F.col("quantile").alias("label_value"), "value"
    )


def progress_families(progress: DataFrame) -> DataFrame:
    """The nine progress metrics of each grouping key, with the tick of its latest event."""
    events = with_default_labels(progress_events(progress))
    metrics = events.groupBy(*KEY).agg(*fold_aggregates(), F.max_by("ts", "seq").alias("ts"))
    return progress_samples(metrics, [*KEY, "ts"]).select(
        *KEY, tick_start("ts", DEFAULT_PERIOD).alias("tick"), F.col("name").alias("family"), "type", "name",
        _none().alias("label_name"), _none().alias("label_value"), "value",
    )


def pushed_families(readings: DataFrame, jvm_samples: DataFrame, progress: DataFrame, labels: DataFrame) -> DataFrame:
    """Every family that a process or streaming query pushed last, with its grouping key, source and ``pushed`` order.

    ``pushed`` sorts by tick, then kind of push, then process.
    """
    standard = attach_labels(standard_families(jvm_samples), labels).withColumn("source", F.lit("standard"))
    registry = attach_labels(registry_families(readings), labels).withColumn("source", F.lit("registry"))
    queries = progress_families(progress).withColumn("source", F.lit("progress"))
    families = standard.unionByName(registry).unionByName(queries, allowMissingColumns=True)
    place = F.array_position(F.array(*[F.lit(s) for s in SOURCES]), F.col("source"))
    order = F.struct("tick", place.alias("place"), F.coalesce("process_id", F.lit("")).alias("process"))
    return grouping_key_path(families).withColumn("pushed", order)


def scraped_families(families: DataFrame) -> DataFrame:
    """What the gateway serves: per grouping key and family, all samples of the latest push and no others."""
    latest = families.groupBy("key_path", "family").agg(F.max("pushed").alias("pushed"))
    return families.join(latest, ["key_path", "family", "pushed"], "left_semi").select(
        "cluster_id", "driver", "instance", "job_id", "executor", "family", F.lower("type").alias("type"), "name",
        "label_name", "label_value", "value", "source", "process_id",
    )


def key_clashes(readings: DataFrame, jvm_samples: DataFrame, labels: DataFrame, host: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Processes that push under the same grouping key at the same time, with their number of rivals and the time shared.

    A process runs from its first reading or standard sample to its last, both included.  The beginnings and ends under a key are
    put in order, and running sums over them tell how many processes ran at each moment.  So no two processes are compared,
    and a key that very many share is spread over tasks.
    """
    reports = readings.select("process_id", "ts").unionByName(jvm_samples.select("process_id", "ts"))
    spans = reports.groupBy("process_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    keyed = grouping_key_path(attach_labels(spans, labels)).withColumn("url", push_url(host))
    edges = F.array(*[F.struct(F.unix_micros(c).alias("at"), F.lit(end).alias("end")) for c, end in (("first_ts", 0), ("last_ts", 1))])
    moments = keyed.select("url", "process_id", "first_ts", "last_ts", F.inline(edges))
    # Where one process ends as another begins, the beginning comes first: they meet.
    moments = moments.withColumn("moment", F.struct("at", "end", "process_id"))
    counted = running(assign_chunks(moments, "url", "moment", chunk_rows), "url", "moment", {
        "begun": ("sum", 1 - F.col("end")), "ended": ("sum", F.col("end")),
    })
    alive, at = F.col("begun") - F.col("ended"), F.col("at").cast("decimal(20,0)")
    turn = F.when((F.col("end") == 0) & (alive == 2), -at).when((F.col("end") == 1) & (alive == 1), at)
    timed = running(counted, "url", "moment", {"turns": ("sum", turn)})
    # Time until now in which at least two processes ran.
    shared = F.col("turns") + F.when(alive >= 2, at).otherwise(0)

    def at_end(column: Column, end: int) -> Column:
        return F.max(F.when(F.col("end") == end, column))

    return timed.groupBy("process_id", "url", "first_ts", "last_ts").agg(
        (at_end(F.col("begun"), 1) - at_end(F.col("ended"), 0) - 1).alias("rivals"),
        ((at_end(shared, 1) - at_end(shared, 0)).cast("double") / 1e6).alias("shared_seconds"),
    ).where("rivals > 0")
