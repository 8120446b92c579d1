"""How monitored applications behave over time, and how their executors compare.

* ``silent_queries`` -- stretches in which a streaming query reported nothing.
* ``batch_time_breakdown`` -- the stages that a streaming query's batches spend their time in.
* ``state_growth`` -- rows of streaming state from day to day.
* ``gc_pressure`` -- share of its running time that a process collects garbage.
* ``executor_skew`` -- each executor's gauges against the median of its application.

Windows run over rows that are aggregated already, or over one day of one
series, so a busy application never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetron.functions.ticks import utc_day
from telemetron.operators.series import with_previous

QUERY = ["driver", "query_id"]
BATCH_STAGES = ["addBatch", "getBatch", "getOffset", "queryPlanning", "walCommit"]
GC_SECONDS = "jvm_gc_collection_seconds_sum"


def _seconds(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def silent_queries(progress: DataFrame, silence: str = "6 hours") -> DataFrame:
    """Per streaming query, stretches between neighbouring events that are longer than ``silence``.

    ``restarted`` tells whether the query came back with another run or from an
    earlier batch.  A query whose last event lies that far before the latest
    one of the table is still silent: ``silent_to`` and ``restarted`` are null.
    No such stretch fits between two events of one window of that length, so
    only the first and last event of each window are compared.
    """
    event = F.struct("ts", "seq", "run_id", "batch_id")
    windows = progress.groupBy(*QUERY, F.window("ts", silence).alias("window")).agg(
        F.min(event).alias("first"), F.max(event).alias("last")
    )
    latest = progress.agg(F.max("ts")).scalar()
    following = F.lead("first").over(Window.partitionBy(*QUERY).orderBy("window.start"))
    ends = windows.select(*QUERY, "last", following.alias("next")).withColumn("until", F.coalesce("next.ts", latest))
    return ends.where(F.col("until") > F.col("last.ts") + F.expr(f"INTERVAL {silence}")).select(
        *QUERY,
        F.col("last.ts").alias("silent_from"),
        F.col("next.ts").alias("silent_to"),
        _seconds(F.col("last.ts"), F.col("until")).alias("seconds"),
        F.when(
            F.col("next").isNotNull(),
            (F.col("next.run_id") != F.col("last.run_id")) | (F.col("next.batch_id") < F.col("last.batch_id")),
        ).alias("restarted"),
    )


def batch_time_breakdown(progress: DataFrame) -> DataFrame:
    """Per streaming query and stage: batches that timed it, total, 95th percentile and share of the trigger time.

    The percentile is a duration that occurs.  The share compares only batches
    that have both durations.  Events count once however often they arrived.
    Durations are counted per millisecond before any of them are ranked.
    """
    fields = ", ".join(f"{name} BIGINT" for name in [*BATCH_STAGES, "latestOffset", "triggerExecution"])
    events = progress.select(*QUERY, "seq", "duration_ms").distinct()
    timed = events.select(*QUERY, F.from_json("duration_ms", fields).alias("d"))
    durations = {name: F.col("d")[name] for name in BATCH_STAGES}
    durations["getOffset"] = F.coalesce(durations["getOffset"], F.col("d.latestOffset"))
    stages = F.array(*[F.struct(F.lit(name).alias("stage"), ms.alias("ms")) for name, ms in durations.items()])
    counted = (
        timed.select(*QUERY, F.col("d.triggerExecution").alias("trigger"), F.inline(stages))
        .where(F.col("ms").isNotNull())
        .groupBy(*QUERY, "stage", "ms")
        .agg(F.count(F.lit(1)).alias("n"), F.count("trigger").alias("n_both"), F.sum("trigger").alias("trigger"))
    )
    group = Window.partitionBy(*QUERY, "stage")
    up_to = F.sum("n").over(group.orderBy("ms"))
    ranked = counted.withColumn("in_top", 100 * up_to >= 95 * F.sum("n").over(group))
    return ranked.groupBy(*QUERY, "stage").agg(
        F.sum("n").alias("batches"),
        F.sum(F.col("n") * F.col("ms")).alias("total_ms"),
        F.min(F.when(F.col("in_top"), F.col("ms"))).alias("p95_ms"),
        F.try_divide(F.sum(F.when(F.col("n_both") > 0, F.col("n_both") * F.col("ms"))), F.sum("trigger")).alias("share"),
    )


def state_growth(progress: DataFrame) -> DataFrame:
    """Per streaming query with state and day (UTC): state rows after the day's last event, their maximum, and growth.

    ``growth`` is against the query's previous day with state, null on its
    first.  Events count once however often they arrived.
    """
    operators = F.from_json("state_operators", "ARRAY<STRUCT<num_rows_total: BIGINT, num_rows_updated: BIGINT>>")

    def total(field: str) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.aggregate("operators", zero, lambda sum_, op: sum_ + F.coalesce(op[field], zero))

    events = progress.select(*QUERY, "seq", "ts", "state_operators").distinct()
    days = (
        events.select(*QUERY, "seq", utc_day("ts").alias("day"), operators.alias("operators"))
        .where(F.size("operators") > 0)
        .select(*QUERY, "seq", "day", total("num_rows_total").alias("rows"), total("num_rows_updated").alias("updated"))
        .groupBy(*QUERY, "day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max_by("rows", "seq").alias("state_rows"),
            F.max("rows").alias("max_state_rows"),
            F.sum("updated").alias("updated_rows"),
        )
    )
    before = F.lag("state_rows").over(Window.partitionBy(*QUERY).orderBy("day"))
    return days.withColumn("growth", F.col("state_rows") - before)


def gc_pressure(jvm_samples: DataFrame) -> DataFrame:
    """Per process and collector: seconds spent collecting, their share of the time, and the worst interval's share.

    The exported value only grows; if it fell, the process restarted and the
    new value is the time spent since.
    """
    samples = jvm_samples.where((F.col("name") == GC_SECONDS) & ~F.isnan("value")).select(
        F.struct("process_id", F.col("label_value").alias("gc")).alias("series"),
        utc_day("ts").alias("day"),
        F.struct("ts", "push_seq", "value").alias("entry"),
    )
    steps = with_previous(samples).select("series", "entry.*", "previous")
    grown = F.col("value") - F.col("previous.value")
    spent = F.when(grown >= 0, grown).when(grown < 0, F.col("value"))
    passed = _seconds(F.col("previous.ts"), F.col("ts"))
    totals = steps.groupBy("series").agg(
        F.count(F.lit(1)).alias("pushes"),
        F.coalesce(F.sum(spent), F.lit(0.0)).alias("gc_seconds"),
        _seconds(F.min("ts"), F.max("ts")).alias("seconds"),
        F.max(F.when(passed > 0, spent / passed)).alias("worst_share"),
    )
    share = F.try_divide("gc_seconds", "seconds").alias("share")
    return totals.select("series.*", "pushes", "gc_seconds", "seconds", share, "worst_share")


def executor_skew(readings: DataFrame, min_executors: int = 3) -> DataFrame:
    """Latest value of every numeric gauge per executor, against the median over its application's executors.

    Executors are processes named ``<application>.<number>``; a gauge counts
    if its name begins with that of its process.  The median is a value that
    occurs.  Gauges whose latest reading isn't a finite number are left out.
    """
    process = r"(?s)^(.*)\.([0-9]+)$"
    latest = (
        readings.where((F.col("kind") == "gauge") & F.col("process_id").rlike(process))
        .where(F.col("raw_name").startswith(F.concat("process_id", F.lit("."))))
        .groupBy("process_id", "raw_name")
        .agg(F.max_by(F.struct("gauge_type", "gauge_text"), "seq").alias("g"))
    )
    values = latest.where(F.col("g.gauge_type") == "number").select(
        F.regexp_extract("process_id", process, 1).alias("application"),
        F.substring("raw_name", F.length("process_id") + 2, F.length("raw_name")).alias("metric"),
        F.regexp_extract("process_id", process, 2).alias("executor"),
        F.col("g.gauge_text").try_cast("double").alias("value"),
    ).where(F.abs("value") < float("inf"))
    group = Window.partitionBy("application", "metric")
    ranked = values.withColumn("executors", F.count(F.lit(1)).over(group)).withColumn(
        "rank", F.row_number().over(group.orderBy("value"))
    )
    upper_half = F.when(2 * F.col("rank") >= F.col("executors"), F.col("value"))
    return (
        ranked.withColumn("median", F.min(upper_half).over(group))
        .where(F.col("executors") >= min_executors)
        .select(
            "application", "metric", "executor", "value", "executors", "median",
            (F.col("value") - F.col("median")).alias("deviation"),
        )
    )
