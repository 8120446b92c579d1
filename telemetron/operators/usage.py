"""What applications use, and how much more their streaming queries could take."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.functions.durations import parse_durations
from telemetron.functions.ticks import period_micros, tick_start, utc_day
from telemetron.operators.labels import grouping_labels, with_default_labels
from telemetron.operators.series import with_previous

CPU_SECONDS = "process_cpu_seconds_total"
MEMORY_BYTES = "jvm_memory_bytes_used"

DAY = period_micros("1 day")
HOUR = period_micros("1 hour")


def _by_day(stretches: DataFrame) -> DataFrame:
    """Stretches from ``start`` to ``end``, cut at midnight (UTC): adds ``day``, its ``micros`` and its ``part`` of the whole.

    A stretch without length lies on its day as a whole.
    """
    days = stretches.withColumn("day", F.explode(F.sequence(utc_day("start"), utc_day("end"))))
    midnight = F.unix_date("day").cast("bigint") * F.lit(DAY)
    start, end = F.unix_micros("start"), F.unix_micros("end")
    micros = F.least(end, midnight + F.lit(DAY)) - F.greatest(start, midnight)
    return days.withColumn("micros", micros).withColumn("part", F.when(end > start, F.col("micros") / (end - start)).otherwise(1.0))


def application_usage(jvm_samples: DataFrame, processes: DataFrame) -> DataFrame:
    """Process hours, CPU seconds and memory (GB times hours) of each application and day (UTC).

    A process runs from its first sample to its last.  CPU time is the growth of an exported total, which begins again
    from zero when the process restarts; a memory value holds until the next one.  What falls between two samples is
    spread evenly over the time between them.  Values that aren't finite are passed over.
    """
    runs = jvm_samples.groupBy("process_id").agg(F.min("ts").alias("start"), F.max("ts").alias("end"), F.lit(1).alias("runs"))
    used = jvm_samples.where(F.col("name").isin(CPU_SECONDS, MEMORY_BYTES) & (F.abs("value") < float("inf")))
    steps = with_previous(used.select(
        F.struct("process_id", "name", "label_value").alias("series"), utc_day("ts").alias("day"), F.struct("ts", "push_seq", "value").alias("entry")
    )).where("previous is not null")
    value, before = F.col("entry.value"), F.col("previous.value")
    cpu = F.col("series.name") == CPU_SECONDS
    measured = steps.select(
        F.col("series.process_id").alias("process_id"), F.col("previous.ts").alias("start"), F.col("entry.ts").alias("end"),
        F.when(cpu, F.when(value < before, value).otherwise(value - before)).alias("cpu_seconds"),
        F.when(~cpu, before).alias("bytes"),
    )
    zero = F.lit(0.0)
    days = _by_day(runs.unionByName(measured, allowMissingColumns=True)).groupBy("process_id", "day").agg(
        F.sum(F.when(F.col("runs") == 1, F.col("micros"))).alias("micros"),
        F.coalesce(F.sum(F.col("cpu_seconds") * F.col("part")), zero).alias("cpu_seconds"),
        F.coalesce(F.sum(F.col("bytes") / 1e9 * (F.col("micros") / HOUR)), zero).alias("gb_hours"),
    )
    names = grouping_labels(processes).select("process_id", "cluster_id", "driver")
    return with_default_labels(days.join(names, "process_id", "left")).groupBy("cluster_id", "driver", "day").agg(
        F.count_if(F.col("micros") > 0).alias("processes"),
        (F.sum("micros") / HOUR).alias("process_hours"),
        F.sum("cpu_seconds").alias("cpu_seconds"),
        F.sum("gb_hours").alias("gb_hours"),
    ).where("process_hours > 0")


def query_capacity(progress: DataFrame) -> DataFrame:
    """How long a batch of each streaming query takes by its rows, the most rows a second it can take, and its busiest hour.

    The duration of a batch is fitted by least squares as ``overhead_ms`` + ``ms_per_row`` * rows.  The sums behind the fit are
    whole numbers, gathered per hour, so that one pass gives the fit and the busiest hour and no rounding hides
    durations that don't depend on rows.  ``load`` is the busiest hour's share of what the query can take.
    """
    events = progress.select(
        "driver", "query_id", "seq", tick_start("ts", "1 hour").alias("hour"), F.col("num_input_rows").alias("rows"),
        parse_durations("duration_ms")["trigger_ms"].alias("ms"),
    ).distinct()
    timed = F.when(F.col("ms").isNotNull(), F.col("rows")).cast("decimal(19,0)")
    ms = F.col("ms").cast("decimal(19,0)")
    products = {"n": F.lit(1) * F.when(timed.isNotNull(), 1), "x": timed, "y": ms, "xx": timed * timed, "xy": timed * ms, "yy": ms * ms}
    hours = events.groupBy("driver", "query_id", "hour").agg(
        F.sum("rows").alias("rows"), *[F.sum(c).cast("decimal(38,0)").alias(name) for name, c in products.items()]
    )
    sums = hours.groupBy("driver", "query_id").agg(
        F.max("rows").alias("peak"), *[F.sum(name).cast("decimal(38,0)").alias(name) for name in products]
    )

    def spread(product: str, one: str, other: str) -> Column:
        return (F.col("n") * F.col(product) - F.col(one) * F.col(other)).cast("double")

    fit = sums.select("*", spread("xx", "x", "x").alias("sxx"), spread("xy", "x", "y").alias("sxy"), spread("yy", "y", "y").alias("syy"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    number = {name: F.col(name).cast("double") for name in ("n", "x", "y")}
    r2 = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") / F.col("sxx") * (F.col("sxy") / F.col("syy")))
    fitted = fit.select(
        "driver", "query_id",
        F.coalesce(F.col("n").cast("bigint"), F.lit(0)).alias("batches"),
        ((number["y"] - slope * number["x"]) / number["n"]).alias("overhead_ms"),
        slope.alias("ms_per_row"),
        r2.alias("r2"),
        F.when(r2.isNotNull() & (slope > 0), 1000 / slope).alias("max_rows_per_second"),
        (F.col("peak") / 3600).alias("peak_rows_per_second"),
    )
    return fitted.withColumn("load", F.col("peak_rows_per_second") / F.col("max_rows_per_second"))
