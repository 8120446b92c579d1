"""Small daily summaries that answer questions about any period, so that the raw rows can be dropped.

Each question has a function that summarises days, with sketches of bounded size, and one that merges the
summaries of as many days as wanted.  New days are added to a summary without touching earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetron.functions.ticks import utc_day
from telemetron.operators.convert import TIMER_FACTOR, converted_series, sample_names
from telemetron.operators.labels import UNDEFINED, grouping_labels
from telemetron.operators.observations import application_timers, own_name
from telemetron.operators.sketches import sketch_quantiles, sketch_size

# -- latency ------------------------------------------------------------------------


def daily_latency(observations: DataFrame, processes: DataFrame, accuracy: int = 1000) -> DataFrame:
    """A quantile sketch of the timer values of each process, metric and day (UTC), with the process's application."""
    sketch = F.kll_sketch_agg_bigint("value", F.lit(sketch_size(accuracy)))
    return application_timers(observations, processes).groupBy("cluster_id", "driver", "process_id", "metric", "day").agg(sketch.alias("sketch"))


def rolling_latency(summaries: DataFrame, days: int) -> DataFrame:
    """Latency in seconds of each application, and of each cluster as a whole (``driver`` null), over ``days`` days.

    One row per day with values of its own; it covers that day and the ``days`` - 1 before it.  ``summaries`` are rows of
    :func:`daily_latency`, of any choice of processes.  ``count`` is exact; a quantile is a value that occurs, its rank off by at
    most 1/accuracy of the count at 99 % confidence.
    """
    drivers = F.explode(F.array(F.col("driver"), F.lit(None).cast("string")))
    levels = summaries.select("cluster_id", drivers.alias("driver"), "metric", "day", "sketch")
    group = ["cluster_id", "driver", "metric", "day"]
    daily = levels.groupBy(*group).agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later")
    spread = daily.select("*", later).withColumn("day", F.date_add("day", F.col("later")))
    merged = spread.groupBy(*group).agg(F.kll_merge_agg_bigint("sketch").alias("sketch"), F.min("later").alias("later"))
    return merged.filter("later = 0").select(
        *group, F.kll_sketch_get_n_bigint("sketch").alias("count"), *sketch_quantiles("sketch", TIMER_FACTOR)
    )


# -- series that appear and vanish -----------------------------------------------------


def daily_series(readings: DataFrame, processes: DataFrame, size_bits: int = 15) -> DataFrame:
    """A sketch of the exported series of each cluster and day (UTC), exact up to 2 ** ``size_bits`` series.

    Beyond that, counts made from it are off by about 1 / sqrt(2 ** ``size_bits``) of all series they compare.
    """
    series = converted_series(readings.withColumn("day", utc_day("ts")), ["day"]).select("process_id", "day", *sample_names())
    names = grouping_labels(processes).select("process_id", "cluster_id")
    labelled = series.join(names, "process_id", "left").withColumn("cluster_id", F.coalesce("cluster_id", F.lit(UNDEFINED)))
    key = F.xxhash64("process_id", "name", F.coalesce("quantile", F.lit("")))
    return labelled.groupBy("cluster_id", "day").agg(F.theta_sketch_agg(key, size_bits).alias("series"))


def series_churn(summaries: DataFrame) -> DataFrame:
    """Series, new ones and lost ones per cluster and calendar day, from the first day with a series to the last.

    ``summaries`` are rows of :func:`daily_series`.
    """
    spans = summaries.groupBy("cluster_id").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    every = spans.select("cluster_id", F.explode("days").alias("day"))
    own, before = F.col("series"), F.lag("series").over(Window.partitionBy("cluster_id").orderBy("day"))
    days = every.join(summaries, ["cluster_id", "day"], "left").select("cluster_id", "day", own, before.alias("before"))

    def only_in(one: str, other: str):
        left = F.when(F.col(other).isNull(), F.col(one)).otherwise(F.theta_difference(one, other))
        return F.coalesce(F.theta_sketch_estimate(left), F.lit(0).cast("bigint"))

    return days.select(
        "cluster_id",
        "day",
        F.coalesce(F.theta_sketch_estimate("series"), F.lit(0).cast("bigint")).alias("series"),
        only_in("series", "before").alias("new_series"),
        only_in("before", "series").alias("lost_series"),
    )


# -- noisy metrics ------------------------------------------------------------------------

#: Metrics that a summary keeps counts of.  A count is off by at most about 3.5 readings in so many.
TRACKED = 10_000


def daily_readings(readings: DataFrame, processes: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """Per cluster and day (UTC) its number of readings and a summary of its most frequent metrics.

    A metric is counted over all processes; readings with the same process and ``seq`` count once.
    """
    unique = readings.select("process_id", "seq", own_name().alias("metric"), utc_day("ts").alias("day")).distinct()
    names = grouping_labels(processes).select("process_id", "cluster_id")
    labelled = unique.join(names, "process_id", "left").withColumn("cluster_id", F.coalesce("cluster_id", F.lit(UNDEFINED)))
    frequent = F.expr(f"approx_top_k_accumulate(metric, {int(tracked)})").alias("frequent")
    return labelled.groupBy("cluster_id", "day").agg(F.count(F.lit(1)).alias("readings"), frequent)


def noisiest_metrics(summaries: DataFrame, n: int, tracked: int = TRACKED) -> DataFrame:
    """The ``n`` metrics with the most readings of each cluster, over all days of :func:`daily_readings` given.

    ``share`` is a metric's part of all readings of the cluster, whose number is exact.
    """
    # A few more than wanted, so that of metrics with equal numbers the first by name are chosen.
    asked = min(4 * n, tracked)
    merged = summaries.groupBy("cluster_id").agg(
        F.sum("readings").alias("all_readings"), F.expr(f"approx_top_k_combine(frequent, {int(tracked)})").alias("frequent")
    )
    found = merged.select("cluster_id", "all_readings", F.inline(F.expr(f"approx_top_k_estimate(frequent, {int(asked)})")))
    order = Window.partitionBy("cluster_id").orderBy(F.desc("count"), "item")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return ranked.select(
        "cluster_id", "rank", F.col("item").alias("metric"), F.col("count").alias("readings"), (F.col("count") / F.col("all_readings")).alias("share")
    )
