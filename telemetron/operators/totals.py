"""Metrics of whole applications at every full hour, added up over their running processes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetron.functions.ticks import period_micros
from telemetron.operators.convert import with_slots
from telemetron.operators.labels import grouping_labels, with_default_labels
from telemetron.operators.observations import own_name

HOUR = period_micros("1 hour")


def application_totals(readings: DataFrame, processes: DataFrame) -> DataFrame:
    """Total, average and maximum of each gauge and counter over an application's processes, at every full hour (UTC).

    A process counts with each metric's latest value, however old, until its own last reading of any kind.  A latest
    value that isn't finite is left out.  Readings are reduced to one value per series and hour before they are carried on
    to later hours.
    """
    series = ["process_id", "raw_name", "kind"]
    micros = F.unix_micros("ts")
    values = with_slots(readings.where(F.col("kind").isin("gauge", "counter")), [*series, "ts", "seq"]).where("v0 is not null")
    hours = values.groupBy(*series, (micros + F.pmod(-micros, F.lit(HOUR))).alias("hour")).agg(
        F.max_by("v0", F.struct("ts", "seq")).alias("value")
    )
    last = readings.groupBy("process_id").agg(F.max("ts").alias("ts")).select("process_id", (micros - F.pmod(micros, F.lit(HOUR))).alias("last_hour"))
    following = F.lead("hour").over(Window.partitionBy(*series).orderBy("hour"))
    held = hours.withColumn("until", following - F.lit(HOUR)).join(last, "process_id").where(F.abs("value") < float("inf"))
    until = F.coalesce("until", "last_hour")
    current = held.select(
        "process_id", own_name().alias("metric"), "kind", "value",
        F.explode(F.when(F.col("hour") <= until, F.sequence("hour", until, F.lit(HOUR)))).alias("hour"),
    )
    # Two names of one process may be the same metric.
    by_process = current.groupBy("process_id", "metric", "kind", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.max("value").alias("top")
    )
    names = grouping_labels(processes).select("process_id", "cluster_id", "driver")
    group = ["cluster_id", "driver", "metric", "kind", "hour"]
    return with_default_labels(by_process.join(names, "process_id", "left")).groupBy(*group).agg(
        F.count(F.lit(1)).alias("processes"),
        F.sum("total").alias("total"),
        (F.sum("total") / F.sum("n")).alias("average"),
        F.max("top").alias("maximum"),
        F.min_by("process_id", F.struct(-F.col("top"), "process_id")).alias("top_process"),
    ).withColumn("hour", F.timestamp_micros("hour"))
