"""Daily history of exported series, small enough to outlive the reports it comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.functions.ticks import utc_day
from telemetron.operators.series import with_previous

SERIES = ["process_id", "raw_name", "kind", "name", "quantile"]


def daily_rollup(report: DataFrame) -> DataFrame:
    """Each series of a periodic report per day (UTC): extremes, mean, last value and growth.

    NaN counts as a sample but not towards extremes and mean.  ``increase``,
    for meters and the counts of histograms and timers, adds up the growth
    since the sample before, which may lie on an earlier day.  If the value
    fell, the process began again from zero.  Other series have no increase.
    """
    samples = report.select(
        F.struct(*SERIES).alias("series"), utc_day("tick").alias("day"), F.struct("tick", "value").alias("entry")
    )
    value, before = F.col("entry.value"), F.col("previous.value")
    growth = F.when(before.isNull(), 0.0).when(value < before, value).otherwise(value - before)
    kind = F.col("series.kind")
    counts = (kind == "meter") | (kind.isin("histogram", "timer") & F.col("series.quantile").isNull())
    number = F.when(~F.isnan(value), value)
    days = with_previous(samples).groupBy("series", "day").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        F.avg(number).alias("avg_value"),
        F.max("entry").alias("last"),
        F.sum(F.when(counts, growth)).alias("increase"),
    )
    return days.select(
        "series.*", "day", "samples", "min_value", "max_value", "avg_value", F.col("last.value").alias("last_value"), "increase"
    )
