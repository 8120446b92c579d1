"""Entries of a series beside the ones before them, with no more than one day of a series in a task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(entries: DataFrame) -> DataFrame:
    """Add ``previous``: the entry before each ``entry`` of its ``series``, null for the first one.

    ``entry`` is a struct in whose order the series runs, and ``day`` the date
    of its first field.  Each day is compared by itself and goes on from the
    last entry of the day before it.
    """
    days = entries.groupBy("series", "day").agg(F.max("entry").alias("last"))
    day_before = F.lag("last").over(Window.partitionBy("series").orderBy("day"))
    inside = Window.partitionBy("series", "day").orderBy("entry")
    return (
        entries.join(days.select("series", "day", day_before.alias("carried")), ["series", "day"])
        .withColumn("previous", F.coalesce(F.lag("entry").over(inside), "carried"))
        .drop("carried")
    )
