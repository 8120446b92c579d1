"""Totals per key, given back to the key's rows without bringing them all into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that share the rows of one key.
SPREAD = 16


def _bit(place: Column) -> Column:
    return F.pow(F.lit(2), place).cast("int")


def _place(by: str) -> Column:
    return F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int")


def totals(rows: DataFrame, key: str, by: str, *aggregates: Column) -> DataFrame:
    """Aggregates per ``key``, combined before the shuffle, and ``places``: where its rows lie when dealt out by ``by``."""
    return rows.groupBy(key).agg(*aggregates, F.bit_or(_bit(_place(by))).alias("places"))


def with_totals(rows: DataFrame, found: DataFrame, key: str, by: str) -> DataFrame:
    """Each row with the :func:`totals` of its key; rows whose key isn't in ``found`` are left out.

    A key's totals are repeated only for places that hold rows of it, so a rare key costs nothing extra.  The join is always
    a merge: Spark expects exploded rows to be as few as those that they come from, and would send them all through the driver.
    """
    places = F.filter(F.sequence(F.lit(0), F.lit(SPREAD - 1)), lambda place: F.col("places").bitwiseAND(_bit(place)) != 0)
    spread = found.withColumn("place", F.explode(places)).drop("places")
    return rows.withColumn("place", _place(by)).join(spread.hint("merge"), [key, "place"]).drop("place")
