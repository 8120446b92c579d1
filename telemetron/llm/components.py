"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is its smallest reachable node.

    The smallest node of a component is left out of ``node``, as are nodes without links.  Each round
    links every node's larger neighbours to its smallest one, then the smaller ones likewise; after a
    number of rounds that grows with the logarithm of the nodes every component is a star.  Rounds are
    written to the checkpoint folder, so a lost executor never repeats earlier rounds.  They join by merging, as each
    broadcast would stay in the driver's memory while later rounds add theirs.
    """
    links = (
        links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        .filter("low < high")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = links.select(F.col("low").alias("node"), F.col("high").alias("to")).union(links.select("high", "low"))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        large = both.join(lowest.hint("merge"), "node").filter("to > node").select("low", F.col("to").alias("high")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
        links = (
            large.join(lowest.hint("merge"), "high")
            .select(F.col("lowest").alias("low"), F.col("low").alias("high"))
            .union(lowest.select("lowest", "high"))
            .filter("low < high")
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
