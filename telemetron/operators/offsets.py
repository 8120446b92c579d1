"""Source offsets of streaming queries: what they skipped and what they read twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.functions.ticks import utc_day
from telemetron.operators.series import with_previous

EVENT = ["driver", "query_id", "seq", "ts"]


def _has_offsets(topics: Column) -> Column:
    """Whether parsed offsets are whole: every topic has partitions, every partition a number and an offset."""

    def whole(partitions: Column) -> Column:
        numbered = F.forall(F.map_keys(partitions), lambda p: p.try_cast("int").isNotNull())
        return partitions.isNotNull() & numbered & F.forall(F.map_values(partitions), lambda o: o.isNotNull())

    return F.coalesce(F.forall(F.map_values(topics), whole), F.lit(False))


def source_offsets(progress: DataFrame) -> DataFrame:
    """One row per event and source with its offsets as text and as ``topic -> partition -> offset``.

    ``readable`` is false where they have another form, as those of files or
    sockets do.  A missing start offset is fine: the query had none yet.
    """
    sources = F.from_json("sources", "ARRAY<STRUCT<start_offset: STRING, end_offset: STRING>>")
    form = "MAP<STRING, MAP<STRING, BIGINT>>"
    return (
        progress.select(*EVENT, F.posexplode(sources).alias("source", "offsets"))
        .select(*EVENT, "source", "offsets.*")
        .withColumns({"starts": F.from_json("start_offset", form), "ends": F.from_json("end_offset", form)})
        .withColumn("readable", _has_offsets(F.col("ends")) & (F.col("start_offset").isNull() | _has_offsets(F.col("starts"))))
    )


def offset_faults(offsets: DataFrame) -> DataFrame:
    """Per source partition of a query: gaps and overlaps between neighbouring batches, and the last offset.

    A batch that starts after the end of the one before it skipped rows; one
    that starts earlier read rows again.  Batches follow each other by event
    time, then arrival, and count once however often their event arrived.
    """
    topics = offsets.where("readable").select(*EVENT, "source", "starts", F.explode("ends").alias("topic", "partitions"))
    partitions = topics.select("*", F.explode("partitions").alias("partition", "end"))
    start = F.try_element_at(F.try_element_at("starts", F.col("topic")), F.col("partition"))
    series = F.struct("driver", "query_id", "source", "topic", F.col("partition").cast("int").alias("partition"))
    entries = partitions.select(
        series.alias("series"), utc_day("ts").alias("day"), F.struct("ts", "seq", start.alias("start"), "end").alias("entry")
    ).distinct()
    jump = F.col("entry.start") - F.col("previous.end")
    faults = with_previous(entries).withColumn("jump", jump).groupBy("series").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("jump") > 0).alias("gaps"),
        F.sum(F.greatest("jump", F.lit(0))).alias("skipped_rows"),
        F.count_if(F.col("jump") < 0).alias("overlaps"),
        F.sum(F.greatest(-F.col("jump"), F.lit(0))).alias("reread_rows"),
        F.max("entry").alias("last"),
    )
    return faults.select(
        "series.*", "batches", "gaps", "skipped_rows", "overlaps", "reread_rows", F.col("last.end").alias("last_offset")
    )
