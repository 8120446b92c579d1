"""Values as they were at a point in time, and streaming batches beside the state of their driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetron.functions.durations import parse_durations
from telemetron.functions.ticks import tick_start
from telemetron.operators.convert import timed_gauges
from telemetron.operators.labels import UNDEFINED

BUCKET = "10 minutes"


def latest_before(events: DataFrame, values: DataFrame, bucket: str = BUCKET) -> DataFrame:
    """Each event with the latest value of every series of its owner, however old, but not from after the event.

    ``events`` have ``owner``, ``ts`` and any other columns; ``values`` have ``owner``, ``series``, ``at`` (a struct that
    begins with ``ts`` and orders values of equal time) and ``value``.  Returns all columns of both but ``bucket``; events
    without a value give no row.

    Time is cut into buckets, and an event meets the values of its own bucket only, so a task never has an
    owner's whole history.  A series' last value from before a bucket is carried into it if the bucket has events.
    """
    events = events.withColumn("bucket", tick_start("ts", bucket))
    values = values.select("owner", "series", F.struct("at", "value").alias("entry"), tick_start("at.ts", bucket).alias("bucket"))
    busy = events.select("owner", "bucket").distinct()
    last = values.groupBy("owner", "series", "bucket").agg(F.max_by("entry", "entry.at").alias("entry"))
    asked = busy.join(last.select("owner", "series").distinct(), "owner").withColumn("asked", F.lit(True))
    steps = last.unionByName(asked, allowMissingColumns=True).groupBy("owner", "series", "bucket").agg(
        F.max("asked").alias("asked"), F.first("entry", ignorenulls=True).alias("entry")
    )
    earlier = Window.partitionBy("owner", "series").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = steps.select("owner", "series", "bucket", "asked", F.last("entry", ignorenulls=True).over(earlier).alias("entry"))
    known = carried.filter("asked and entry is not null").drop("asked").union(
        values.join(busy, ["owner", "bucket"], "left_semi").select("owner", "series", "bucket", "entry")
    )
    after = F.lead("entry.at.ts").over(Window.partitionBy("owner", "series", "bucket").orderBy("entry.at"))
    valid = known.withColumn("until", after)
    met = events.join(valid, ["owner", "bucket"]).filter("entry.at.ts <= ts and (until is null or until > ts)")
    return met.select(*[c for c in events.columns if c != "bucket"], "series", "entry.*")


def batch_context(progress: DataFrame, readings: DataFrame, labels: DataFrame, bucket: str = BUCKET) -> DataFrame:
    """Every streaming batch beside its driver's gauges as they were when it began.

    ``labels`` has one row per process; an event belongs to the processes, other than executors, whose labels equal its
    own.  One row per event, process and gauge; an event without any known gauge has one row without a process.
    """
    key = ["driver", "cluster_id", "instance", "job_id"]
    labelled = progress.withColumn("cluster_id", F.coalesce("cluster_id", F.lit(UNDEFINED)))
    batch_ms = parse_durations("duration_ms")["trigger_ms"].alias("batch_ms")
    batches = labelled.select(F.struct(*key).alias("key"), "driver", "seq", "query_id", "batch_id", "ts", batch_ms).distinct()
    drivers = labels.filter(~F.col("process_id").rlike(r"\.[0-9]+$")).select(F.struct(*key).alias("key"), F.col("process_id").alias("owner"))
    owned = batches.join(drivers, "key").drop("key")
    gauges = timed_gauges(readings.join(drivers.select(F.col("owner").alias("process_id")), "process_id", "left_semi")).select(
        F.col("process_id").alias("owner"), F.col("raw_name").alias("series"), F.struct("ts", "seq").alias("at"), F.struct("name", "value").alias("value")
    )
    event = ["driver", "seq", "query_id", "batch_id", "ts", "batch_ms"]
    age = (F.unix_micros("ts") - F.unix_micros("at.ts")) / F.lit(1e6)
    found = latest_before(owned, gauges, bucket).select(
        *event, F.col("owner").alias("process_id"), F.col("series").alias("raw_name"), "value.name", "value.value", age.alias("age_seconds")
    )
    first = gauges.groupBy("owner").agg(F.min("at.ts").alias("first"))
    informed = owned.join(first, "owner").filter("first <= ts").select("driver", "seq").distinct()
    alone = batches.join(informed, ["driver", "seq"], "left_anti").select(*event)
    return found.unionByName(alone, allowMissingColumns=True)
