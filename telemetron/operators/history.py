"""Running progress metrics: the nine values after each event, in arrival order.

A plain running window partitioned by the grouping key would sort a whole
application's events in one task, and one application may hold a large share
of all events.  Instead this is a two-level scan:

1. All events are cut into ranges of about equally many rows, in the order of
   key and ``seq``.  Spark samples the boundaries, so uneven numbering and hot
   applications make no difference.
2. Per key and range, a hash aggregate computes the counter totals and the latest
   present durations; a window over the (few) ranges of a key turns these into
   prefixes: everything before the range.
3. A running window partitioned by (key, range) covers the range's own events,
   and the prefix is added back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetron import KEY
from telemetron.operators.progress import _DURATION_METRICS, progress_events
from telemetron.session import fresh_dir

DEFAULT_CHUNK_ROWS = 1 << 16

# Of more ranges, Spark would sample too few rows each to keep them even; they grow instead.
MAX_CHUNKS = 10_000


def assign_chunks(df: DataFrame, key: str, order: str = "seq", chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``chunk``: ranges of about ``chunk_rows`` consecutive rows, numbered in the order of ``key`` and ``order``.

    A large key spans several chunks and small keys share one.  Rows equal in both columns are never parted.  The rows
    are written once below the checkpoint folder, as sampled boundaries may differ from run to run.
    """
    chunks = min(MAX_CHUNKS, -(-df.count() // chunk_rows)) or 1
    folder = fresh_dir(df.sparkSession, "chunks")
    df.repartitionByRange(chunks, key, order).withColumn("chunk", F.spark_partition_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def running(chunked: DataFrame, key: str, order: str, values: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add running values over each ``key`` up to and including every row, in ``order``.

    ``chunked`` comes from :func:`assign_chunks`.  ``values`` maps a new column's name to what runs: ``sum`` or ``xor``
    (null counts as 0), or ``last`` (the latest value that isn't null), and a column.
    """
    whole, before, upto = [], [], []
    earlier = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(key, "chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for name, (kind, column) in values.items():
        part, total = f"{name} in chunk", f"{name} before"
        if kind == "last":
            whole.append(F.max_by(column, F.when(column.isNotNull(), F.col(order))).alias(part))
            before.append(F.last(part, ignorenulls=True).over(earlier).alias(total))
            upto.append(F.coalesce(F.last(column, ignorenulls=True).over(inside), F.col(total)).alias(name))
        else:
            add = F.sum if kind == "sum" else F.bit_xor
            whole.append(add(column).alias(part))
            before.append(F.coalesce(add(part).over(earlier), F.lit(0)).alias(total))
            own = F.coalesce(add(column).over(inside), F.lit(0))
            upto.append((own + F.col(total) if kind == "sum" else own.bitwiseXOR(F.col(total))).alias(name))
    totals = chunked.groupBy(key, "chunk").agg(*whole).select(key, "chunk", *before)
    return chunked.join(totals, [key, "chunk"]).select(*[chunked[c] for c in chunked.columns], *upto)


def progress_history(progress: DataFrame, keys: list[str] | None = None,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per event with the nine metrics over its key's events up to and including it.

    Repeated events are kept; of two identical copies one gets the lower
    ``batches_total``, so ``batches_total`` numbers a key's events 1, 2, 3, ...
    """
    keys = list(keys or KEY)
    events = progress_events(progress).select(F.struct(*keys).alias("gk"), "*").drop(*keys)
    rows = F.col("num_input_rows")
    history = running(assign_chunks(events, "gk", "seq", chunk_rows), "gk", "seq", {
        "batches_total": ("sum", F.lit(1)),
        "input_rows_total": ("sum", rows),
        "completed_non_empty_jobs": ("sum", F.when(rows > 0, 1)),
        **{metric: ("last", F.col(c)) for c, metric in _DURATION_METRICS.items()},
    })
    return history.select(
        *[F.col("gk")[k].alias(k) for k in keys],
        "seq",
        "ts",
        "batches_total",
        "input_rows_total",
        "completed_non_empty_jobs",
        rows.alias("num_input_rows_for_job"),
        "input_rows_per_second",
        "processed_rows_per_second",
        *[F.coalesce(metric, F.lit(0)).cast("bigint").alias(metric) for metric in _DURATION_METRICS.values()],
    )
