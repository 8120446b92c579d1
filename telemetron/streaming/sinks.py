"""Idempotent micro-batch outputs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

EPOCH = "epoch"


def write_epoch(batch: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to ``path/epoch=<id>``, replacing a previous attempt."""
    batch.write.mode("overwrite").parquet(f"{path}/{EPOCH}={epoch_id}")


def epoch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function writing each (transformed) micro-batch under its epoch."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(transform(batch) if transform else batch, path, epoch_id)

    return run


def run_until_caught_up(writer) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which timers need; the session's own setting comes back."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)
