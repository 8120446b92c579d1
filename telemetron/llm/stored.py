"""A table that every task reads by itself, a few rows at a time, such as the queries of a search."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from telemetron.session import fresh_dir, qualified_path

ROWS_AT_ONCE = 1024


def read_in_tasks(path: str, spark: SparkSession) -> Callable[[], Iterator[pa.RecordBatch]]:
    """A function for tasks that goes through the Parquet folder ``path``, of which one batch is in memory at a time."""
    location = qualified_path(spark, path)

    def batches() -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(location)
        for part in ds.dataset(folder, filesystem=store, format="parquet").get_fragments():
            yield from part.to_batches(batch_size=ROWS_AT_ONCE, use_threads=False, batch_readahead=1, fragment_readahead=1)

    return batches


def store_for_tasks(rows: DataFrame, name: str) -> Callable[[], Iterator[pa.RecordBatch]]:
    """Write ``rows`` below the checkpoint folder and return the function that reads them."""
    folder = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return read_in_tasks(folder, rows.sparkSession)
