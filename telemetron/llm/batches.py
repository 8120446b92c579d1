"""Run a function over the whole texts of a table, a bounded number of bytes at a time.

A text function takes a list of texts (UTF-8 bytes, None for null) and returns its result columns as a
dict of equally long sequences.  ``make()`` builds one per task, so models load once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

TextFunction = Callable[[list], dict[str, Sequence]]

#: Text handed to a text function at once; a longer text comes alone.
SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, text_col: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` of at most ``limit`` bytes of text, or of one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def texts_of(batch: pa.RecordBatch, text_col: str) -> list:
    return batch.column(text_col).cast(pa.binary()).to_pylist()


def map_texts(docs: DataFrame, id_col: str, text_col: str, result: str, make: Callable[[], TextFunction]) -> DataFrame:
    """One row per row of ``docs``: its id and the columns ``result`` (a DDL string) of the text function.

    Other columns of ``docs`` are neither read nor returned, so their names can't clash.
    """
    fields = T.StructType.fromDDL(result).fields
    types = {f.name: to_arrow_type(f.dataType) for f in fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = function(texts_of(part, "text"))
                columns = [part.column("id"), *(pa.array(found[name], kind) for name, kind in types.items())]
                yield pa.RecordBatch.from_arrays(columns, [id_col, *types])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *fields])
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(run, schema)


def filter_texts(
    docs: DataFrame, text_col: str, make: Callable[[], TextFunction], keep: Callable[[dict[str, Sequence]], Sequence]
) -> DataFrame:
    """The rows of ``docs``, unchanged, for which ``keep`` of the text function's result is true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in text_slices(batch, text_col):
                kept = keep(function(texts_of(part, text_col)))
                yield part.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
