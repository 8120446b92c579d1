"""One checksum for the ids of each group, however many there are."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def digest_of_ids(rows: DataFrame, group: list[str], id_col: str) -> DataFrame:
    """Per group of longs its ``ids_sha256``: the lower-case hex SHA-256 of its ids, ascending and joined by commas.

    Spark sorts the ids; a task reads them in order and holds none of them, so a group may have any size.
    """
    places = [f"g{i}" for i in range(len(group))]
    schema = ", ".join([*(f"{p} long" for p in places), "ids_sha256 string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            keys, done = list(zip(*(batch.column(p).to_pylist() for p in places))), []
            ids, start = batch.column("id").to_pylist(), 0
            while start < len(keys):
                end = start
                while end < len(keys) and keys[end] == keys[start]:
                    end += 1
                text = ",".join(map(str, ids[start:end])).encode()
                if keys[start] == current:
                    digest.update(b"," + text)
                else:
                    if digest:
                        done.append((*current, digest.hexdigest()))
                    current, digest = keys[start], hashlib.sha256(text)
                start = end
            if done:
                yield _batch(done)
        if digest:
            yield _batch([(*current, digest.hexdigest())])

    def _batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], [*places, "ids_sha256"])

    named = rows.select(*(F.col(c).alias(p) for c, p in zip(group, places)), F.col(id_col).alias("id"))
    digests = named.repartition(*places).sortWithinPartitions(*places, "id").mapInArrow(run, schema)
    return digests.select(*(F.col(p).alias(c) for c, p in zip(group, places)), "ids_sha256")
