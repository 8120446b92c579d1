"""Exact nearest neighbours by inner product, with MaxScore.

Vectors hold whole numbers.  A query's dimensions are its terms, and a shard's postings of a term are the
components of all its vectors in that dimension.  The most that a term can add to a score, over a block of
vectors, is its bound.  Terms whose bounds together can't reach the query's best scores so far aren't
essential: the others are summed for the whole block, these only for vectors that still can get there.
The best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from telemetron.llm.stored import read_in_tasks
from telemetron.session import fresh_dir

#: Components that a task holds in memory at once.
SHARD_CELLS = 1 << 22
#: Vectors that share one set of bounds.
BLOCK = 1 << 12
#: Sums of whole numbers below this limit are exact in floating point.
EXACT = 1 << 53


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A row per dimension and a column per vector; shorter vectors end in zeros."""
    ends = vectors.offsets.to_numpy()
    sizes = np.diff(ends)
    out = np.zeros((int(sizes.max(initial=0)), len(vectors)), dtype=np.int64)
    owner = np.repeat(np.arange(len(vectors)), sizes)
    out[np.arange(ends[0], ends[-1]) - ends[:-1][owner], owner] = vectors.flatten().to_numpy()
    return out


def _size(numbers: np.ndarray) -> int:
    """The largest absolute value."""
    return max(int(numbers.max(initial=0)), -int(numbers.min(initial=0)))


class Shard:
    """Vectors in blocks, each with the least and the greatest component of every dimension."""

    def __init__(self, matrix: np.ndarray, order: np.ndarray):
        self.matrix, self.order, self.size = matrix, order, _size(matrix)
        self.blocks = [slice(i, i + BLOCK) for i in range(0, matrix.shape[1], BLOCK)]
        self.numbers: dict[type, np.ndarray] = {}
        self.least = np.stack([matrix[:, b].min(axis=1) for b in self.blocks])
        self.greatest = np.stack([matrix[:, b].max(axis=1) for b in self.blocks])

    def best(self, query: np.ndarray, k: int, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` vectors with the highest inner products, best first.

        The vector at the place ``own`` is left out.  Of equal scores the lower ``order`` comes first.
        """
        shared = min(len(query), len(self.matrix))
        kind = float if self.size * _size(query) * max(shared, 1) < EXACT else object  # else Python's own whole numbers
        if kind not in self.numbers:
            self.numbers[kind] = self.matrix.astype(kind)
        numbers, query = self.numbers[kind][:shared], query[:shared].astype(kind)
        best_place, best_score, least = np.zeros(0, np.int64), np.zeros(0, kind), None
        for at, block in enumerate(self.blocks):
            bounds = np.maximum(query * self.least[at, :shared], query * self.greatest[at, :shared])
            bounds = np.maximum(bounds, 0)
            terms = np.argsort(bounds, kind="stable")
            reach = np.concatenate([np.zeros(1, kind), np.cumsum(bounds[terms])])  # the most that the first terms add
            inessential = 0 if least is None else max(0, int(np.searchsorted(reach, least, "left")) - 1)
            essential = terms[inessential:]
            score = query[essential] @ numbers[essential, block] if len(essential) else np.zeros(numbers[:, block].shape[1], kind)
            place = np.arange(block.start, block.start + len(score))
            if own is not None:
                score, place = score[place != own], place[place != own]
            for i in reversed(range(inessential)):
                able = score + reach[i + 1] >= least
                score, place = score[able], place[able]
                score = score + query[terms[i]] * numbers[terms[i], place]
            if least is not None:
                score, place = score[score >= least], place[score >= least]
            place, score = np.concatenate([best_place, place]), np.concatenate([best_score, score])
            if len(score) > k:
                near = score >= np.partition(score, len(score) - k)[len(score) - k]
                place, score = place[near], score[near]
            by_id = np.argsort(self.order[place])
            first = by_id[np.argsort(-score[by_id], kind="stable")][:k]
            best_place, best_score = place[first], score[first]
            if len(best_score) == k:
                least = best_score[-1]
        return best_place, best_score


def _longs(scores: list) -> pa.Array:
    low, high = -(1 << 63), (1 << 63) - 1
    return pa.array([min(max(int(s), low), high) for s in scores], pa.int64())


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query: ``query_id``, ``rank`` (from 1), the id, ``score``.

    ``vector_col`` is an array of longs.  Rows for which ``is_query`` is true are the queries; all rows but the query's own are
    searched.  Null vectors and those that hold a null take no part; where lengths differ, missing components are 0.  Equal
    scores are ranked by id, a null id last.  Rows that repeat an id are vectors of their own, and queries of their own.
    A score beyond 64 bits is the nearest long.
    """
    spark, folder = vectors.sparkSession, fresh_dir(vectors.sparkSession, "vectors")
    usable = F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull())
    vectors.filter(usable).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    ).write.partitionBy("is_query").parquet(folder)
    id_type = vectors.schema[id_col].dataType
    schema = T.StructType(
        [T.StructField("row", T.LongType()), T.StructField("query_id", id_type), T.StructField("id", id_type), T.StructField("score", T.LongType())]
    )
    stored = spark.read.schema(T.StructType([schema["row"], schema["id"], T.StructField("vector", T.ArrayType(T.LongType())), T.StructField("is_query", T.BooleanType())])).parquet(folder)
    best_first = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    if stored.filter("is_query").isEmpty():
        found = spark.createDataFrame([], schema)
    else:
        found = stored.select("row", "id", "vector").mapInArrow(
            _searcher(read_in_tasks(f"{folder}/is_query=true", spark), to_arrow_type(id_type), k), schema
        )
    ranked = found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _searcher(read_queries, id_type: pa.DataType, k: int):
    """What searches a task's vectors, a shard at a time, for the neighbours of all queries."""

    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.combine_chunks()
        own, ids = rows.column("row").to_numpy(), rows.column("id").combine_chunks()
        places = {row: place for place, row in enumerate(own.tolist())}
        order = np.empty(len(own), np.int64)
        order[pc.sort_indices(ids).to_numpy()] = np.arange(len(own))
        shard = Shard(_matrix(rows.column("vector").combine_chunks()), order)
        for queries in read_queries():
            matrix, numbers = _matrix(queries.column("vector")), queries.column("row").to_pylist()
            asked, found, scores = [], [], []
            for i, number in enumerate(numbers):
                place, score = shard.best(matrix[:, i], k, places.get(number))
                asked += [i] * len(place)
                found += place.tolist()
                scores += score.tolist()
            at = pa.array(asked, pa.int64())
            columns = [queries.column("row").take(at), queries.column("id").take(at).cast(id_type), ids.take(pa.array(found, pa.int64())), _longs(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "query_id", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cells = [], 0
        for batch in batches:
            widest = max(1, pc.max(pc.list_value_length(batch.column("vector"))).as_py() or 1)
            step = max(1, SHARD_CELLS // widest)
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                if held and cells + part.num_rows * widest > SHARD_CELLS:
                    yield from search(pa.Table.from_batches(held))
                    held, cells = [], 0
                held.append(part)
                cells += part.num_rows * widest
        if held:
            yield from search(pa.Table.from_batches(held))

    return run
