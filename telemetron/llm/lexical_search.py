"""Rank all documents for each query by the words they share.

Documents are indexed in shards: for every word of any query, the documents that hold it.  Words that few
documents hold are scored term at a time: their lists are summed into one list of accumulators.  That list
and the long lists are then read document at a time, each with the most it can add to a score.  Lists that
can't lift a document into the best ones any more aren't read through, only looked up.

A word found ``tf`` times in a document of ``n`` words adds ``w * (10**9 * tf // (1000 * tf + 8 * m))``, where
``m = 10 + 90 * n // (average n)`` and ``w`` is 1000 times the logarithm of the word's rarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from telemetron.llm.batches import map_texts, text_slices, texts_of
from telemetron.llm.decontamination import words_of
from telemetron.llm.stored import store_for_tasks
from telemetron.session import fresh_dir

#: Postings and documents of one shard, at most about so many.
SHARD_ENTRIES = 1 << 20
#: A list is short if at most one document in so many holds the word.
SHORT_LIST = 32
#: Documents read at once before the scores to beat are raised.
WINDOW = 1 << 13
#: Size of the table that marks the words of the queries, in bits; it is the same for any number of queries.
FILTER_BITS = 1 << 24
#: Distinct words that a task remembers.
KNOWN_WORDS = 1_000_000

_SHARD = (
    "lengths binary, terms array<binary>, sizes array<long>, places binary, counts binary, n_docs long, n_words long"
)


def _query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, term): the distinct words of each item."""

    def function(texts: list) -> dict:
        return {"terms": [sorted(set(words_of(text or b""))) for text in texts]}

    found = map_texts(queries, id_col, text_col, "terms array<binary>", lambda: function)
    return found.select(F.col(id_col).alias("item"), F.explode("terms").alias("term")).distinct()


def _marks(terms: DataFrame) -> bytes:
    """A table of ``FILTER_BITS`` bits in which the places of all terms are set."""
    bit = F.xxhash64("term").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = bytearray(FILTER_BITS // 8)
    for part, bits in parts.collect():
        table[(part - 1) * len(bits) : part * len(bits)] = bits
    return bytes(table)


class _Numbers(dict):
    """Numbers the words that are marked; any other word is number 0."""

    def __init__(self, marks: bytes):
        super().__init__()
        self.marks, self.words = marks, [b""]

    def __missing__(self, word: bytes) -> int:
        place = xxhash.xxh64_intdigest(word, 42) & (FILTER_BITS - 1)
        number = 0
        if self.marks[place >> 3] >> (place & 7) & 1:
            number = len(self.words)
            self.words.append(word)
        self[word] = number
        return number


def _index(docs: DataFrame, id_col: str, text_col: str, marks: bytes) -> DataFrame:
    """One row per shard: its documents' ids and numbers of words, and for each marked word where it is found."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)
    kind = docs.schema[id_col].dataType
    fields = [T.StructField("ids", T.ArrayType(kind)), *T.StructType.fromDDL(_SHARD).fields]
    types = {f.name: to_arrow_type(f.dataType) for f in fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers(shared.value)
        ids, lengths, keys, counts, held = [], [], [], [], 0

        def shard() -> pa.RecordBatch:
            key, n = np.concatenate(keys), np.concatenate(counts)
            order = np.argsort(key, kind="stable")
            key, n, length = key[order], n[order], np.concatenate(lengths)
            words, sizes = np.unique(key >> 32, return_counts=True)
            row = {
                "ids": pa.concat_arrays(ids).to_pylist(),
                "lengths": length.tobytes(),
                "terms": [numbers.words[w] for w in words],
                "sizes": sizes,
                "places": key.astype(np.uint32).tobytes(),
                "counts": n.tobytes(),
                "n_docs": int((length > 0).sum()),
                "n_words": int(length.sum()),
            }
            return pa.RecordBatch.from_arrays([pa.array([row[name]], t) for name, t in types.items()], list(types))

        for batch in batches:
            for part in text_slices(batch, "text"):
                words = [words_of(text or b"") for text in texts_of(part, "text")]
                length = np.array([len(own) for own in words], dtype=np.int64)
                number = np.concatenate([np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)) for own in words])
                place = np.repeat(np.arange(len(words)) + sum(map(len, lengths)), length)
                key, n = np.unique(((number << 32) | place)[number > 0], return_counts=True)
                ids.append(part.column("id"))
                lengths.append(length)
                keys.append(key)
                counts.append(n.astype(np.int64))
                held += len(key) + len(words)
                if held > SHARD_ENTRIES:
                    yield shard()
                    ids, lengths, keys, counts, held = [], [], [], [], 0
                    if len(numbers) > KNOWN_WORDS:
                        numbers = _Numbers(shared.value)
        if held:
            yield shard()

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(run, T.StructType(fields))


def parts_of_scores(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
    """What a word adds to a document's score before its weight, from its count and the document's length."""
    if 90 * n_docs * int(lengths.max(initial=0)) >= 1 << 63:
        m = np.array([10 + 90 * int(n) * n_docs // n_words for n in lengths], dtype=np.int64)
    else:
        m = 10 + 90 * lengths * n_docs // n_words
    return 10**9 * counts // (1000 * counts + 8 * m)


def _sum_by_place(places: list[np.ndarray], scores: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place, score = np.concatenate(places), np.concatenate(scores)
    order = np.argsort(place, kind="stable")
    place = place[order]
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    return place[starts], np.add.reduceat(score[order], starts) if len(starts) else score


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` documents with the highest sums above 0, best first.

    Each list has ascending places and what its word adds there.  Of equal scores the lower ``order`` comes first.
    """
    short = [x for x in lists if len(x[0]) * SHORT_LIST <= len(order)]
    long = [x for x in lists if len(x[0]) * SHORT_LIST > len(order)]
    readers = ([_sum_by_place(*zip(*short))] if short else []) + long
    readers = sorted(((int(score.max(initial=0)), place, score) for place, score in readers), key=lambda x: x[0])
    reach = np.cumsum([0, *(bound for bound, _, _ in readers)])  # the most that the first readers add together
    best_place, best_score, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    for start in range(0, len(order), WINDOW):
        # Documents found only in the first ``skipped`` lists can't reach the scores to beat.
        skipped = int(np.searchsorted(reach, least, "left")) - 1
        if skipped == len(readers):
            break
        inside = [slice(*np.searchsorted(place, (start, start + WINDOW))) for _, place, _ in readers[skipped:]]
        place, score = _sum_by_place(
            [reader[1][own] for reader, own in zip(readers[skipped:], inside)],
            [reader[2][own] for reader, own in zip(readers[skipped:], inside)],
        )
        for i in reversed(range(skipped)):
            able = score + reach[i + 1] >= least
            place, score = place[able], score[able]
            _, own_place, own_score = readers[i]
            at = np.searchsorted(own_place, place)
            found = own_place[np.minimum(at, len(own_place) - 1)] == place
            score[found] += own_score[at[found]]
        able = score >= least
        place, score = np.concatenate([best_place, place[able]]), np.concatenate([best_score, score[able]])
        first = np.lexsort((order[place], -score))[:k]
        best_place, best_score = place[first], score[first]
        if len(best_score) == k:
            least = int(best_score[-1])
    return best_place, best_score


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each query: the query's id, ``rank`` (from 1), the document's id and ``score``.

    Words are runs of letters and digits in the whole text, A-Z lower-cased; every character beyond ASCII counts as a
    letter.  Queries that share an id are one query with the words of all.  Equal scores are ranked by id, a null id
    last; repeated documents are ranked one by one.  Documents without a common word aren't listed, so null, empty
    and unmatched texts give no rows.  ``item_col`` and ``id_col`` must differ.
    """
    spark = docs.sparkSession
    terms = _query_terms(queries, item_col, item_text_col).checkpoint()
    folder = fresh_dir(spark, "word-index")
    _index(docs, id_col, text_col, _marks(terms)).write.parquet(folder)
    index = spark.read.parquet(folder)
    totals = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    n_docs, n_words = totals[0] or 0, totals[1] or 0
    held = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("x")).groupBy(F.col("x.terms").alias("term"))
    weight = F.floor(1000 * F.log((F.lit(2.0 * n_docs) + 2) / (2 * F.col("df") + 1)))
    weighted = held.agg(F.sum("x.sizes").alias("df")).select("term", weight.alias("weight")).filter("weight > 0")
    asked = terms.join(weighted, "term").groupBy("item").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
    read_queries = store_for_tasks(asked.select("item", "terms.term", "terms.weight"), "queries")
    item_type, id_type = queries.schema[item_col].dataType, docs.schema[id_col].dataType
    arrow = [to_arrow_type(item_type), to_arrow_type(id_type), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from search_shard(batch.slice(i, 1))

    def search_shard(row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        numbers = {name: np.frombuffer(row.column(name)[0].as_py(), t) for name, t in (("lengths", "<i8"), ("places", "<u4"), ("counts", "<i8"))}
        ids, places = row.column("ids")[0].values, numbers["places"].astype(np.int64)
        if not len(places):
            return
        parts = parts_of_scores(numbers["counts"], numbers["lengths"][places], n_docs, n_words)
        ends = np.cumsum(row.column("sizes")[0].values.to_numpy())
        lists = dict(zip(row.column("terms")[0].as_py(), zip([0, *ends.tolist()], ends.tolist())))
        order = np.empty(len(ids), np.int64)
        order[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
        for queries in read_queries():
            items, found, scores = [], [], []
            for at, (words, weights) in enumerate(zip(queries.column("term").to_pylist(), queries.column("weight").to_pylist())):
                own = [(*lists[word], weight) for word, weight in zip(words, weights) if word in lists]
                place, score = best_documents([(places[a:b], weight * parts[a:b]) for a, b, weight in own], order, k)
                items += [at] * len(place)
                found.append(place)
                scores.append(score)
            if items:
                columns = [queries.column("item").take(pa.array(items)), ids.take(pa.array(np.concatenate(found))), pa.array(np.concatenate(scores))]
                yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, arrow)], ["item", "id", "score"])

    schema = T.StructType([T.StructField("item", item_type), T.StructField("id", id_type), T.StructField("score", T.LongType())])
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = index.mapInArrow(run, schema).withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
