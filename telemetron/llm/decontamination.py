"""Find benchmark passages in training text with suffix arrays, and drop the documents that hold them.

Training text is taken in shards.  A shard's words become integers, and the suffixes that can match are
sorted by their first words: the shard's suffix array.  Every window of a benchmark item is then looked
up by binary search, which gives all places where it occurs word for word; windows found one after the other
in the same item are joined to the longest match.  Suffixes with a pair of neighbouring words that no item has
can't match and are left out of the array.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.batches import filter_texts, map_texts
from telemetron.session import fresh_dir, qualified_path

WINDOW_WORDS = 13
#: A document is contaminated if at least one word in so many lies in a benchmark passage.
WORDS_PER_HIT = 20
#: Benchmark text in one block of windows, which takes about 17 times as much memory.
BLOCK_BYTES = 1 << 20
#: Blocks that a task keeps in memory; of a larger benchmark, it reads the others again for every few megabytes of text.
BLOCKS_KEPT = 8

#: Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_PAIR_BITS = 22


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Places of word pairs in a table of 2 ** 22 marks."""
    mixed = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.astype(np.uint64)
    return (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _PAIR_BITS)


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}")[:, 0]


class BenchmarkWindows:
    """The distinct windows of a block of benchmark items, ready to be looked up in shards.

    A window is ``size`` neighbouring words of an item; an item of fewer words is one window.
    """

    def __init__(self, items: list[tuple[str, bytes]], size: int = WINDOW_WORDS):
        self.size = size
        self.numbers: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        owners = defaultdict(list)
        for number, (_, text) in enumerate(items):
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text))
            for start in range(max(1, len(words) - size + 1) if words else 0):
                owners[words[start : start + size]].append((number, start))
        #: Places of all windows in the items: of one window those from ``ends[i - 1]`` to ``ends[i]``.
        self.places = np.array([place for found in owners.values() for place in found], dtype=np.int64).reshape(-1, 2)
        self.ends = np.cumsum([len(found) for found in owners.values()], dtype=np.int64)
        self.lengths = np.array([len(w) for w in owners], dtype=np.int64)
        rows = np.array([w + (0,) * (size - len(w)) for w in owners], dtype=np.int64).reshape(-1, size)
        self.first = _keys(rows)
        self.last = _keys(np.where(np.arange(size) < self.lengths[:, None], rows, 0xFFFFFFFF))
        self.pairs = np.zeros(1 << _PAIR_BITS, dtype=bool)
        inside = np.arange(1, size) < self.lengths[:, None]
        self.pairs[_pairs(rows[:, :-1][inside], rows[:, 1:][inside])] = True

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, place) of every occurrence in a shard's word numbers, which end in ``size`` zeros."""
        if not len(self.lengths):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        end = len(words) - self.size
        possible = words[:end] > 0
        follows = self.pairs[_pairs(words[:-1], words[1:])]
        for k in range(int(self.lengths.min()) - 1):
            possible &= follows[k : k + end]
        places = np.flatnonzero(possible)
        keys = _keys(words[places[:, None] + np.arange(self.size)])
        order = np.argsort(keys, kind="stable")  # the suffix array
        keys = keys[order]
        low, high = np.searchsorted(keys, self.first, "left"), np.searchsorted(keys, self.last, "right")
        found = high - low
        window = np.repeat(np.arange(len(found)), found)
        within = np.arange(len(window)) - np.repeat(np.cumsum(found) - found, found)
        return window, places[order[low[window] + within]]


    def longest_matches(self, window: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rows (item, place in the item, place in the shard, words): the occurrences joined to matches that can't be extended."""
        if not len(window):
            return np.zeros((0, 4), dtype=np.int64)
        sizes = np.diff(self.ends, prepend=0)[window]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        item, start = self.places[np.repeat(self.ends[window] - sizes, sizes) + within].T
        place, words = np.repeat(place, sizes), np.repeat(self.lengths[window], sizes)
        order = np.lexsort((place, place - start, item))
        item, start, place, words = item[order], start[order], place[order], words[order]
        goes_on = (np.diff(item) == 0) & (np.diff(place) == 1) & (np.diff(start) == 1)
        first = np.flatnonzero(np.concatenate([[True], ~goes_on]))
        last = np.append(first[1:], len(item)) - 1
        return np.stack([item[first], start[first], place[first], place[last] - place[first] + words[last]], axis=1)


def search_shard(texts: list, blocks: Iterator[BenchmarkWindows]) -> dict:
    """Per text: its words, the words inside benchmark passages, the items these are from, and the longest matches."""
    words = [words_of(text or b"") for text in texts]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    starts = np.cumsum(counts + 1) - counts - 1  # a zero parts the texts
    total = int(counts.sum()) + len(texts)
    change = np.zeros(total + 1, dtype=np.int64)
    matches: list[list] = [[] for _ in texts]
    for block in blocks:
        numbers = np.zeros(total + block.size, dtype=np.int64)
        for start, own in zip(starts, words):
            numbers[start : start + len(own)] = np.fromiter(map(block.numbers.get, own, repeat(0)), np.int64, len(own))
        window, place = block.occurrences(numbers)
        np.add.at(change, place, 1)
        np.add.at(change, place + block.lengths[window], -1)
        found = block.longest_matches(window, place)
        text = np.searchsorted(starts, found[:, 2], "right") - 1
        found[:, 2] -= starts[text]
        for t, (item, item_start, start, length) in zip(text.tolist(), found.tolist()):
            matches[t].append((start, length, block.items[item], item_start))
    hit = np.concatenate([[0], np.cumsum(np.cumsum(change[:total]) > 0)])
    names = ("start", "words", "item_id", "item_start")
    return {
        "n_words": counts,
        "n_hit": hit[starts + counts] - hit[starts],
        "item_ids": [sorted({match[2] for match in own}) for own in matches],
        "matches": [[dict(zip(names, match)) for match in sorted(own)] for own in matches],
    }


def _searcher(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Callable[[], Callable]:
    """What makes a task's text function.  A benchmark of several blocks is kept in files and read block by block."""
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-size // block_bytes) or 1

    def block(i: int) -> BenchmarkWindows:
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i).collect()
        return BenchmarkWindows([(r["item"], bytes(r["text"])) for r in rows])

    spark = benchmark.sparkSession
    if n == 1:
        only = spark.sparkContext.broadcast(block(0))
        return lambda: lambda texts: search_shard(texts, iter([only.value]))
    store, folder = fs.FileSystem.from_uri(qualified_path(spark, fresh_dir(spark, "benchmark-windows")))
    store.create_dir(folder)
    for i in range(n):
        with store.open_output_stream(f"{folder}/{i}") as out:
            out.write(pickle.dumps(block(i)))

    def make() -> Callable:
        kept: dict[int, BenchmarkWindows] = {}

        def read() -> Iterator[BenchmarkWindows]:
            for i in range(n):
                found = kept.get(i)
                if found is None:
                    with store.open_input_stream(f"{folder}/{i}") as f:
                        found = pickle.loads(f.read())
                    if len(kept) < BLOCKS_KEPT:
                        kept[i] = found
                yield found

        return lambda texts: search_shard(texts, read())

    return make


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per document the benchmark passages in it: ``n_words``, ``n_hit`` (words inside passages), ``item_ids``
    (as strings, sorted as such) and ``matches``: each longest verbatim match, by its first word in the document, its
    number of words, its item and the first word there.

    Null and blank texts have no words and no matches; neither have items without words.  Items that
    share an id count as one, but a match lies in one of them.  An item without an id goes by the empty string.
    Repeated rows get the same result each.
    """
    match = "struct<start: long, words: long, item_id: string, item_start: long>"
    result = f"n_words long, n_hit long, item_ids array<string>, matches array<{match}>"
    return map_texts(docs, id_col, text_col, result, _searcher(benchmark, item_col, item_text_col, block_bytes))


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    return (n_hit > 0) & (n_hit * WORDS_PER_HIT >= n_words)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The documents, unchanged, that aren't contaminated with benchmark passages."""

    def keep(found: dict) -> list[bool]:
        return [not (h and h * WORDS_PER_HIT >= n) for n, h in zip(found["n_words"], found["n_hit"])]

    return filter_texts(docs, text_col, _searcher(benchmark, item_col, item_text_col, BLOCK_BYTES), keep)
