"""Searches against brute-force versions in plain Python, over small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetron.llm import lexical_search, vector_search


def words(text: str | None) -> list:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_ranking(docs: list, items: list, k: int) -> dict:
    counts = [(i, Counter(words(text))) for i, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_words = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item].update(words(text))
    out = {}
    for item, terms in asked.items():
        scored = []
        for i, c in counts:
            m = 100 - 90 + 90 * c.total() * n_docs // n_words if c else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms if c[t]
            )
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out[item] = [(rank, row[3], -row[0]) for rank, row in enumerate(sorted(scored)[:k], 1)]
    return out


def test_ranking_equals_brute_force(spark, odd_docs, no_docs, texts):
    items = [(i, texts[i]) for i in range(0, 51, 3)] + [(1, "the"), (1, "größe"), (2, None), (None, "ships night"), (5, "nowhere"), (3, texts[4])]
    queries = spark.createDataFrame([(i, t, 1, "x") for i, t in items], "item_id long, text string, score long, id string")
    rows = [*texts.items(), (3, texts[3]), (40, texts[40]), (None, None)]
    want = brute_ranking(rows, items, 10)
    got = defaultdict(list)
    for r in lexical_search.rank_documents(odd_docs, queries).collect():
        got[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    assert {i: sorted(own) for i, own in got.items()} == {i: own for i, own in want.items() if own}
    assert lexical_search.rank_documents(no_docs, queries).count() == 0
    assert lexical_search.rank_documents(odd_docs, queries.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 50, 40_000])
def test_short_and_long_lists_together(n):
    """Made-up lists: some of them hold a tenth of the documents or more, others a few; many scores are equal."""
    rng = np.random.default_rng(n)
    order = rng.permutation(n)
    for share in ([0.5, 0.001, 0.0005], [0.9, 0.3, 0.2, 0.1], [0.001] * 3, [1.0], []):
        lists = [(np.flatnonzero(rng.random(n) < s), int(10 / s)) for s in share]
        lists = [(p, rng.integers(1, 4, len(p)) * top) for p, top in lists if len(p)]
        total = np.zeros(n, dtype=np.int64)
        for place, score in lists:
            total[place] += score
        want = sorted(np.flatnonzero(total).tolist(), key=lambda i: (-total[i], order[i]))[:10]
        place, score = lexical_search.best_documents(lists, order, 10)
        assert place.tolist() == want and score.tolist() == total[want].tolist()


def test_very_long_documents_keep_whole_numbers():
    lengths = np.array([1, 10**12], dtype=np.int64)
    got = lexical_search.parts_of_scores(np.array([3, 3]), lengths, 10**9, 10**13)
    assert got.tolist() == [10**9 * 3 // (3000 + 8 * (10 + 90 * int(n) * 10**9 // 10**13)) for n in lengths]


def brute_neighbours(rows: list, is_query, k: int) -> list:
    usable = [(at, i, v) for at, (i, v) in enumerate(rows) if v is not None and None not in v]
    out = []
    for at, i, v in usable:
        if is_query(i):
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j is None, j or 0) for own, j, w in usable if own != at)
            out += [(i, rank, None if none else j, -s) for rank, (s, none, j) in enumerate(scored[:k], 1)]
    return sorted(out, key=str)


def test_neighbours_equal_brute_force(spark):
    rng = random.Random(6)
    rows = [(i, [rng.randint(-9, 9) for _ in range(8)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 340)]  # many copies, so that ids decide
    rows += [(400, None), (405, [1, None]), (410, []), (415, [5, -7]), (420, [1 << 40] * 8), (425, [3] * 12), (5, rows[5][1]), (None, [9] * 8)]
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, vector array<long>, id string, row int")
    found = vector_search.nearest_vectors(frame.repartition(3), F.col("vec_id") % 5 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_neighbours(rows, lambda i: i is not None and i % 5 == 0, 5)
    assert vector_search.nearest_vectors(frame, F.lit(False)).count() == 0
    assert vector_search.nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("top", [20, 1 << 31])
def test_bounds_leave_no_neighbour_out(top):
    """Several blocks, so that scores to beat are known; clusters, so that most vectors can be passed over."""
    rng = np.random.default_rng(top)
    centres = rng.integers(-top, top, (20, 16))
    matrix = (centres[rng.integers(0, 20, 9000)] + rng.integers(-2, 3, (9000, 16))).T
    shard = vector_search.Shard(matrix, rng.permutation(9000))
    for at in range(0, 9000, 450):
        score = [sum(int(a) * int(b) for a, b in zip(matrix[:, at], v)) for v in matrix.T.tolist()]
        want = sorted((i for i in range(9000) if i != at), key=lambda i: (-score[i], shard.order[i]))[:5]
        place, found = shard.best(matrix[:, at], 5, at)
        assert place.tolist() == want and [int(s) for s in found] == [score[i] for i in want]
