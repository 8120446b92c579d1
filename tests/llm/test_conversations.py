"""The conversation trie against plain Python; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from telemetron.llm import conversation_trie, id_digests, queries

COLUMNS = "conv_id long, turn int, role string, text string, depth string, a string, conv string, chunk string"


def brute_nodes(conversations: dict) -> list:
    """Per node: its smallest member, depth, parent's smallest member, members, children, leaves, saved bytes, and who ends there."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved, digest))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def conversations() -> dict:
    rng = random.Random(12)
    out = {c: [(rng.choice(["user", "bot"]), rng.choice(["hi", "né", ""])) for _ in range(rng.randint(0, 6))] for c in range(-3, 60)}
    out |= {100 + c: [("user", "hello"), ("bot", "what now?")] for c in range(30)}  # many copies
    out[200] = [("user", "on and on")] * 120  # a very long one, and one that leaves it late
    out[201] = [("user", "on and on")] * 110 + [("bot", "stop")]
    return out


def rows_of(conversations: dict) -> list:
    """Empty roles and texts are null in some rows, and so is the first turn's number."""
    return [
        (c, None if d == 0 else d, role, text or (None if c % 2 else ""), "x", "x", "x", "x")
        for c, turns in conversations.items()
        for d, (role, text) in enumerate(turns)
    ]


@pytest.mark.parametrize("container_turns, chunk_rows", [(1 << 14, 1 << 16), (40, 70), (1, 1000)])
def test_trie_equals_brute_force(spark, conversations, container_turns, chunk_rows):
    turns = spark.createDataFrame([*rows_of(conversations), (None, 1, "user", "lost", "x", "x", "x", "x")], COLUMNS).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,), (5,)], "conv_id long")
    nodes, ends = conversation_trie.conversation_trie(turns, ids, container_turns=container_turns, chunk_rows=chunk_rows)
    digests = {(r["a"], r["b"]): r["ids_sha256"] for r in id_digests.digest_of_ids(ends, ["a", "b"], "conv_id").collect()}
    empty = hashlib.sha256(b"").hexdigest()
    got = [(*r[2:], digests.get((r["a"], r["b"]), empty)) for r in nodes.select("a", "b", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes").collect()]
    assert sorted(got, key=str) == brute_nodes(conversations)


def test_no_conversations(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert queries.shared_beginnings(none, none).count() == 0
    only_ids = spark.createDataFrame([(4,), (2,)], "conv_id long")
    assert [tuple(r)[:7] for r in queries.shared_beginnings(none, only_ids).collect()] == [(2, 0, None, 2, 0, 1, 0)]


def test_repeated_turns_count_each(spark):
    rows = [(1, 1, "u", "x")] * 2 + [(2, 1, "u", "x"), (2, 2, "u", "x"), (3, 7, "u", "x")]
    nodes, _ = conversation_trie.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sorted((r["depth"], r["n_convs"], r["n_leaves"], r["saved_bytes"]) for r in nodes.collect()) == [(0, 3, 1, 3), (1, 3, 1, 3), (2, 2, 1, 1)]
