"""A trie of conversations: which of them begin with the same turns, and what is saved by reading those once.

Every turn gets a hash, and so does every sequence of first turns: a node.  Conversations are suffix containers
below a few trie heads.  A container with too many turns bursts by the next turn into smaller ones, and its node
becomes a head; how often that happens follows from the number of turns below each node, counted at once.  The
remaining containers fit in memory: their suffixes are sorted and swept into nodes.  What the nodes below a head
add up to is summed along the conversations that lead there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from telemetron.operators.history import DEFAULT_CHUNK_ROWS, assign_chunks, running

#: Turns that a container holds at most; a larger one bursts.
CONTAINER_TURNS = 1 << 14

#: Tasks that share the conversations which begin with the same node.
SPREAD = 64

_NODE = ["a", "b"]
_SWEPT = "a long, b long, parent_a long, parent_b long, depth long, n_convs long, n_children long, n_leaves long, saved long, top boolean"


def turn_paths(
    turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Per turn its place in its conversation (``depth``, from 1), its node (a, b), the node before it and its bytes."""
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    hashes = [F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b")]
    rows = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.struct(F.col(turn_col).alias("turn"), *hashes).alias("order"), F.octet_length(text).cast("long").alias("bytes")
    )
    placed = running(assign_chunks(rows, "conv", "order", chunk_rows), "conv", "order", {"depth": ("sum", F.lit(1))})
    own = placed.select("conv", "chunk", "depth", "bytes", F.xxhash64("depth", "order.a", "order.b").alias("own_a"), F.xxhash64("order.b", "depth", "order.a").alias("own_b"))
    path = running(own, "conv", "depth", {"a": ("xor", F.col("own_a")), "b": ("xor", F.col("own_b"))})
    return path.select(
        "conv", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"), "bytes"
    )


class _Node:
    """A node being swept: what is known of its subtree so far."""

    __slots__ = ("key", "size", "convs", "first", "leaves", "saved", "children")

    def __init__(self, key: tuple, size: int):
        self.key, self.size, self.convs, self.first, self.leaves, self.saved, self.children = key, size, 0, None, 0, 0, []

    def add(self, convs: int, first) -> None:
        self.convs += convs
        self.first = first if self.first is None else min(self.first, first)


def sweep(suffixes: list[tuple[list, list, object, int]]) -> Iterator[tuple[_Node, _Node | None, int]]:
    """(node, its parent, its place in the suffix) for each distinct beginning of the suffixes.

    A suffix has the keys of its nodes, their sizes, the conversation it stands for and how many are equal to it.
    All begin with the same node, which has no parent here.
    """
    open_nodes: list[_Node] = []

    def close() -> Iterator[tuple[_Node, _Node | None, int]]:
        node = open_nodes.pop()
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * node.size
        for child in node.children:
            yield child, node, len(open_nodes) + 1
        if open_nodes:
            parent = open_nodes[-1]
            parent.add(node.convs, node.first)
            parent.leaves += node.leaves
            parent.saved += node.saved
            parent.children.append(node)
        else:
            yield node, None, 0

    for keys, sizes, conv, copies in sorted(suffixes, key=lambda suffix: suffix[0]):
        shared = 0
        while shared < min(len(open_nodes), len(keys)) and open_nodes[shared].key == keys[shared]:
            shared += 1
        while len(open_nodes) > shared:
            yield from close()
        open_nodes += [_Node(key, size) for key, size in zip(keys[shared:], sizes[shared:])]
        open_nodes[-1].add(copies, conv)
    while open_nodes:
        yield from close()


def _sweep_containers(boxed: DataFrame) -> DataFrame:
    """The nodes of all containers; ``parent_conv`` is null for a container's first node."""
    kind = boxed.schema["conv"].dataType
    schema = T.StructType([*T.StructType.fromDDL(_SWEPT).fields, T.StructField("conv", kind), T.StructField("parent_conv", kind)])
    arrow = [to_arrow_type(f.dataType) for f in schema]

    def nodes(rows: pa.Table) -> pa.RecordBatch:
        columns = {name: rows.column(name).to_pylist() for name in rows.column_names}
        keys = list(zip(columns["a"], columns["b"]))
        starts = [i for i, conv in enumerate(columns["conv"]) if not i or conv != columns["conv"][i - 1]]
        suffixes = [
            (keys[i:j], columns["bytes"][i:j], columns["conv"][i], columns["copies"][i]) for i, j in zip(starts, [*starts[1:], len(keys)])
        ]
        depth, before = columns["depth"][0], (columns["parent_a"][0], columns["parent_b"][0])
        found = [
            (*node.key, *(parent.key if parent else before), depth + place, node.convs, len(node.children), node.leaves, node.saved,
             parent is None, node.first, parent.first if parent else None)
            for node, parent, place in sweep(suffixes)
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), arrow)], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                if not batch.num_rows:
                    continue
                held.append(batch)
            if not held:
                continue
            rows = pa.Table.from_batches(held)
            tops = np.stack([rows.column(c).to_numpy() for c in ("top_a", "top_b")], axis=1)
            cuts = [0, *(np.flatnonzero((tops[1:] != tops[:-1]).any(axis=1)) + 1).tolist()]
            if batch is None:
                cuts.append(len(rows))
            for i, j in zip(cuts, cuts[1:]):
                yield nodes(rows.slice(i, j - i))
            held = rows.slice(cuts[-1]).to_batches()

    ordered = boxed.repartition("top_a", "top_b").sortWithinPartitions("top_a", "top_b", "conv", "depth")
    return ordered.mapInArrow(run, schema)


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    container_turns: int = CONTAINER_TURNS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and for each conversation the node where it ends.

    A node is a distinct sequence of first turns, each a role and a text; the root (``depth`` 0) is the empty one.
    ``nodes``: its key (``a``, ``b``), ``depth``, ``conv_id`` (the smallest conversation that begins with it),
    ``parent_conv_id`` (its parent's; null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children
    in its subtree, itself included) and ``saved_bytes`` (over its subtree, the text that need not be read again).
    ``ends``: ``conv_id``, ``a``, ``b``.

    Turns are put in the order of ``turn_col``, null first; turns with the same number are ordered by a hash.  Null
    roles and texts are empty.  ``conversations`` lists ids of conversations that may have no turns.  Repeated turns
    count as often as they occur.  Turns without an id belong to no conversation and are left out.
    """
    path = turn_paths(turns, id_col, turn_col, role_col, text_col, chunk_rows).checkpoint()
    started = path.filter("depth = 1").select("conv")
    every = started
    if conversations is not None:
        ids = conversations.select(F.col(id_col).alias("conv")).dropna().distinct()
        every = started.union(ids.join(started, "conv", "left_anti"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = every.select("conv", zero.alias("depth"), zero.alias("a"), zero.alias("b"), none.alias("parent_a"), none.alias("parent_b"), zero.alias("bytes"))
    path = path.union(roots)
    ends = path.groupBy("conv").agg(F.max("depth").alias("length"), F.max_by(F.struct(*_NODE), "depth").alias("end")).checkpoint()

    # Equal conversations are one sequence from here on.
    sequences = ends.groupBy("end").agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("copies"), F.max("length").alias("length"))
    path = path.join(sequences.select("conv", "copies", "length"), "conv")
    below = path.groupBy(*_NODE).agg(F.sum(F.col("length") - F.col("depth") + 1).alias("turns"))
    places = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("place")
    burst = below.filter(F.col("turns") > container_turns).select(*_NODE, F.lit(True).alias("head"), places)
    place = F.pmod(F.xxhash64("conv"), F.lit(SPREAD)).cast("int")
    path = path.withColumn("place", place).join(burst, [*_NODE, "place"], "left").drop("place").checkpoint()

    inside, above = path.filter("head is null"), path.filter("head")
    tops = inside.groupBy("conv").agg(F.min_by(F.struct(*_NODE), "depth").alias("top"))
    boxed = inside.join(tops, "conv").select("*", F.col("top.a").alias("top_a"), F.col("top.b").alias("top_b")).drop("top", "head", "length")
    swept = _sweep_containers(boxed).checkpoint()
    heads = _heads(above, swept.filter("top"))
    first = heads.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv").alias("above"))
    nodes = swept.drop("top").unionByName(heads.withColumn("parent_conv", F.lit(None).cast(swept.schema["conv"].dataType)))
    nodes = nodes.join(first, ["parent_a", "parent_b"], "left").select(
        *_NODE,
        "depth",
        F.col("conv").alias(id_col),
        F.coalesce("parent_conv", "above").alias(f"parent_{id_col}"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_bytes"),
    )
    return nodes, ends.select(F.col("conv").alias(id_col), "end.a", "end.b")


def _heads(above: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes above all containers, from the part of each path that lies there and the containers' first nodes."""
    counted = above.groupBy(*_NODE).agg(
        *(F.max(c).alias(c) for c in ("parent_a", "parent_b", "depth", "bytes")), F.sum("copies").alias("n_convs"), F.min("conv").alias("conv")
    )
    # A node's own part lies on the path of its first conversation, which also leads through all nodes above it.
    parts = counted.select("conv", "depth", F.lit(0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")).union(
        tops.select("conv", "depth", "n_leaves", "saved")
    )
    steps = above.join(parts.select("conv").distinct(), "conv", "left_semi").select("conv", "depth", *_NODE)
    both = parts.unionByName(steps, allowMissingColumns=True).withColumn("order", F.struct(-F.col("depth"), F.col("a").isNotNull()))
    sums = running(assign_chunks(both, "conv", "order"), "conv", "order", {"n_leaves": ("sum", F.col("leaves")), "all_saved": ("sum", F.col("saved"))})
    totals = sums.filter("a is not null").groupBy(*_NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("all_saved").alias("saved"))
    up = ["parent_a", "parent_b"]
    children = counted.select(*up).union(tops.select(*up)).dropna().groupBy(*up).agg(F.count(F.lit(1)).alias("n_children"))
    children = children.select(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), "n_children")
    return counted.drop("bytes").join(totals, _NODE).join(children, _NODE)
