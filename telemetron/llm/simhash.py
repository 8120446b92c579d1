"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits.  Two fingerprints within four bits agree up to two bits in one of their two
32-bit segments.  So each distinct fingerprint is entered under its segments and everything one bit
around them: two that are close meet under a common entry, where their complete distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.batches import map_texts
from telemetron.llm.components import connected_components
from telemetron.llm.spread import totals, with_totals
from telemetron.session import fresh_dir

#: Largest distance that the segment entries are proven to find.
MAX_BITS = 4
#: Fingerprints under one entry that one task compares; more are dealt out by pairs of blocks.
BLOCK = 4096
#: Hashes whose bits a 16-bit lane can sum.
LANE_MAX = 65535


def shingle_hashes(text: bytes, words_per_shingle: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of words of the text, ASCII letters lower-cased, repeats included."""
    words = text.lower().split()
    if len(words) < words_per_shingle:
        runs = [b" ".join(words)] if words else []
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, runs, repeat(42))), dtype=">u8").astype(np.uint64)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """For each array of hashes the 64-bit number whose bits are set in over half of them; 0 for none."""
    blocks = [part for h in hashes for part in np.split(h, range(LANE_MAX, len(h), LANE_MAX)) if len(part)]
    counts = np.array([len(h) for h in hashes])
    ones = np.zeros((len(hashes), 64), dtype=np.int64)
    if blocks:
        starts = np.cumsum([0, *(len(part) for part in blocks[:-1])])
        owner = np.repeat(np.arange(len(hashes)), -(-counts // LANE_MAX))
        joined = np.concatenate(blocks)
        for bit in range(16):  # four bits at once, each summed in a 16-bit lane of its own
            sums = np.add.reduceat((joined >> np.uint64(bit)) & np.uint64(0x0001000100010001), starts)
            np.add.at(ones[:, bit::16], owner, sums.view(np.uint16).reshape(-1, 4))
    return np.packbits(2 * ones > counts[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 4) -> DataFrame:
    """Per document its fingerprint, as the signed long with the same 64 bits.

    A text of fewer words is one shingle; null, empty and blank texts have fingerprint 0.
    """

    def function(texts: list) -> dict:
        prints = majority_bits([shingle_hashes(text or b"", words_per_shingle) for text in texts])
        return {"fingerprint": prints.view(np.int64)}

    return map_texts(docs, id_col, text_col, "fingerprint long", lambda: function)


def close_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions of linked fingerprints: enough pairs to connect all that are linked, fewer than there are prints."""
    prints = prints.view(np.uint64)  # of a signed number, numpy counts the bits of its absolute value
    links, rest = [], np.arange(len(prints))
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= max_bits
            links += [(int(at), int(i)) for i in rest[near]]
            reached += rest[near].tolist()
            rest = rest[~near]
    return links


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between the distinct longs of ``fingerprint`` that connect all within ``max_bits`` of each other.

    Under one entry only a spanning forest is returned, never all pairs.  Entries of over ``block``
    fingerprints are divided into blocks, and each pair of blocks is one group of bounded size.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    balls = F.array(F.lit(0).cast("long"), *(F.lit(1 << i).cast("long") for i in range(32)))
    low, high = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fingerprint", 32)
    entries = distinct.select(
        "fingerprint",
        F.explode(
            F.concat(
                F.transform(balls, lambda x: low.bitwiseXOR(x)),
                F.transform(balls, lambda x: high.bitwiseXOR(x) + F.lit(1 << 32)),
            )
        ).alias("entry"),
    )
    counts = totals(entries, "entry", "fingerprint", F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = with_totals(entries, counts, "entry", "fingerprint")
    blocks = F.ceil(F.col("n") / block)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    groups = (
        shared.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("entry", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint")
        .repartition("entry", "i", "j")
        .sortWithinPartitions("entry", "i", "j")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 4), dtype=np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            starts = np.flatnonzero((held[1:, :3] != held[:-1, :3]).any(axis=1)) + 1
            cuts = [0, *starts.tolist(), *([len(held)] if batch is None else [])]
            links = []
            for a, b in zip(cuts, cuts[1:]):
                prints = held[a:b, 3]
                links += [(prints[i], prints[j]) for i, j in close_links(prints, max_bits)]
            held = held[cuts[-1] :]
            if links:
                yield pa.RecordBatch.from_arrays(list(np.array(links, dtype=np.int64).T.copy()), ["a", "b"])

    return groups.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 4, max_bits: int = MAX_BITS
) -> DataFrame:
    """Per document its ``fingerprint`` (long) and ``component_id``, the smallest id of all documents it is linked to.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; links chain.  Documents
    without words have fingerprint 0 and link like any other.  Equal fingerprints are compared once, so
    large groups of copies cost nothing extra.  A null id never names a component; a component of null
    ids only has a null ``component_id``.
    """
    printed = fingerprints(docs, id_col, text_col, words_per_shingle).checkpoint()
    distinct = totals(printed, "fingerprint", id_col, F.min(id_col).alias("smallest"))
    parts = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    # Components name their smallest node only as such; most fingerprints have no links and need no look-up.
    members = parts.union(parts.select("component", "component").distinct()).withColumnRenamed("node", "fingerprint")
    linked = distinct.select("fingerprint", "smallest").join(members.hint("merge"), "fingerprint")
    smallest = totals(linked, "component", "fingerprint", F.min("smallest").alias("component_id"))
    named = with_totals(linked, smallest, "component", "fingerprint").select("fingerprint", "component_id")
    table = distinct.join(named.hint("merge"), "fingerprint", "left").select(
        "fingerprint", "places", F.when(F.col("component_id").isNull(), F.col("smallest")).otherwise(F.col("component_id")).alias("component_id")
    )
    return with_totals(printed, table, "fingerprint", id_col).select(id_col, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The documents without near duplicates: of each linked group the row with the smallest id stays.

    Of rows that repeat this id one stays.  A row with a null id stays only if nothing it links to has an id; of a
    group without any id one row stays.  The documents are written once to the checkpoint folder, each with a
    row number, so that rows are told apart whatever their ids.
    """
    row = "row of document"
    folder = fresh_dir(docs.sparkSession, "rows")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    candidate = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    found = near_duplicates(rows.select(candidate.alias("candidate"), F.col(text_col).alias("text")), "candidate", "text", **settings)
    # A component is named after its smallest candidate, which is one row.
    kept = found.filter("candidate.row = component_id.row").select(F.col("candidate.row").alias(row))
    return rows.join(kept, row, "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))
