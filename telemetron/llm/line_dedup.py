"""Remove lines that many documents share, such as menus, notices and licence footers.

Lines are compared by a key: white space stripped from both ends and A-Z lower-cased.  Only hashes of long
keys are exchanged and counted.  A document's text is then put together again from its remaining lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: Tasks that share the work on one very common line.
SPREAD = 16
WHITE_SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(line: Column) -> Column:
    """A-Z lower-cased; letters beyond ASCII stay as they are."""
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )


def _key_hashes(docs: DataFrame, id_col: str, text: Column, lines: Column, min_chars: int) -> DataFrame:
    """(id, text, position, h1, h2): the 128-bit hash of every key of at least ``min_chars`` code points.

    ``text`` is a hash of the whole text, which tells rows apart that share an id.
    """
    stripped = F.transform(
        lines, lambda line, i: F.struct(i.alias("position"), F.btrim(line, F.lit(WHITE_SPACE)).alias("line"))
    )
    long = F.filter(stripped, lambda x: F.char_length(x["line"]) >= min_chars)
    return (
        docs.select(F.col(id_col).alias("id"), text.alias("text"), F.explode(long).alias("x"))
        .select("id", "text", "x.position", lower_ascii(F.col("x.line")).alias("key"))
        .select("id", "text", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """``docs`` with the text reduced to its remaining lines, and ``n_lines`` and ``n_dropped`` added.

    A key of at least ``min_chars`` code points found in at least ``min_documents`` documents loses all its
    lines, except in the document with the largest id that holds it.  Rows that share an id are one document, and
    each keeps its own text's lines.
    A null text counts as one empty line and stays null; an empty one stays empty.  A row with a null id
    keeps all its lines.  Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    whole = F.xxhash64(text_col)
    found = _key_hashes(docs, id_col, whole, lines, min_chars)
    # Copies within a document meet in one task's memory, so a very common line is counted before any exchange.
    holders = found.groupBy("h1", "h2", "id").agg(F.lit(1).alias("one")).groupBy("h1", "h2")
    shared = holders.agg(F.count("id").alias("n"), F.max("id").alias("keeper")).filter(F.col("n") >= min_documents)
    places = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("place")
    dropped = (
        found.withColumn("place", F.pmod(F.xxhash64("id"), F.lit(SPREAD)))
        .join(shared.select("h1", "h2", "keeper", places), ["h1", "h2", "place"])
        .filter("id <> keeper")
        .groupBy("id", "text")
        .agg(F.array_sort(F.collect_set("position")).alias("dropped positions"))
        .withColumnsRenamed({"id": "dropped id", "text": "dropped text"})
    )
    drop = F.coalesce("dropped positions", F.array().cast("array<int>"))
    bounds = F.concat(F.array(F.lit(-1)), drop, F.array(F.size("lines of text")))
    kept = F.flatten(  # the stretches between dropped lines
        F.transform(
            F.sequence(F.lit(1), F.size(bounds) - 1),
            lambda i: F.slice(
                "lines of text", F.element_at(bounds, i) + 2, F.element_at(bounds, i + 1) - F.element_at(bounds, i) - 1
            ),
        )
    )
    text = F.when(F.col("dropped positions").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return (
        docs.join(dropped, (docs[id_col] == dropped["dropped id"]) & (whole == dropped["dropped text"]), "left")
        .withColumn("lines of text", lines)
        .select(
            *(text.alias(c) if c == text_col else F.col(f"`{c}`") for c in columns),
            F.size("lines of text").cast("long").alias("n_lines"),
            F.size(drop).cast("long").alias("n_dropped"),
        )
    )
