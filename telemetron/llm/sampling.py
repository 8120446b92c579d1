"""Bounded samples of labelled texts, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Of a text longer than all of them together, a model is fitted on so many pieces, spread evenly from its beginning to its end.
PIECES = 16
PIECE_CHARS = 512


def spread_pieces(text: Column) -> Column:
    """The whole text if it is short, else its pieces, one after the other."""
    step = (F.length(text) - PIECE_CHARS) / (PIECES - 1)
    places = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda i: F.floor(i * step).cast("int") + 1)
    pieces = F.transform(places, lambda start: F.substring(text, start, F.lit(PIECE_CHARS)))
    return F.when(F.length(text) <= PIECES * PIECE_CHARS, text).otherwise(F.array_join(pieces, ""))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_label: int) -> list:
    """Rows (text, label): about ``per_label`` texts for each value of ``label_col``, spread evenly by hash of the id.

    ``labels`` has the ids to choose from and their labels; rows with a null label are never chosen.
    At most ``4 * per_label`` ids for each label are read, whatever the size of the tables, and of long texts only
    :func:`spread_pieces`.
    """
    labels = labels.select(F.col(id_col).alias("sample_id"), F.col(label_col).alias("label")).dropna()
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if not counts:
        return []
    place = F.pmod(F.xxhash64("sample_id", F.lit("sample")), F.lit(1 << 32)) / F.lit(float(1 << 32))
    chosen = F.lit(False)
    for label, count in sorted(counts.items()):
        chosen = chosen | ((F.col("label") == label) & (place < per_label / count))
    ids = labels.filter(chosen).distinct().limit(4 * per_label * len(counts))
    texts = docs.select(F.col(id_col).alias("sample_id"), F.col(text_col).alias("text"))
    return (
        texts.filter("text is not null")
        .join(F.broadcast(ids), "sample_id")
        .withColumn("text", spread_pieces(F.col("text")))
        .orderBy(F.xxhash64("sample_id"), "text")
        .limit(4 * per_label * len(counts))
        .select("text", "label")
        .collect()
    )
