"""A quality classifier that learns by compressing: text compresses best with a dictionary of its own kind.

Two Zstandard dictionaries are built, from texts labelled good and bad.  A text is compressed with both,
block by block; the difference of the two sizes over their sum is high for good text.  A logistic curve
fitted on other labelled texts turns it, with how far the text shrinks at all, into the probability of
label 1: endless repetition shrinks to almost nothing without any dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.llm.batches import filter_texts, map_texts
from telemetron.llm.sampling import labelled_sample

#: Bytes compressed at once; short blocks keep a text from becoming its own dictionary.
BLOCK_BYTES = 512
DICTIONARY_BYTES = 112_640
#: Good and bad documents that the classifier is fitted on, at most about so many each.
SAMPLE_PER_LABEL = 1500


@dataclass(frozen=True)
class QualityModel:
    """Raw dictionaries of bad and good text, and the weights of the curve from sizes to probability."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)
    share: float = 0.5  #: of label 1 among all labels: the score of a text without evidence

    def sizes(self):
        """A function from texts to rows (1, normalised size difference, log of the size left without dictionary).

        An empty text has no evidence: (1, 0, 0).
        """
        compressors = [zstandard.ZstdCompressor(write_content_size=False)]
        for raw in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(raw)
            dictionary.precompute_compress(level=3)
            compressors.append(
                zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False)
            )
        plain, bad, good = (c.compress for c in compressors)

        def function(texts: list) -> np.ndarray:
            out = np.zeros((len(texts), 3))
            out[:, 0] = 1
            for i, text in enumerate(texts):
                if text:
                    blocks = [text[k : k + BLOCK_BYTES] for k in range(0, len(text), BLOCK_BYTES)]
                    p, b, g = (sum(len(compress(x)) for x in blocks) for compress in (plain, bad, good))
                    out[i, 1:] = (b - g) / (b + g), np.log(p / len(text))
            return out

        return function

    def scorer(self):
        """A text function with the probability of label 1 as ``score``."""
        sizes, weights = self.sizes(), np.array(self.weights)

        def function(texts: list) -> dict:
            score = 1 / (1 + np.exp(-sizes(texts) @ weights))
            return {"score": np.where([bool(text) for text in texts], score, self.share)}

        return function


def _dictionary(texts: list[bytes]) -> bytes:
    """Trained on pieces of the texts; too few texts to train on are a dictionary as they are."""
    pieces = [text[k : k + 1024] for text in texts for k in range(0, len(text), 1024)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:] or b"\n" * 8


def fit_quality(rows: list[tuple[str, int]], share: float | None = None) -> QualityModel:
    """Fit on (text, label) rows: every second row of each label trains the dictionaries, the others the curve.

    ``share`` is that of label 1 where it isn't the rows'.  Texts without evidence score it, and with only one label, or none,
    all texts do (one half without rows).
    """
    texts = sorted(((text.encode(), int(label)) for text, label in rows if text), key=lambda row: row[1])
    shown, kept = texts[::2], texts[1::2]
    model = QualityModel(*(_dictionary([t for t, y in shown if y == label]) for label in (0, 1)))
    y = np.array([label for _, label in kept], dtype=float)
    share = share or (sum(label for _, label in texts) + 1) / (len(texts) + 2)
    if len(set(y)) < 2:
        return QualityModel(model.bad, model.good, (float(np.log(share / (1 - share))), 0.0, 0.0), share)
    x = model.sizes()([text for text, _ in kept])
    scale = np.abs(x).max(axis=0).clip(1e-6)
    x, w = x / scale, np.zeros(3)
    for _ in range(50):  # Newton's method, with a little shrinkage so that separable samples converge
        p = 1 / (1 + np.exp(-x @ w))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3)
        w = w + np.linalg.solve(hessian, x.T @ (y - p) - 0.01 * w)
    return QualityModel(model.bad, model.good, tuple((w / scale).tolist()), share)


def train_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QualityModel:
    """Fit on a bounded sample of the documents that ``labels`` names."""
    rows = labelled_sample(docs, labels, id_col, text_col, label_col, SAMPLE_PER_LABEL)
    good, known = labels.agg(F.count_if(F.col(label_col) == 1), F.count(label_col)).first()
    return fit_quality([(r["text"], r["label"]) for r in rows], (good + 1) / (known + 2))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ``score`` from 0 to 1.  Null and empty texts score the share of label 1 among all labels.

    Repeated rows are scored each.
    """
    return map_texts(docs, id_col, text_col, "score double", model.scorer)


def drop_low_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """The documents, unchanged, that score at least ``threshold``."""
    return filter_texts(docs, text_col, model.scorer, lambda found: found["score"] >= threshold)
