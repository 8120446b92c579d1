"""Language identification with a small convolutional network over bytes, written in numpy.

A text is cut into fixed-length windows.  Filters of several widths slide over a window's bytes; each
filter's highest response (max pooling) feeds a softmax over the languages.  A filter's response to a
byte is a table lookup, so no byte is expanded into a one-hot vector.  The windows' probabilities,
weighed by length, are averaged over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from telemetron.llm.batches import map_texts
from telemetron.llm.sampling import labelled_sample

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Windows in one pass through the network.
BATCH = 64
#: Documents of each language that the network is fitted on, at most about so many.
SAMPLE_PER_LANGUAGE = 500
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``tables[w][k]``: what byte values add at place k of the filters of width w; then the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """For each width the responses (window, place, filter)."""
        out = []
        for table in self.tables:
            span = windows.shape[1] - len(table) + 1
            total = np.take(table[0], windows[:, :span], axis=0)
            for k in range(1, len(table)):
                total += np.take(table[k], windows[:, k : k + span], axis=0)
            out.append(total)
        return out

    def hidden(self, best: list[np.ndarray]) -> np.ndarray:
        return np.maximum(np.concatenate(best, axis=1) + self.bias, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = []
        for i in range(0, len(windows), BATCH):
            best = [r.max(axis=1) for r in self.responses(windows[i : i + BATCH])]
            out.append(softmax(self.hidden(best) @ self.weights + self.offset))
        return np.concatenate(out)

    def predictor(self):
        """A text function with ``language`` and ``score``."""

        def function(texts: list) -> dict:
            letters = pc.match_substring_regex(pa.array(texts, pa.binary()).cast(pa.string()), r"\p{L}")
            known = [i for i, found in enumerate(letters.to_pylist()) if found]
            language, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if known and self.languages:
                windows, owner, length = cut_windows([texts[i] for i in known])
                total = np.zeros((len(known), len(self.languages)))
                np.add.at(total, owner, self.probabilities(windows) * length[:, None])
                total /= total.sum(axis=1, keepdims=True)
                for i, row in zip(known, total):
                    language[i], score[i] = self.languages[int(row.argmax())], row.max()
            return {"language": language, "score": score}

        return function


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, padded with zero bytes, with the text each is from and its length in bytes."""
    padded, owner, length = [], [], []
    for i, text in enumerate(texts):
        n = max(1, -(-len(text) // WINDOW_BYTES))
        padded.append(text.ljust(n * WINDOW_BYTES, b"\0"))
        owner += [i] * n
        length += [WINDOW_BYTES] * (n - 1) + [len(text) - (n - 1) * WINDOW_BYTES]
    windows = np.frombuffer(b"".join(padded), dtype=np.uint8).reshape(-1, WINDOW_BYTES)
    return windows, np.array(owner), np.array(length, dtype=np.float32)


def fit_language(rows: list[tuple[str, str]], steps: int = 1200, rate: float = 0.01, seed: int = 7) -> LanguageModel:
    """Fit on (text, language) rows by Adam on the cross-entropy of single windows.

    Of each text at most 32 windows, spread over it, take part.  Without rows the model knows no language.
    """
    languages = sorted({language for _, language in rows})
    random = np.random.default_rng(seed)
    n = FILTERS * len(WIDTHS)
    model = LanguageModel(
        languages,
        [random.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS],
        np.full(n, 0.1, np.float32),
        random.normal(0, 0.1, (n, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    rows = [(text.encode(), language) for text, language in rows if text]
    if not rows:
        return model
    windows, owner, _ = cut_windows([text for text, _ in rows])
    chosen = np.concatenate(
        [at[np.unique(np.linspace(0, len(at) - 1, 32).astype(int))] for at in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(owner)) + 1)]
    )
    windows = windows[chosen]
    target = np.array([languages.index(language) for _, language in rows])[owner[chosen]]
    weight = (len(target) / np.bincount(target, minlength=len(languages)).clip(1) / len(languages)).astype(np.float32)
    values = [*model.tables, model.bias, model.weights, model.offset]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    order = np.concatenate([random.permutation(len(windows)) for _ in range(-(-steps * BATCH // len(windows)))])
    for step in range(1, steps + 1):
        batch = order[(step - 1) * BATCH : step * BATCH]
        x, y = windows[batch], target[batch]
        responses = model.responses(x)
        places = [r.argmax(axis=1) for r in responses]
        hidden = model.hidden([np.take_along_axis(r, at[:, None], axis=1)[:, 0] for r, at in zip(responses, places)])
        slope = softmax(hidden @ model.weights + model.offset)
        slope[np.arange(len(y)), y] -= 1
        slope *= (weight[y] / len(y))[:, None]
        back = (slope @ model.weights.T) * (hidden > 0)
        slopes = []
        for i, table in enumerate(model.tables):
            part = slice(i * FILTERS, (i + 1) * FILTERS)
            change = np.zeros_like(table)
            for k in range(len(table)):
                seen = np.take_along_axis(x, places[i] + k, axis=1)
                np.add.at(change[k], (seen, np.arange(FILTERS)[None, :]), back[:, part])
            slopes.append(change)
        slopes += [back.sum(axis=0), hidden.T @ slope, slope.sum(axis=0)]
        for value, g, m, v in zip(values, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def train_language(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Fit on a bounded sample of the documents that ``labels`` names with a language."""
    rows = labelled_sample(docs, labels, id_col, text_col, label_col, SAMPLE_PER_LANGUAGE)
    return fit_language([(r["text"], r["label"]) for r in rows])


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its most probable ``language`` and that one's probability as ``score``.

    A null text or one without any letter is ``und`` with score 0.  Repeated rows get the same result each.
    """
    return map_texts(docs, id_col, text_col, "language string, score double", model.predictor)
