"""Pack tokenised documents into training sequences of bounded length with little padding.

A document longer than a sequence is first cut into full windows.  What is left of it, and shorter
documents, are packed by best-fit decreasing: longest first, each into the open window with the least
room that still holds it.  A segment tree over remaining capacities finds that window in a few steps.
"""

from __future__ import annotations

import json
import os
import re
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from telemetron.llm.batches import text_slices, texts_of

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 0
#: Tokens of unfinished documents that a task holds while it packs them together.
HELD_TOKENS = 4 << 20
#: Distinct words, and parts of words, whose tokens a task remembers.
KNOWN_WORDS = 1_200_000


class OpenWindows:
    """Open windows by remaining capacity; finds the tightest one that holds a given length."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)  # how many open windows lie below each node
        self.windows: list[list] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += by
            node >>= 1

    def add(self, room: int, window: object) -> None:
        if room:
            self.windows[room].append(window)
            self._count(room, 1)

    def take(self, length: int) -> tuple[int, object] | None:
        """Remove and return (room, window) with the least room of at least ``length``; None if there is none."""
        node = length + self.leaves
        while not self.tree[node]:
            while node & 1:  # the right edge of what has been searched: go up until there is a right neighbour
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows, each a list of positions in ``lengths``; ties keep their order."""
    done, open_windows = [], OpenWindows(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, window = open_windows.take(lengths[i]) or (capacity, None)
        if window is None:
            done.append(window := [])
        window.append(i)
        open_windows.add(room - lengths[i], window)
    return done


#: Stands for a space in a byte-level vocabulary.
SPACE = "\u0120"
#: Letters and marks of which every Unicode version says that they are some; other characters take the tokenizer's own way.
_LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481"
_MARKS = r"!-/:-@\[-`{-~" + "\u00a1\u00ab\u00bb\u00bf\u2010-\u2027"
#: The parts between which a byte-level tokenizer never merges, in texts of these characters.
_PARTS = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[0-9]+| ?[{_MARKS}]+|[ \t\n\r]+(?!\S)|[ \t\n\r]+"
)


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class _Remembered(dict):
    """Values by key, each found by ``find`` when it is first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, key: str) -> bytes:
        self[key] = value = self.find(key)
        return value


class ByteLevelTokenizer:
    """Token ids (unsigned 32-bit, little-endian as on every machine Spark supports) of whole texts with a byte-level BPE tokenizer file's contents.

    Such a tokenizer never joins text across the space before a word, so each distinct word is tokenised
    once, and so is each of the parts that words share.  Texts with other white space next to a space are looked up part
    by part.  Those that hold one of the tokenizer's added tokens, such as its end-of-text mark, are tokenised whole,
    and the mark is then that token.
    """

    def __init__(self, contents: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores
        self.tokenizer = Tokenizer.from_str(contents)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        spec = json.loads(contents)
        before = spec.get("pre_tokenizer") or {}
        #: Whether the tokenizer parts texts as ``_PARTS`` does.
        self.parted = (
            before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space") and not spec.get("normalizer")
        )
        self.characters, self.tokenize = _byte_characters(), self.tokenizer.model.tokenize
        self.words, self.parts = _Remembered(self._word), _Remembered(self._part)

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _part(self, part: str) -> bytes:
        """Tokens of what the tokenizer never parts, straight from its merge rules."""
        if part.isascii() and part.isprintable():
            characters = part.replace(" ", SPACE)
        else:
            characters = part.encode().decode("latin-1").translate(self.characters)
        return array("I", [token.id for token in self.tokenize(characters)]).tobytes()

    def _split(self, text: str) -> list[str]:
        """The parts of ``text``; none if the tokenizer has to part it itself."""
        parts = _PARTS.findall(text) if self.parted else []
        return parts if len("".join(parts)) == len(text) else []

    def _joined(self, text: str) -> bytes:
        parts = self._split(text)
        return b"".join(map(self.parts.__getitem__, parts)) if parts else self._encode(text)

    def _word(self, word: str) -> bytes:
        """Tokens of a word that follows a space."""
        if self.parted and word.isascii() and word.isalpha():
            return self._part(" " + word)
        if not word or word[0].isspace():
            raise KeyError(word)
        parts = self._split(" " + word)
        if len(parts) < 2:
            return self._part(parts[0]) if parts else self._encode(" " + word)
        return self.words[parts[0][1:]] + b"".join(map(self.parts.__getitem__, parts[1:]))

    def _text(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return self._encode(text)
        first, *words = text.split(" ")
        try:
            return self._joined(first) + b"".join(map(self.words.__getitem__, words))
        except KeyError:
            return self._joined(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        out = []
        for text in texts:
            if len(self.words) + len(self.parts) > KNOWN_WORDS:
                self.words.clear()
                self.parts.clear()
            out.append(self._text(text))
        return out


@lru_cache(maxsize=1)
def _tokenizer(contents: str) -> ByteLevelTokenizer:
    """One for all tasks of a Python worker, so later tasks know the words of earlier ones."""
    return ByteLevelTokenizer(contents)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece of a document: where it starts in its document and in its sequence, and its token ids.

    Columns: the id, ``start`` and ``length`` in tokens, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Every document ends in token 0; a null or empty text is that token alone.
    Sequences hold at most ``capacity`` tokens and are filled from ``offset`` 0 without gaps.  Each task packs
    the documents of its own partition, so no text is shuffled.  Repeated rows are packed as often as they occur.
    """
    contents = docs.sparkSession.sparkContext.broadcast(_read_text(tokenizer_file))
    kind = docs.schema[id_col].dataType
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [T.LongType(), T.LongType(), T.BinaryType(), T.LongType(), T.LongType(), T.LongType()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(contents.value)
        sequences = count((TaskContext.get().partitionId() if TaskContext.get() else 0) << 40)
        end = struct.pack("<I", END_OF_TEXT)
        id_type, held, held_tokens = None, [], 0

        def rows(windows: list[list[tuple]]) -> pa.RecordBatch:
            out = []
            for window in windows:
                sequence, offset = next(sequences), 0
                for key, start, ids, total in window:
                    out.append((key, start, len(ids) // 4, ids, total, sequence, offset))
                    offset += len(ids) // 4
            arrow = [id_type, *map(to_arrow_type, types)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), arrow)], names)

        for batch in batches:
            for part in text_slices(batch, "text"):
                id_type, full = part.column("id").type, []
                texts = [(text or b"").decode() for text in texts_of(part, "text")]
                for key, ids in zip(part.column("id").to_pylist(), tokenizer.encode(texts)):
                    ids += end
                    total = len(ids) // 4
                    cut = total - total % capacity
                    full += [[(key, i, ids[4 * i : 4 * (i + capacity)], total)] for i in range(0, cut, capacity)]
                    if cut < total:
                        held.append((key, cut, ids[4 * cut :], total))
                        held_tokens += total - cut
                if full:
                    yield rows(full)
                if held_tokens > HELD_TOKENS:
                    yield rows(pack(held))
                    held, held_tokens = [], 0
        if held:
            yield rows(pack(held))

    def pack(pieces: list[tuple]) -> list[list[tuple]]:
        packed = best_fit_decreasing([len(ids) // 4 for _, _, ids, _ in pieces], capacity)
        return [[pieces[i] for i in window] for window in packed]

    schema = T.StructType([T.StructField(n, t) for n, t in zip(names, [kind, *types])])
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(run, schema)


def _read_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
