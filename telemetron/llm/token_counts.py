"""Count the tokens of texts under a unigram vocabulary, sharing work between words with a common beginning.

A word's best segmentation is the one whose pieces have the highest total score.  Distinct words are
entered in a trie; the forward score of each prefix is computed once, when its node is made, and every
later word that begins alike goes on from there.  A word's last node holds its token count.
"""

from __future__ import annotations

import gc
import math
from functools import lru_cache

import sentencepiece
from pyspark.sql import DataFrame

from telemetron.llm.batches import map_texts

#: Written before each word, as in the vocabulary file.
WORD_START = "▁"
#: Nodes that a worker keeps; beyond them it starts a new trie.
MAX_NODES = 300_000
#: Characters at the beginning of a word that the trie shares; what follows is segmented without being kept.
SHARED_CHARS = 256
#: Distinct words whose token counts a worker remembers.
KNOWN_WORDS = 2_000_000


def unigram_scores(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary file with log-probabilities by Zipf's law over their order in it.

    Control, unknown and byte pieces are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
    return {piece: -math.log(rank + 1) - total for rank, piece in enumerate(pieces)}


class TokenTrie:
    """Best scores and token counts of word prefixes.

    A node is [children, score, tokens, begun]; ``begun`` has the pieces that may go on after the node, each with
    score and tokens of the prefix before it.  A character that no piece holds costs one token for each of its
    UTF-8 bytes, each scored below the rarest piece.  Of equally good segmentations the one with the
    shortest last piece counts.
    """

    def __init__(self, scores: dict[str, float]):
        self.pieces: dict = {}  # nested by character; the score of a whole piece stands under ""
        self.byte_score = -1.0
        for piece, score in scores.items():
            self.byte_score = min(self.byte_score, score - 1)
            place = self.pieces
            for char in piece:
                place = place.setdefault(char, {})
            place[""] = score
        self.clear()

    def clear(self) -> None:
        self.root: list = [{}, 0.0, 0, ()]
        self.nodes = 1

    def count(self, word: str) -> int:
        node = self.root
        for char in word[:SHARED_CHARS]:
            following = node[0].get(char)
            if following is None:
                following = node[0][char] = self._extend(node, char)
                self.nodes += 1
            node = following
        for char in word[SHARED_CHARS:]:
            node = self._extend(node, char)
        return node[2]

    def _extend(self, node: list, char: str) -> list:
        """The node for the prefix of ``node`` and one more character."""
        _, score, tokens, begun = node
        size = 1 if char.isascii() else len(char.encode())
        best, fewest, going_on = score + size * self.byte_score, tokens + size, []
        for piece, before, tokens_before in ((self.pieces, score, tokens), *begun):
            piece = piece.get(char)
            if piece is not None:
                going_on.append((piece, before, tokens_before))
                gain = piece.get("")
                if gain is not None and before + gain > best:
                    best, fewest = before + gain, tokens_before + 1
        return [{}, best, fewest, going_on]


class TokenCounter:
    """Token counts of words, each segmented once for as long as it is remembered."""

    def __init__(self, scores: dict[str, float]):
        self.trie = TokenTrie(scores)
        self.known: dict[bytes, int] = {}

    def __call__(self, texts: list) -> dict:
        split = [(text or b"").split() for text in texts]
        words = set().union(*split)
        new = words - self.known.keys()
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, words
        gc.disable()  # nodes hold no cycles, and looking for some takes longer than making the nodes
        try:
            for word in sorted(new):
                if self.trie.nodes > MAX_NODES:
                    self.trie.clear()
                self.known[word] = self.trie.count(WORD_START + word.decode())
        finally:
            gc.enable()
        tokens = [sum(map(self.known.__getitem__, own)) for own in split]
        for word in new:
            if len(word) > SHARED_CHARS:  # not worth the memory
                del self.known[word]
        return {"n_words": [len(own) for own in split], "n_tokens": tokens}


@lru_cache(maxsize=1)
def _counter(scores: tuple[tuple[str, float], ...]) -> TokenCounter:
    """One for all tasks of a Python worker, so later tasks know the words of earlier ones."""
    return TokenCounter(dict(scores))


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``n_words`` (parted by ASCII white space) and ``n_tokens``; null and blank texts have 0 of both.

    Repeated rows are counted each.  Words may have any length.
    """
    scores = docs.sparkSession.sparkContext.broadcast(tuple(unigram_scores(model_file).items()))
    return map_texts(docs, id_col, text_col, "n_words long, n_tokens long", lambda: _counter(scores.value))
