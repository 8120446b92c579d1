"""Quality filtering by weak supervision: rules vote or abstain, and their votes are weighed by learned accuracies.

Each rule looks at one measure of a text and votes good (1), bad (-1) or abstains (0).  All documents
with the same votes are alike, so expectation-maximisation runs on the counts of vote patterns (at most
3 ** rules rows), whatever the size of the corpus.  It estimates how often each rule votes good or bad
on good documents and on each kind of bad ones, and how often bad documents fail more than one rule.  The
posterior probability of being good replaces an all-must-pass filter: where bad documents usually fail several
rules, one bad vote among good ones is outweighed.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.batches import map_texts

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_marks long, n_distinct long"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
#: Share of good documents on which a rule is expected to vote bad.
FALSE_ALARMS = 0.001
#: Documents that an expectation counts for, whatever the size of the corpus.
PRIOR_WEIGHT = 10

_SPACE_AND_CONTINUATION = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
_NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)
_NOT_MARKS = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b).isspace())


def repeated_words(words: list) -> int:
    """Words inside five-word windows that occur twice or more, first occurrences included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + WINDOW - max(start, end)
            end = start + WINDOW
    return total


def _measure(texts: list) -> dict[str, list]:
    out: dict[str, list] = {name.split()[0]: [] for name in MEASURES.split(", ")}
    for text in texts:
        text = text or b""
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        out["n_words"].append(len(words))
        out["word_chars"].append(len(text.translate(None, _SPACE_AND_CONTINUATION)))
        out["n_symbols"].append(len(text) - len(text.translate(None, SYMBOLS)))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        out["n_repeat_words"].append(repeated_words(words))
        out["n_upper"].append(len(text.translate(None, _NOT_UPPER)))
        out["n_marks"].append(len(text.translate(None, _NOT_MARKS)))
        out["n_distinct"].append(len(set(words)))
    return out


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the measures that the rules read.  A null or empty text has zero of everything."""
    return map_texts(docs, id_col, text_col, MEASURES, lambda: _measure)


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules: a vote per document from its measures; between the two thresholds a rule abstains."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    length = F.col("word_chars") / words
    return {
        "length": _vote(F.col("n_words") >= 50, F.col("n_words") < 10),
        "word_length": _vote(length.between(3, 10), (length < 2) | (length > 15)),
        "symbols": _vote(F.col("n_symbols") <= 0.02 * words, F.col("n_symbols") > 0.1 * words),
        "lines": _vote(F.col("n_dup_lines") <= 0.02 * words, F.col("n_dup_lines") > 0.1 * words),
        "repetition": _vote(F.col("n_repeat_words") <= 0.1 * words, F.col("n_repeat_words") > 0.3 * words),
        "capitals": _vote(F.col("n_upper") <= 0.1 * F.col("word_chars"), F.col("n_upper") > 0.3 * F.col("word_chars")),
        "marks": _vote(F.col("n_marks") <= 0.25 * words + 3, F.col("n_marks") > 0.3 * words + 3),  # a short text has some, too
        "vocabulary": _vote(F.col("n_distinct") >= 0.5 * words, F.col("n_distinct") < 0.35 * words),
    }


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability of being good per vote pattern, by expectation-maximisation.

    ``votes`` has a row per pattern and a column per rule.  Bad documents differ in what is wrong with them, so
    there is one class of good documents and, for each rule, one class of bad documents, on which this rule votes
    bad: how common one kind is says nothing about another, and a document with no bad vote is good.  A pattern starts as bad if any rule says so, divided among
    the classes of these rules.  Each round estimates anew the share of bad documents and how many of them fail
    several rules, over all kinds together.  That rules
    seldom vote bad on good documents (``FALSE_ALARMS``) is expected with the weight of a few documents only.
    Otherwise abstaining is no evidence either way.  Without any pattern the result is empty.
    """
    up, down = (votes > 0).astype(float), (votes < 0).astype(float)
    alarmed = down.any(axis=1)
    rules = votes.shape[1]
    several = down.sum(axis=1) > 1
    good = np.where(alarmed, 0.1, 1.0)
    classes = np.column_stack([good, (1 - good)[:, None] * down / np.maximum(down.sum(axis=1), 1)[:, None]])
    possible = np.column_stack([np.ones(len(votes)), down]) > 0
    expected = np.abs(np.eye(rules + 1, rules, -1) - FALSE_ALARMS)
    known = np.where(np.arange(rules + 1) == 0, PRIOR_WEIGHT, 1.0)[:, None]
    for _ in range(rounds):
        weight = (classes * counts[:, None]).T
        bad = (1 - classes[:, 0]) * counts
        share = (bad.sum() + 1) / (counts.sum() + 2)
        together = (bad[several].sum() + 0.01) / (bad.sum() + 1)
        kinds = weight[1:].sum(axis=1) + 1 / rules
        of_all = np.concatenate([[1 - share], share * kinds / kinds.sum()])
        n_up, n_down = weight @ up, weight @ down
        alarm = (n_down + expected * known) / (n_up + n_down + known)
        side = np.log(of_all) + up @ np.log1p(-alarm).T + down @ np.log(alarm).T
        side[:, 1:] += np.log(np.where(several, together, 1 - together))[:, None]
        side = np.where(possible, side, -np.inf)
        classes = np.exp(side - side.max(axis=1, keepdims=True))
        classes /= classes.sum(axis=1, keepdims=True)
    return classes[:, 0]


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Per document its measures, ``quality`` (posterior probability of being good) and ``kept``.

    Every row gets a result of its own, repeated rows too; null texts count as empty.  Measures are
    written once to the checkpoint folder, so texts are read once.
    """
    rules = rule_votes()
    measured = text_measures(docs, id_col, text_col).checkpoint()
    voted = measured.withColumn("votes", F.concat_ws(",", *rules.values()))
    patterns = voted.groupBy("votes").count().collect()
    votes = np.array([[int(v) for v in p["votes"].split(",")] for p in patterns]).reshape(-1, len(rules))
    quality = fit_votes(votes, np.array([p["count"] for p in patterns], dtype=float))
    table = docs.sparkSession.createDataFrame(
        [(p["votes"], float(q)) for p, q in zip(patterns, quality)], "votes string, quality double"
    )
    return (
        voted.join(F.broadcast(table), "votes")
        .withColumn("kept", F.col("quality") >= threshold)
        .select(*measured.columns, "quality", "kept")
    )
