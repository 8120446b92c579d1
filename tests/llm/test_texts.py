"""Operators that look at one document at a time, against plain Python."""

from __future__ import annotations

import os
import random
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemetron.llm import compression_quality, decontamination, language, packing, pseudonyms, quality_rules, token_counts
from tests.conftest import data_root

KEY = b"a key made up for the tests"


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 10, 97, 1000):
        places = [pseudonyms.permute(i, size, KEY, "kind") for i in range(size)]
        assert sorted(places) == list(range(size))


# All personal data below is made up for the test.
def test_pseudonyms_keep_format_and_links():
    text = (
        "Card 4539 1488 0343 6467, call +1 (415) 555-0132 or 415-555-0132, write jo.smith7@mail.example.com, "
        "born 1984-02-29, id 212-45-6789, from 10.20.30.40, password=hunter22x. Version 3.0, 4539148803436468, 31.02.2020"
    )
    new, found = pseudonyms.pseudonymise_text(text, KEY)
    assert found == {"card": 1, "phone": 2, "email": 1, "date": 1, "social": 1, "address": 1, "secret": 1}
    card = re.search(r"Card (\d{4} \d{4} \d{4} \d{4}),", new)[1].replace(" ", "")
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1] and card != "4539148803436467"
    phones = re.findall(r"\(?(\d{3})\)?[ -](\d{3})-(\d{4})", new)
    assert phones[0] == phones[1] != ("415", "555", "0132")
    assert new.endswith("Version 3.0, 4539148803436468, 31.02.2020")  # not valid, so they stay
    for value in ("jo.smith7", "1984-02-29", "212-45-6789", "10.20.30.40", "hunter22x"):
        assert value not in new
    assert pseudonyms.pseudonymise_text(text, KEY)[0] == new != pseudonyms.pseudonymise_text(text, KEY[::-1])[0]


@pytest.mark.parametrize("name", ["TOKEN = ", "Password: ", "API_KEY=", "apiKey=", "secret=", "access_token=", "client_secret: ", "DB_PASSWORD=", "api-key=", '{"password": ', "accessToken="])
def test_secrets_are_found_in_any_case(name):
    """The secret is made up for the test."""
    new, found = pseudonyms.pseudonymise_text(f'Set {name}"9233A8EC77b1" first', KEY)
    assert found == {"secret": 1} and "9233A8EC77b1" not in new and new.startswith(f'Set {name}"')


@pytest.mark.parametrize("length", [7, 300, 1000, 5000])
def test_no_stretch_of_a_long_secret_survives(length):
    """The secrets are made up for the test."""
    rng = random.Random(length)
    secret = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=length))
    new = pseudonyms.pseudonymise_text(f"token={secret}", KEY)[0].removeprefix("token=")
    assert len(new) == length and sum(a == b for a, b in zip(new, secret)) <= 1 + length / 8
    changed = pseudonyms.pseudonymise_text(f"token={secret[:-1]}{'a' if secret[-1] != 'a' else 'b'}", KEY)[0]
    assert length not in (300, 1000) or sum(a == b for a, b in zip(changed.removeprefix("token="), new)) <= length / 8


def test_wide_permutations_are_one_to_one():
    """Values that differ in one place only, in a range whose halves are wider than one hash."""
    size = 1 << 2000
    places = {pseudonyms.permute(1 << i, size, KEY, "kind") for i in range(0, 2000, 7)}
    assert len(places) == len(range(0, 2000, 7)) and all(0 <= p < size for p in places)


@pytest.mark.parametrize(
    "text, values",
    [
        ("4111 1111 1111 1111 123", {"4111 1111 1111 1111": "card"}),
        ("4111111111111111 123", {"4111111111111111": "card"}),
        ("4111-1111-1111-1111 12/27", {"4111-1111-1111-1111": "card"}),
        ("2024 4111 1111 1111 1111", {"4111 1111 1111 1111": "card"}),
        ("3782 822463 10005 1234", {"3782 822463 10005": "card"}),
        ("415-555-0132 2024", {"415-555-0132": "phone"}),
        ("7 415-555-0132 2024", {"415-555-0132": "phone"}),
        ("4111 1111 1111 1111 10.20.30.40", {"4111 1111 1111 1111": "card", "10.20.30.40": "address"}),
        ("4111 1111 1111 1111 415-555-0132", {"4111 1111 1111 1111": "card", "415-555-0132": "phone"}),
        ("4111 1111 1111 1112 212-45-6789", {"212-45-6789": "social"}),
        ("41 11 11 11 11 11 11 11", {"41 11 11 11 11 11 11 11": "card"}),
    ],
)
def test_numbers_beside_a_value_do_not_hide_it(text, values):
    """The personal data is made up for the test."""
    new, found = pseudonyms.pseudonymise_text(f"See {text}, thanks", KEY)
    assert found == Counter(values.values())
    want = f"See {text}, thanks"
    for value in values:
        want = want.replace(value, pseudonyms.pseudonymise_text(value, KEY)[0])
        assert value not in new
    assert new == want


def test_pseudonymise_rows(odd_docs, no_docs, texts):
    rows = pseudonyms.pseudonymise(odd_docs, KEY).collect()
    assert len(rows) == len(texts) + 3
    assert all((r["text"] is None) == (texts.get(r["doc_id"]) is None) for r in rows)
    assert pseudonyms.pseudonymise(no_docs, KEY).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def test_new_words_are_tokenised_by_their_parts(tokenizer_file, monkeypatch):
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = packing.ByteLevelTokenizer(f.read())
    plain = tokenizer.tokenizer
    texts = ["Één zin.\nNew line, it's 42%%% naïve-ly", "\tif x:\n\n    y = 'déjà' + \"\"  ", "Привет, мир! \n ok"]
    want = [struct.pack(f"<{len(ids)}I", *ids) for ids in (plain.encode(text, add_special_tokens=False).ids for text in texts)]

    class MergeRulesOnly:
        model = plain.model

    monkeypatch.setattr(tokenizer, "tokenizer", MergeRulesOnly())
    assert tokenizer.encode(texts) == want


def test_packing_keeps_every_token(odd_docs, no_docs, texts, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = packing.pack_documents(odd_docs.filter("doc_id <> 3"), tokenizer_file, capacity=64).collect()
    sequences, pieces = defaultdict(list), defaultdict(set)
    for r in rows:
        sequences[r["sequence_id"]].append(r)
        pieces[r["doc_id"]].add((r["start"], bytes(r["ids"]), r["doc_tokens"]))
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64
    for i, text in texts.items():
        if i != 3:
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            joined = b"".join(part for _, part, _ in sorted(pieces[i]))
            assert joined == struct.pack(f"<{len(ids)}I", *ids), i
            assert {total for _, _, total in pieces[i]} == {len(ids)}
    assert packing.pack_documents(no_docs, tokenizer_file).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_takes_the_tightest_window(lengths):
    rooms, want = [], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = [r for r in rooms if r >= lengths[i]]
        room = min(fitting, default=20)
        if fitting:
            rooms.remove(room)
        rooms.append(room - lengths[i])
        want.append(room - lengths[i])
    windows = packing.best_fit_decreasing(lengths, 20)
    assert sorted(i for w in windows for i in w) == list(range(len(lengths)))
    assert sorted(20 - sum(lengths[i] for i in w) for w in windows) == sorted(rooms)


def brute_passages(text: str | None, items: list, size: int = 13) -> tuple:
    def split(t: str | None) -> list:
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    words, hit, found, longest = split(text), set(), set(), []
    for item, passage in items:
        own = split(passage)
        for k in range(max(1, len(own) - size + 1) if own else 0):
            window = own[k : k + size]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
        for at in range(len(words)):
            for k in range(len(own)):
                n = 0
                while at + n < len(words) and k + n < len(own) and words[at + n] == own[k + n]:
                    n += 1
                begins = not (at and k and words[at - 1] == own[k - 1])
                if begins and n >= min(size, len(own)):
                    longest.append((at, n, str(item), k))
    return len(words), len(hit), sorted(found), sorted(longest)


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_passages_equal_brute_force(spark, odd_docs, no_docs, texts, block_bytes):
    passage = " ".join((texts[45]).split()[100:130])
    items = [(1, passage), (2, texts[43]), (3, None), (4, " ?! "), (11, texts[5]), (12, texts[5]), (12, texts[6]), (5, "a b")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_passages(odd_docs, benchmark, block_bytes=block_bytes).collect()
    assert len(got) == len(texts) + 3
    for r in got:
        want = brute_passages(texts.get(r["doc_id"]), items)
        assert (r["n_words"], r["n_hit"], r["item_ids"], [tuple(m) for m in r["matches"]]) == want, r["doc_id"]
    kept = {r["doc_id"] for r in decontamination.drop_contaminated(odd_docs, benchmark).collect()}
    assert kept == {r["doc_id"] for r in got if not (r["n_hit"] and 20 * r["n_hit"] >= r["n_words"])}
    empty = benchmark.filter("false")
    assert decontamination.drop_contaminated(odd_docs, empty).count() == odd_docs.count()
    assert decontamination.benchmark_passages(no_docs, benchmark).count() == 0


def test_measures_equal_brute_force(odd_docs, no_docs, texts):
    for r in quality_rules.judge_quality(odd_docs).collect():
        text = texts.get(r["doc_id"]) or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )
    assert quality_rules.judge_quality(no_docs).count() == 0


def test_votes_are_weighed_by_accuracy():
    """Made-up votes: three rules that each find another kind of bad document, and one that votes at random."""
    rng = np.random.default_rng(1)
    kind = rng.choice(4, size=20_000, p=[0.85, 0.05, 0.05, 0.05])
    votes = np.stack([np.where(kind == k, -1, 1) for k in (1, 2, 3)] + [rng.choice([0, 1], size=20_000)], axis=1)
    patterns, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good = quality_rules.fit_votes(patterns, counts.astype(float))[at.ravel()] >= 0.5
    assert (good == (kind == 0)).mean() > 0.99


def test_good_votes_outweigh_a_lone_bad_one_where_junk_fails_several_rules():
    """Made-up votes: two kinds of junk fail two rules each, one of them rarely; a third rule alone often says bad."""
    patterns = np.array([[1, 1, 1, 1, 1], [-1, -1, 1, 1, 1], [1, 1, -1, -1, 1], [1, 1, 1, 1, -1], [-1, -1, 1, 1, -1]])
    good = quality_rules.fit_votes(patterns, np.array([85_000.0, 10_000, 100, 4000, 400]))
    assert (good >= 0.5).tolist() == [True, False, False, True, False]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_verdicts_agree_better_with_labels_than_no_bad_vote(spark, scale):
    """The labels are for this test only; the rules never see them."""
    base = os.path.join(data_root(), scale)
    judged = quality_rules.judge_quality(spark.read.parquet(f"{base}/documents.parquet"))
    passed = ~F.array_contains(F.array(*quality_rules.rule_votes().values()), -1)
    labels = spark.read.parquet(f"{base}/labels.parquet")
    agree, strict, n = judged.withColumn("passed", passed).drop("quality").join(labels, "doc_id").agg(
        F.count_if(F.col("kept") == (F.col("quality") == 1)), F.count_if(F.col("passed") == (F.col("quality") == 1)), F.count("quality")
    ).first()
    assert strict < agree and agree > 0.99 * n


@pytest.mark.parametrize("size", [1e4, 1e6, 1e10])
@pytest.mark.parametrize("rare", [0.003, 0.0003])
def test_rare_junk_is_found_beside_common_junk(size, rare):
    """Made-up votes: a third of the documents fail one rule only, a few fail another one only."""
    patterns = np.array([[1, 1, 1, 1, 1, 1], [1, 1, 1, 1, 1, -1], [1, 1, -1, 1, 1, 1], [0, 1, 1, 1, 1, 1]])
    good = quality_rules.fit_votes(patterns, size * np.array([0.57 - rare, 0.33, rare, 0.1]))
    assert (good >= 0.5).tolist() == [True, False, False, True]


def best_segmentation(word: str, scores: dict, byte_score: float) -> float:
    best = [0.0] + [-1e9] * len(word)
    for end in range(1, len(word) + 1):
        best[end] = best[end - 1] + byte_score * len(word[end - 1].encode())
        for start in range(end):
            if word[start:end] in scores:
                best[end] = max(best[end], best[start] + scores[word[start:end]])
    return best[-1]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("abcé", min_size=1, max_size=9), max_size=12))
def test_trie_scores_equal_single_words(words):
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "abc": -3.5, "ca": -3.25, "bc": -4.0, "aa": -3.75}
    trie = token_counts.TokenTrie(scores)
    for word in words:
        count, node = trie.count(word), trie.root
        for char in word:
            node = node[0][char]
        assert node[1] == pytest.approx(best_segmentation(word, scores, trie.byte_score)) and 1 <= count == node[2]


def test_token_counts_add_up_over_words(odd_docs, no_docs, texts, tokenizer_dir):
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    scores = token_counts.unigram_scores(model)
    for r in token_counts.count_tokens(odd_docs, model).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts.get(r["doc_id"]) or "")
        counts = {w: token_counts.TokenTrie(scores).count("▁" + w) for w in set(words[:50])} if len(words) <= 50 else None
        assert r["n_words"] == len(words)
        assert counts is None or r["n_tokens"] == sum(counts[w] for w in words)
    assert token_counts.count_tokens(no_docs, model).count() == 0


def test_models_learn_held_out_documents(spark):
    """Two made-up languages and two made-up qualities, told apart on documents the models haven't seen."""
    rng = np.random.default_rng(3)

    def words(parts: list, n: int) -> str:
        return " ".join("".join(rng.choice(parts, 3)) for _ in range(n))

    spoken = [(words(["sch", "ung", "ein"], 60), "x") if i % 2 else (words(["tion", "eau", "que"], 60), "y") for i in range(160)]
    model = language.fit_language(spoken[:100])
    got = model.predictor()([text.encode() for text, _ in spoken[100:]] + [None, b"", b"12 !?"])
    assert np.mean([a == b for a, (_, b) in zip(got["language"], spoken[100:])]) > 0.95
    assert got["language"][-3:] == ["und"] * 3 and list(got["score"][-3:]) == [0, 0, 0]

    rated = [(words(["sch", "ung", "ein"], 80), 1) if i % 2 else (words(["| ", "#", "x"], 80), 0) for i in range(400)]
    model = compression_quality.fit_quality(rated[:300])
    scores = model.scorer()([text.encode() for text, _ in rated[300:]] + [None, b""])["score"]
    assert np.mean([(s >= 0.5) == (y == 1) for s, (_, y) in zip(scores, rated[300:])]) > 0.95
    assert ((scores >= 0) & (scores <= 1)).all()


def test_very_long_words_keep_little(tokenizer_dir):
    scores = token_counts.unigram_scores(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    word = "".join(random.Random(3).choices("etaoin", k=40_000))
    counter = token_counts.TokenCounter(scores)
    (tokens,) = counter([word.encode()])["n_tokens"]
    assert counter.trie.nodes <= token_counts.SHARED_CHARS + 2 and not counter.known
    best = [0.0] + [-1e18] * (len(word) + 1)
    fewest = [0] * (len(word) + 2)
    longest, text = max(map(len, scores)), token_counts.WORD_START + word
    for end in range(1, len(text) + 1):
        for start in range(end - 1, max(-1, end - longest - 1), -1):
            gain = scores.get(text[start:end])
            if gain is not None and best[start] + gain > best[end]:
                best[end], fewest[end] = best[start] + gain, fewest[start] + 1
    assert tokens == fewest[len(text)]


def test_quality_learns_from_whole_texts_and_scores_empty_ones_alike(spark):
    """Made-up texts: all begin well, and the bad ones turn into junk after 20,000 characters."""
    rng = np.random.default_rng(5)

    def words(parts: list, n: int) -> str:
        return " ".join("".join(rng.choice(parts, 3)) for _ in range(n))

    fine, junk = ["sch", "ung", "ein"], ["| ", "#", "x"]
    rows = [(i, words(fine, 2500) + words(fine if i % 3 else junk, 9000), int(i % 3 > 0)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = compression_quality.train_quality(docs, docs)
    scores = model.scorer()([words(p, 300).encode() for p in (fine, junk)] + [b"", None])["score"]
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] == scores[3] == 41 / 62
    half = compression_quality.train_quality(docs.filter("doc_id < 30"), docs)
    assert half.scorer()([b""])["score"][0] == scores[2]


def test_models_without_training_rows(odd_docs, no_docs, texts):
    labels = odd_docs.selectExpr("doc_id", "lang", "cast(null as int) as quality")
    quality = compression_quality.train_quality(odd_docs, labels)
    scored = compression_quality.score_quality(odd_docs, quality).collect()
    assert len(scored) == len(texts) + 3 and {r["score"] for r in scored} == {0.5}
    assert compression_quality.drop_low_quality(odd_docs, quality).count() == odd_docs.count()
    spoken = language.identify_language(odd_docs, language.train_language(odd_docs, labels)).collect()
    assert len(spoken) == len(texts) + 3 and {r["language"] for r in spoken} == {"und"}
    assert compression_quality.score_quality(no_docs, quality).count() == 0
