"""Operators that compare documents, archives and the whole pipeline."""

from __future__ import annotations

import hashlib
import io
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from telemetron.llm import line_dedup, queries, simhash, warc
from telemetron.llm.components import connected_components
from telemetron.llm.spread import totals, with_totals
from telemetron.session import fresh_dir
from telemetron.sqlfiles import load_sql
from tests.conftest import assert_same_rows, data_root, duck


def groups(ids: list, links: list) -> dict:
    """Smallest reachable id of each."""
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


def test_components_of_random_graphs(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups(sorted({i for link in links for i in link}), links)
    assert got == {i: c for i, c in want.items() if i != c}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [4096, 5])
def test_links_equal_brute_force(spark, block):
    """Fingerprints made up around a few centres, so that many are close; small blocks split large groups."""
    rng = random.Random(4)
    prints = {0, (1 << 64) - 1}
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(40):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    signed = np.array(sorted(prints), dtype=np.uint64).view(np.int64).tolist()
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = [tuple(r) for r in simhash.fingerprint_links(frame, block=block).collect()]
    assert all(((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4 for a, b in links)
    assert groups(signed, links) == groups(signed, near)


def test_rows_with_totals_never_pass_through_the_driver(spark, capsys):
    """Few rows that explode into many look small enough to be broadcast."""
    entries = spark.range(10).select("id", F.explode(F.sequence(F.lit(1), F.lit(100))).alias("entry"))
    found = with_totals(entries, totals(entries, "entry", "id", F.count(F.lit(1)).alias("n")), "entry", "id")
    assert [r["n"] for r in found.collect()] == [10] * 1000
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_rounds_of_components_leave_no_broadcasts_behind(spark, monkeypatch, capsys):
    frame, checkpoint = type(spark.range(1)), type(spark.range(1)).checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self: self.explain() or checkpoint(self))
    assert connected_components(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")).count() == 2
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(odd_docs, no_docs, texts):
    prints = {i: brute_fingerprint(text) for i, text in texts.items()}
    want = groups(sorted(prints), [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4])
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        if r["doc_id"] is None:
            assert r["component_id"] == want[40]
        else:
            assert r["fingerprint"] & ((1 << 64) - 1) == prints[r["doc_id"]]
            assert r["component_id"] == want[r["doc_id"]]
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.near_duplicates(no_docs).count() == simhash.keep_one_of_each(no_docs).count() == 0


def test_documents_without_ids_are_judged_by_their_texts(spark):
    """Made-up texts: different ones without an id all stay, copies of each other or of a document with an id don't."""
    rng = random.Random(8)
    made = [" ".join(str(rng.randrange(10**6)) for _ in range(60)) for _ in range(8)]
    rows = [(None, text) for text in made] + [(None, made[0]), (7, made[1]), (3, made[2]), (4, made[2]), (3, made[3])]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    want = [(None, made[i]) for i in (0, 4, 5, 6, 7)] + [(7, made[1]), (3, made[2]), (3, made[3])]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, want))


def test_a_very_long_text_fills_several_lanes():
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 150_001, dtype=np.uint64)
    want = sum(1 << bit for bit in range(64) if 2 * int(((hashes >> np.uint64(bit)) & np.uint64(1)).sum()) > len(hashes))
    assert simhash.majority_bits([hashes[:0], hashes, hashes[:1]]).tolist() == [0, want, int(hashes[0])]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_shared_lines_match_sql(spark, scale):
    base = os.path.join(data_root(), scale)
    assert_same_rows(queries.documents_without_shared_lines(spark, base), with_documents(base))


def with_documents(base: str):
    path = os.path.join(base, "documents.parquet")
    return duck(base, load_sql("telemetron.llm", "line_dedup").replace("FROM documents", f"FROM read_parquet('{path}')"))


def test_shared_lines_of_odd_rows(spark, odd_docs, no_docs, texts):
    line = "Éste es un aviso LEGAL que aparece en todas las páginas"
    rows = [(i, f"{i}\n \t{line.replace('LEGAL', 'legal' if i % 2 else 'LEGAL')}\r\n{'y' * 39}\n{i}") for i in range(6)]
    rows += [(5, rows[5][1]), (None, line)]
    got = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in got:
        held = r["doc_id"] in (5, None)
        assert r["n_dropped"] == (0 if held else 1)
        assert r["text"] == (dict(rows)[r["doc_id"]] if held else f"{r['doc_id']}\n{'y' * 39}\n{r['doc_id']}")
    kept = line_dedup.drop_shared_lines(odd_docs)
    assert sorted(kept.columns) == sorted([*odd_docs.columns, "n_dropped"]) and kept.count() == len(texts) + 3
    assert {r["text"] for r in kept.filter("doc_id in (40, 41)").collect()} == {None, ""}
    assert line_dedup.drop_shared_lines(no_docs).count() == 0


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    """Made-up texts: two different ones share an id, one of them short; a line of theirs is in many documents."""
    shared, own = "s" * 50, "the only copy of this line, which is long enough to count"
    rows = [(i, f"{i}\n{shared}") for i in range(6)] + [(1, f"{shared}\n{own}"), (1, "short"), (9, shared)]
    got = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"]) for r in got) == sorted([(i, str(i)) for i in range(6)] + [(1, own), (1, "short"), (9, shared)])


def test_archives_round_trip(spark):
    long, rng = "<p>" + "é" * 700, random.Random(1)
    pages = {i: "".join(rng.choices("<p>abc é\r\n", k=rng.randint(0, 3000))) for i in range(300)}
    pages |= {300: None, 301: "", 302: long, 303: long, 304: long, 305: "short", 306: "short"}
    frame = spark.createDataFrame([(i, None if i == 7 else f"http://h/{i}\r\nX: y", t, "x") for i, t in pages.items()],
                                  "page_id long, url string, html string, digest string").repartition(3)
    archives = warc.write_archives(frame, fresh_dir(spark, "archives"))
    rows = warc.read_archives(archives).collect()
    assert len(rows) == len(pages)
    for r in rows:
        number = int(r["record_id"].removeprefix("urn:page:"))
        payload = (pages[number] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r["refers_to"] == ("urn:page:304" if number in (302, 303) else None)
        assert r["payload"] == (None if r["refers_to"] else payload)
    none = warc.write_archives(frame.filter("false"), fresh_dir(spark, "archives"))
    assert warc.read_archives(none).count() == 0


def test_damaged_archives_are_refused():
    payload = b"<p>text</p>" * 20
    record = warc.build_record("urn:page:1", "http://h/", payload, len(payload), hashlib.sha1(payload).hexdigest(), None, "2026-03-02T00:00:00Z")
    out = io.BytesIO()
    assert warc.write_frames(out, iter([record] * 3)) == 3
    assert list(warc.read_frames(io.BytesIO(out.getvalue()))) == [record] * 3
    with pytest.raises(warc.WarcError):
        list(warc.read_frames(io.BytesIO(out.getvalue()[:-9])))
    for damaged in (record[:-1], record.replace(b"<p>text", b"<p>taxt", 1), record.replace(b"WARC-Date", b"WARC-Data"), b"x" + record):
        with pytest.raises(warc.WarcError):
            warc.parse_record(damaged)


def test_every_stage_takes_odd_and_empty_tables(spark, tokenizer_dir):
    base = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, base)
        assert stage(spark, docs.limit(0), base).count() == 0, name
        if name != "packing":
            assert result.columns == docs.columns
            folder = fresh_dir(spark, "stage")
            result.write.parquet(folder)
            docs = spark.read.parquet(folder)
            assert 0.5 * before < docs.count() <= before
    assert result.select("doc_id").distinct().count() == docs.select(F.countDistinct("doc_id")).first()[0]
