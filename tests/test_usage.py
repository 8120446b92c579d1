"""Use, capacity, totals, clashes and history of a fleet on small rows made up for the test, and history read back from its text."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from telemetron.operators import backfill, gateway, totals, usage
from telemetron.operators.labels import attach_labels, process_labels
from telemetron.operators.reports import periodic_report
from telemetron.plans import jobs
from telemetron.sinks.text_files import write_text_files
from tests.test_fleet import NAN, START, table


def at(hours):
    return START + dt.timedelta(hours=hours)


def plain(hours):
    return at(hours).replace(tzinfo=None)


def test_usage_is_split_at_midnight_and_survives_restarts(spark):
    def sample(seq, hours, name, value, label=None, process="p"):
        return {"process_id": process, "push_seq": seq, "ts": at(hours), "name": name, "label_value": label, "value": value}

    cpu, memory = usage.CPU_SECONDS, usage.MEMORY_BYTES
    rows = [
        # From 23:00 to 03:00: a quarter of the first growth falls on the first day.
        sample(1, 0, cpu, 10.0), sample(2, 4, cpu, 50.0), sample(3, 4, cpu, NAN), sample(4, 5, cpu, 7.0), sample(5, 5, cpu, 8.0),
        sample(1, 0, memory, 2e9, "heap"), sample(2, 2, memory, 4e9, "heap"), sample(3, 3, memory, 9e9, "heap"), sample(1, 1, memory, 1e9, "nonheap"),
        sample(1, 3, cpu, 5.0, process="ran once"),
    ]
    processes = table(spark, "processes", [{"process_id": "p", "driver": "app"}])
    got = sorted(tuple(r) for r in usage.application_usage(table(spark, "jvm_samples", rows), processes).collect())
    assert got == [
        ("undefined", "app", dt.date(2026, 3, 2), 1, 1.0, 10.0, 2.0),
        ("undefined", "app", dt.date(2026, 3, 3), 1, 4.0, 30.0 + 7.0 + 1.0, 2.0 + 4.0),
    ]


def test_capacity_of_queries(spark):
    def event(query, seq, rows, ms, hours=0.0):
        return {"driver": "d", "query_id": query, "seq": seq, "ts": at(hours), "num_input_rows": rows,
                "duration_ms": None if ms is None else f'{{"triggerExecution": {ms}}}'}

    rows = [event("line", 1, 0, 100), event("line", 2, 1000, 600), event("line", 2, 1000, 600), event("line", 3, 3600_000, None, 2)]
    # Durations that have nothing to do with the number of rows.
    rows += [event("flat", 10 + i, r, m) for i, (r, m) in enumerate([(1, 1), (2, 1), (1, 2), (2, 2)])]
    rows += [event("same", 20, 5, 10), event("same", 21, 5, 30), event("untimed", 30, 7200, None)]
    got = {r["query_id"]: tuple(r)[2:] for r in usage.query_capacity(table(spark, "progress", rows)).collect()}
    assert got["line"] == (2, 100.0, 0.5, 1.0, 2000.0, 1000.0, 0.5)
    assert got["flat"] == (4, 1.5, 0.0, 0.0, None, 6 / 3600, None)
    assert got["same"] == (2, None, None, None, None, 10 / 3600, None)
    assert got["untimed"] == (0, None, None, None, None, 2.0, None)


def test_totals_keep_unchanged_metrics_of_running_processes(spark):
    def gauge(process, seq, hours, text, name="load"):
        return {"process_id": process, "seq": seq, "ts": at(hours), "raw_name": f"{process}.{name}", "kind": "gauge", "gauge_type": "number", "gauge_text": text}

    rows = [
        gauge("a.1", 1, 0, "1"), gauge("a.1", 2, 0.5, "2"), gauge("a.1", 3, 3.5, "5", "other"),
        gauge("a.2", 1, 0.2, "4"), gauge("a.2", 2, 1.2, "NaN"), gauge("a.2", 3, 2.0, "2"),
    ]
    processes = table(spark, "processes", [{"process_id": p, "driver": "app", "cluster_id": "c"} for p in ("a.1", "a.2")])
    found = totals.application_totals(table(spark, "readings", rows), processes).where("metric = 'load'")
    got = sorted(tuple(r)[4:] for r in found.collect())
    # "a.2" reads NaN, then 2 at the very hour it ends; "a.1" runs on without a new value.
    assert got == [
        (plain(0), 1, 1.0, 1.0, 1.0, "a.1"),
        (plain(1), 2, 6.0, 3.0, 4.0, "a.2"),
        (plain(2), 2, 4.0, 2.0, 2.0, "a.1"),
        (plain(3), 1, 2.0, 2.0, 2.0, "a.1"),
    ]


def test_clashes_under_a_key_that_many_processes_share(spark):
    chance = random.Random(5)
    spans = {f"p{i}": sorted((chance.randrange(300), chance.randrange(300))) for i in range(60)}
    rows = [{"process_id": p, "seq": i, "ts": START + dt.timedelta(seconds=s), "kind": "counter", "raw_name": "n"} for p, span in spans.items() for i, s in enumerate(span)]
    labels = process_labels(table(spark, "processes", [{"process_id": "p0", "driver": "alone"}]), table(spark, "addresses", []), table(spark, "readings", []))
    found = gateway.key_clashes(table(spark, "readings", rows), table(spark, "jvm_samples", []), labels, "gw.invalid", chunk_rows=7)
    got = {r["process_id"]: (r["rivals"], r["shared_seconds"]) for r in found.collect()}

    want = {}
    for p, (first, last) in spans.items():
        rivals = [s for q, s in spans.items() if "p0" not in (p, q) and q != p and s[0] <= last and first <= s[1]]
        if rivals:
            want[p] = len(rivals), float(sum(any(a <= t and t + 1 <= b for a, b in rivals) for t in range(first, last)))
    assert got == want and "p0" not in got


def test_history_reads_back_from_its_text(spark, small_dir):
    readings, processes, addresses = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("readings", "processes", "addresses"))
    # Names with characters that the text must escape.
    processes = processes.withColumn("driver", F.concat("driver", F.lit(' "\\\n')))
    labels = process_labels(processes, addresses, readings).persist()
    blocks = backfill.history_blocks(readings, labels).collect()
    assert len({(b["process_id"], b["day"], b["family"]) for b in blocks}) == len(blocks) > 100

    label = re.compile(r'([a-z_]+)="((?:[^"\\]|\\.)*)"')
    escaped = {"\\\\": "\\", "\\n": "\n", '\\"': '"'}
    got = []
    for b in blocks:
        head, kind, *lines = b["block"].removesuffix("\n").split("\n")
        assert head == f"# HELP {b['family']} " and kind == f"# TYPE {b['family']} {b['type'].lower()}"
        assert len(lines) == b["n_samples"]
        places = []
        for line in lines:
            name, inside, value, tick = re.fullmatch(r"([a-zA-Z0-9_:]+)\{(.*)\} (\S+) (\d+)", line).groups()
            found = {k: re.sub(r"\\.", lambda m: escaped[m[0]], v) for k, v in label.findall(inside)}
            assert found.pop("job") == "spark-push-gateway"
            places.append((int(tick), float(found.get("quantile", 2))))
            got.append((b["process_id"], name, int(tick), str(float(value)), *[found.get(c) for c in ("quantile", "driver", "cluster_id", "instance", "job_id", "executor")]))
        assert places == sorted(places)

    kinds = ["gauge", "counter", "histogram", "timer", "meter"]
    report = attach_labels(periodic_report(readings), labels).collect()
    first = {}
    for r in report:
        key = r["process_id"], r["tick"].date(), r["family"]
        first[key] = min(first.get(key, (9, "")), (kinds.index(r["kind"]), r["raw_name"]))
    want = [
        (r["process_id"], r["name"], int(r["tick"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000), str(r["value"]),
         *[r[c] for c in ("quantile", "driver", "cluster_id", "instance", "job_id", "executor")])
        for r in report if first[r["process_id"], r["tick"].date(), r["family"]] == (kinds.index(r["kind"]), r["raw_name"])
    ]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_history_has_one_file_per_process_and_day(spark, small_dir, tmp_path):
    blocks = jobs.history_backfill_job(spark, small_dir, str(tmp_path)).collect()
    want = {}
    for b in sorted(blocks, key=lambda b: b["family"]):
        key = b["process_id"], str(b["day"])
        want[key] = want.get(key, "") + b["block"]
    files = [f for f in (tmp_path / "texts").rglob("*") if f.is_file() and not f.name.startswith((".", "_"))]
    got = {(f.parent.parent.name.removeprefix("process_id="), f.parent.name.removeprefix("day=")): f.read_text() for f in files}
    assert len(files) == len(got) and got == want


def test_text_files_read_back_with_their_groups(spark, tmp_path):
    rows = [("a/b=c %41", 2, "second\n"), ("a/b=c %41", 1, "first\n"), ("é", 1, "other\n")]
    folder = str(tmp_path / "texts")
    write_text_files(spark.createDataFrame([("gone", 1, "old\n")], "name string, place int, line string"), "line", ["name"], ["place"], folder)
    write_text_files(spark.createDataFrame(rows, "name string, place int, line string"), "line", ["name"], ["place"], folder)
    got = spark.read.text(folder, wholetext=True).collect()
    assert sorted(map(tuple, got)) == [("first\nsecond\n", "a/b=c %41"), ("other\n", "é")]
