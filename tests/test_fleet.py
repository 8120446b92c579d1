"""Offset audit, daily history, fleet latency and gateway contents on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from telemetron.operators import gateway, offsets, rollup
from telemetron.schemas import TABLES

NAN = float("nan")
START = dt.datetime(2026, 3, 2, 23, 0, tzinfo=dt.timezone.utc)


def table(spark, name, rows):
    """Rows given as dictionaries; columns left out are null."""
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def event(seq, hours, *sources):
    """A progress event whose sources are pairs of start and end offsets."""
    listed = [{"start_offset": s, "end_offset": e, "input_rows_per_second": NAN} for s, e in sources]
    return {"driver": "d", "query_id": "q", "seq": seq, "ts": START + dt.timedelta(hours=hours), "sources": json.dumps(listed)}


def test_offset_faults_over_midnight_and_unreadable_sources(spark):
    def at(**topics):
        return json.dumps({t: {"0": o} for t, o in topics.items()})

    progress = table(spark, "progress", [
        event(1, 0, (None, at(a=10, A=5)), ("3", "4")),
        event(2, 2, (at(a=12, A=5), at(a=20, A=9)), ('{"logOffset": 3}', '{"logOffset": 4}')),
        event(2, 2, (at(a=12, A=5), at(a=20, A=9)), ('{"logOffset": 3}', '{"logOffset": 4}')),
        event(3, 3, (at(a=15, A=9), at(a=30, A=9)), (None, None)),
        event(4, 1, (None, None)),
    ])
    found = offsets.source_offsets(progress).persist()
    got = {r["topic"]: tuple(r)[4:] for r in offsets.offset_faults(found).collect()}
    assert got == {"a": (0, 3, 1, 2, 1, 5, 30), "A": (0, 3, 0, 0, 0, 0, 9)}
    aside = {(r["seq"], r["source"]) for r in found.where("not readable").collect()}
    assert aside == {(1, 1), (2, 1), (3, 1), (4, 0)}


def test_daily_rollup_adds_growth_over_restarts_and_days(spark):
    def sample(minutes, value, kind="meter", quantile=None):
        return ("p", START + dt.timedelta(minutes=minutes), "m", kind, "m", quantile, value)

    report = spark.createDataFrame(
        [sample(0, 5.0), sample(10, 8.0), sample(70, 10.0), sample(80, 4.0), sample(0, NAN, "gauge"), sample(9, 2.0, "gauge"),
         sample(0, NAN, "timer", "0.5"), sample(1, 7.0, "timer")],
        "process_id STRING, tick TIMESTAMP, raw_name STRING, kind STRING, name STRING, quantile STRING, value DOUBLE",
    )
    got = {(r["kind"], r["quantile"], r["day"].day): tuple(r)[6:] for r in rollup.daily_rollup(report).collect()}
    assert got[("meter", None, 2)] == (2, 5.0, 8.0, 6.5, 8.0, 3.0)
    assert got[("meter", None, 3)] == (2, 4.0, 10.0, 7.0, 4.0, 6.0)
    assert got[("gauge", None, 2)] == (2, 2.0, 2.0, 2.0, 2.0, None)
    assert got[("timer", None, 2)][-1] == 0.0
    only_nan = got[("timer", "0.5", 2)]
    assert only_nan[1:4] == (None, None, None) and only_nan[4] != only_nan[4] and only_nan[5] is None


def _fleet(spark):
    """Two processes under one grouping key, one of them with an older report, and a streaming query."""
    def gauge(process, seq, seconds, value, kind="gauge", name="up"):
        return {"process_id": process, "seq": seq, "ts": START + dt.timedelta(seconds=seconds), "raw_name": name, "kind": kind,
                "gauge_type": "number" if kind == "gauge" else None, "gauge_text": value, "count": 9}

    readings = table(spark, "readings", [gauge("a", 1, 0, "1"), gauge("b", 1, 1, "2"), gauge("b", 2, 2, None, "counter"),
                                         gauge("a", 2, 60, "broken"), gauge("b", 3, 3, "4", name="old")])
    push = {"push_seq": 1, "type": "gauge", "help": "", "label_name": "pool", "label_value": "x"}
    jvm = table(spark, "jvm_samples", [
        push | {"process_id": "a", "ts": START + dt.timedelta(seconds=9), "family": "up", "name": "up", "value": 7.0},
        push | {"process_id": "a", "ts": START + dt.timedelta(seconds=9), "family": "old", "name": "old", "value": 8.0},
        push | {"process_id": "a", "push_seq": 2, "ts": START + dt.timedelta(seconds=10), "family": "old", "name": "old", "value": 9.0},
    ])
    progress = table(spark, "progress", [event(1, -30) | {"num_input_rows": 3, "processed_rows_per_second": 1.0}])
    labels = spark.createDataFrame(
        [(p, "app", "undefined", None, None, None) for p in "ab"],
        "process_id STRING, driver STRING, cluster_id STRING, job_id STRING, instance STRING, executor STRING",
    )
    return readings, jvm, progress, labels


def test_scrape_serves_whole_families_of_the_latest_push(spark):
    got = gateway.scraped_families(gateway.pushed_families(*_fleet(spark))).collect()
    app = {r["family"]: (r["source"], r["process_id"], r["label_name"], r["value"]) for r in got if r["driver"] == "app"}
    # Registry beats standard within a tick, then the greater process; its gauge comes before its counter.
    assert app == {"up": ("registry", "b", None, 2.0), "old": ("standard", "a", "pool", 9.0)}
    assert len([r for r in got if r["driver"] == "d" and r["source"] == "progress"]) == 9 and len(got) == 11


def test_cleanup_deletes_only_silent_grouping_keys(spark):
    pushes = gateway.last_pushes(*_fleet(spark))
    got = gateway.delete_requests(pushes, "gw").collect()
    assert [(r["url"], r["method"]) for r in got] == [
        ("http://gw/metrics/job/spark-push-gateway/driver/d/cluster_id/undefined", "DELETE")
    ]
    assert gateway.delete_requests(pushes, "gw", "40 hours").count() == 0
