"""Trends of queries, processes and executors on small rows made up for the test, with results worked out by hand."""

from __future__ import annotations

import json

from telemetron.operators import trends
from tests.test_fleet import START, dt, table


def event(seq, hours, **fields):
    given = {"driver": "d", "query_id": "q", "run_id": "r1", "batch_id": seq, "seq": seq, "ts": START + dt.timedelta(hours=hours)}
    return given | {k: json.dumps(v) if isinstance(v, (dict, list)) else v for k, v in fields.items()}


def test_silent_stretches_and_how_they_ended(spark):
    rows = [event(1, 0), event(2, 5), event(3, 12), event(4, 20, run_id="r2"), event(4, 20, run_id="r2"), event(5, 21, run_id="r2"),
            event(1, 1, query_id="gone"), event(1, 26, query_id="young")]
    got = sorted(tuple(r)[1:] for r in trends.silent_queries(table(spark, "progress", rows)).collect())

    def at(hours):
        return (START + dt.timedelta(hours=hours)).replace(tzinfo=None)

    assert got == [
        ("gone", at(1), None, 25 * 3600.0, None),
        ("q", at(5), at(12), 7 * 3600.0, False),
        ("q", at(12), at(20), 8 * 3600.0, True),
    ]


def test_where_batch_time_goes(spark):
    rows = [event(i, i, duration_ms={"addBatch": 10 * i, "triggerExecution": 20 * i}) for i in range(1, 21)]
    rows += [rows[3], event(21, 21, duration_ms={"addBatch": 5000, "latestOffset": 7}), event(22, 22)]
    got = {r["stage"]: tuple(r)[3:] for r in trends.batch_time_breakdown(table(spark, "progress", rows)).collect()}
    # Twenty of 21 batches took at most 200 ms, and the share leaves out the batch without a trigger time.
    assert got == {"addBatch": (21, 2100 + 5000, 200, 0.5), "getOffset": (1, 7, 7, None)}


def test_state_from_day_to_day(spark):
    def state(*totals):
        return {"state_operators": [{"num_rows_total": t, "num_rows_updated": 1} for t in totals]}

    rows = [event(1, 0, **state(10)), event(2, 0.5, **state(30, 5)), event(2, 0.5, **state(30, 5)), event(3, 2, **state(20)), event(4, 50, **state()),
            event(5, 74, **state(None, 50))]
    got = sorted(tuple(r)[2:] for r in trends.state_growth(table(spark, "progress", rows)).collect())
    assert got == [(dt.date(2026, 3, 2), 2, 35, 35, 3, None), (dt.date(2026, 3, 3), 1, 20, 20, 1, -15), (dt.date(2026, 3, 6), 1, 50, 50, 2, 30)]


def test_time_spent_collecting_garbage(spark):
    def push(seq, seconds, value, name=trends.GC_SECONDS):
        return {"process_id": "p", "push_seq": seq, "ts": START + dt.timedelta(seconds=seconds), "family": "f", "name": name,
                "label_name": "gc", "label_value": "young", "value": value}

    rows = [push(1, 0, 5.0), push(2, 100, 6.0), push(3, 200, 26.0), push(4, 300, 3.0), push(5, 310, float("nan")), push(6, 400, 3.0), push(7, 500, 9.0, "other")]
    # 1 s, 20 s, then 3 s since a restart, and nothing in the last interval.
    assert [tuple(r) for r in trends.gc_pressure(table(spark, "jvm_samples", rows)).collect()] == [("p", "young", 5, 24.0, 400.0, 0.06, 0.2)]


def test_executors_against_their_median(spark):
    def gauge(process, seq, text, kind="number", name="load"):
        return {"process_id": process, "seq": seq, "ts": START, "raw_name": f"{process}.{name}", "kind": "gauge", "gauge_type": kind, "gauge_text": text}

    rows = [gauge("a.1", 1, "99"), gauge("a.1", 2, "1"), gauge("a.2", 1, "2"), gauge("a.3", 1, "4"), gauge("a.4", 1, "10"), gauge("a.5", 1, "NaN"),
            gauge("a.6", 1, "on", "other"), gauge("a.driver", 1, "7"), gauge("b.1", 1, "1"), gauge("b.2", 1, "1")]
    got = sorted(tuple(r) for r in trends.executor_skew(table(spark, "readings", rows)).collect())
    assert got == [("a", "load", e, v, 4, 2.0, v - 2.0) for e, v in (("1", 1.0), ("2", 2.0), ("3", 4.0), ("4", 10.0))]
