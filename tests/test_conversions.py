"""Metric conversions on literal readings, and the approximate operators' error bounds."""

from __future__ import annotations

import datetime
import math


from telemetron.operators import convert, reports
from telemetron.schemas import READINGS
from telemetron.sources.tables import read_table

NAN = float("nan")


# Readings below are made up for the test.
def reading(pid, seq, name, kind, gtype=None, gtext=None, count=None, q=(None,) * 6):
    return (pid, seq, None, name, kind, gtype, gtext, count, *q)


def samples_of(spark, rows):
    df = spark.createDataFrame(rows, READINGS)
    return {(r["raw_name"], r["sample_index"]): r for r in convert.collect_samples(df).collect()}


def test_gauges(spark):
    got = samples_of(spark, [
        reading("p", 1, "application_1495474513333_0001.5.jvm.heap.committed", "gauge", "number", "5423543"),
        reading("p", 2, "t", "gauge", "boolean", "true"),
        reading("p", 3, "f", "gauge", "boolean", "false"),
        reading("p", 4, "s", "gauge", "other", "12"),
        reading("p", 5, "n", "gauge", "null", None),
        reading("p", 6, "nan", "gauge", "number", "NaN"),
        reading("p", 7, "inf", "gauge", "number", "Infinity"),
        reading("p", 8, "e", "gauge", "number", "1.0E10"),
        reading("p", 9, "bad", "gauge", "number", "3.5 MB"),
        reading("p", 9, "bad", "gauge", "number", "3.5 MB"),
    ])
    assert got[("application_1495474513333_0001.5.jvm.heap.committed", 0)]["value"] == 5423543.0
    assert got[("application_1495474513333_0001.5.jvm.heap.committed", 0)]["name"] == "jvm_heap_committed"
    assert got[("t", 0)]["value"] == 1.0 and got[("f", 0)]["value"] == 0.0
    assert ("s", 0) not in got and ("n", 0) not in got and ("bad", 0) not in got
    assert math.isnan(got[("nan", 0)]["value"])
    assert got[("inf", 0)]["value"] == math.inf and got[("e", 0)]["value"] == 1e10
    assert {r["type"] for r in got.values()} == {"GAUGE"} and {r["help"] for r in got.values()} == {""}


def test_counters_meters_summaries(spark):
    got = samples_of(spark, [
        reading("p", 1, "a.b", "counter", count=-3),
        reading("p", 2, "a.total", "meter", count=7),
        reading("p", 3, "h", "histogram", count=100, q=(50.0, 75.0, 95.0, 98.0, 99.0, 100.0)),
        reading("p", 4, "t", "timer", count=4, q=(2e9,) * 6),
        reading("p", 5, "a-b", "gauge", "number", "1"),
        reading("p", 6, "c", "counter", count=None),
    ])
    assert (got[("a.b", 0)]["type"], got[("a.b", 0)]["name"], got[("a.b", 0)]["value"]) == ("GAUGE", "a_b", -3.0)
    m = got[("a.total", 0)]
    assert (m["type"], m["family"], m["name"], m["value"]) == ("COUNTER", "a_total_total", "a_total_total", 7.0)
    h = [got[("h", i)] for i in range(7)]
    assert [r["quantile"] for r in h] == ["0.5", "0.75", "0.95", "0.98", "0.99", "0.999", None]
    assert [r["value"] for r in h] == [50.0, 75.0, 95.0, 98.0, 99.0, 100.0, 100.0]
    assert h[6]["name"] == "h_count" and {r["family"] for r in h} == {"h"} and {r["type"] for r in h} == {"SUMMARY"}
    t = [got[("t", i)]["value"] for i in range(7)]
    assert t == [2.0] * 6 + [4.0]
    assert got[("a-b", 0)]["name"] == "a_b"  # collides with the counter a.b; both kept
    assert ("c", 0) not in got


def test_timer_multiplies_by_nearest_nanosecond_factor(spark):
    rows = [reading("p", i, "t", "timer", count=1, q=(float(i),) * 6) for i in range(1, 2000)]
    got = convert.timer_samples(spark.createDataFrame(rows, READINGS)).where("sample_index = 0").collect()
    for r in got:
        assert r["value"] == r["seq"] * (1.0 / 1e9)


def test_summary_factor(spark):
    rows = [reading("p", 1, "h", "histogram", count=2, q=(1.0, 2.0, 3.0, 4.0, 5.0, 6.0))]
    got = convert.summary_samples(spark.createDataFrame(rows, READINGS), factor=10.0).collect()
    assert sorted(r["value"] for r in got) == [2.0, 10.0, 20.0, 30.0, 40.0, 50.0, 60.0]


def test_empty_registry_gives_no_samples(spark):
    assert convert.collect_samples(spark.createDataFrame([], READINGS)).count() == 0


def test_latest_reading_wins_by_seq_not_time(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, 0, 0, 1)
    t1 = dt.datetime(2026, 3, 2, 0, 0, 5)
    rows = [("p", 2, t0, "g", "gauge", "number", "2", None, *([None] * 6)),
            ("p", 1, t1, "g", "gauge", "number", "1", None, *([None] * 6)),
            ("p", 3, t1, "g", "gauge", "other", "x", None, *([None] * 6))]
    df = spark.createDataFrame(rows, READINGS)
    # The latest reading of the tick is unconvertible: the tick reports nothing for it.
    assert reports.periodic_report(df).count() == 0
    assert [r["value"] for r in reports.report_now(df, "2026-03-02 00:00:02").collect()] == [2.0]


def _exact_ranks(values):
    values = sorted(values)
    n = len(values)
    return values, n


def test_series_cardinality_approx_within_five_percent(spark, sf_dir):
    readings = read_table(spark, sf_dir, "readings")
    processes = read_table(spark, sf_dir, "processes")
    exact = {(r[0], r[1]): r for r in reports.series_cardinality(readings, processes).collect()}
    approx = {(r[0], r[1]): r for r in reports.series_cardinality_approx(readings, processes).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        assert abs(approx[k]["approx_series"] - e["series"]) <= 0.05 * e["series"]
        assert abs(approx[k]["approx_processes"] - e["processes"]) <= 0.05 * e["processes"]


def test_full_report_positions(spark):
    """Standard samples by name, then gauges, counters, histograms, timers and meters, each by raw name."""
    jvm = spark.createDataFrame(
        [("p", 1, "b", "gauge", "", "b", None, None, 1.0), ("p", 1, "a", "gauge", "", "a", "l", "y", 2.0),
         ("p", 1, "a", "gauge", "", "a", "l", "x", 3.0)],
        "process_id string, push_seq long, family string, type string, help string, name string, "
        "label_name string, label_value string, value double",
    )
    rows = [("aa.meter", "meter"), ("bb.timer", "timer"), ("cc.histogram", "histogram"), ("dd.counter", "counter"),
            ("zz.gauge", "gauge"), ("Yy.gauge", "gauge")]
    readings = spark.createDataFrame(
        [("p", i, datetime.datetime(2026, 3, 2), name, kind, "number" if kind == "gauge" else None,
          "1" if kind == "gauge" else None, 5, *[1.0] * 6) for i, (name, kind) in enumerate(rows)],
        "process_id string, seq long, ts timestamp, raw_name string, kind string, gauge_type string, "
        "gauge_text string, count long, p50 double, p75 double, p95 double, p98 double, p99 double, p999 double",
    )
    got = reports.full_report(jvm, readings).orderBy("position").collect()
    quantiles = ["0.5", "0.75", "0.95", "0.98", "0.99", "0.999"]
    assert [(r["position"], r["name"], r["labels"] or r["quantile"]) for r in got] == list(zip(
        range(1, 22),
        ["a", "a", "b", "yy_gauge", "zz_gauge", "dd_counter", *["cc_histogram"] * 6, "cc_histogram_count",
         *["bb_timer"] * 6, "bb_timer_count", "aa_meter_total"],
        ["l=x", "l=y", None, None, None, None, *quantiles, None, *quantiles, None, None],
    ))
