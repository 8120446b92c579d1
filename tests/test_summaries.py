"""Daily summaries against exact answers from the raw rows, and values at a point in time."""

from __future__ import annotations

import datetime as dt
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from telemetron.functions.ticks import utc_day
from telemetron.operators import context, convert, summaries
from telemetron.operators.sketches import sketch_size
from telemetron.plans import jobs
from telemetron.session import fresh_dir
from telemetron.sources.tables import read_table
from tests.conftest import spark_rows


def in_rank(ordered: list, value: float, share: float, error: float) -> bool:
    n = len(ordered)
    return bisect_right(ordered, value) >= (share - error) * n - 1e-6 and bisect_left(ordered, value) <= (share + error) * n + 1e-6


def test_sketches_of_many_values_merge_within_rank_error(spark):
    """Made-up latencies of forty processes, most of them in one, over two days: more than the sketches can hold."""
    rows = spark.range(300_000).selectExpr(
        "concat('p', if(id % 3 = 0, id % 40, 0)) as process_id", "id as seq", "timestamp'2026-03-02 00:00:00' + make_interval(0, 0, 0, id % 2) as ts",
        "concat(process_id, '.wait') as raw_name", "'timer' as kind", "pmod(xxhash64(id), 1000000) * if(id % 2 = 0, 1, 5) as value",
    )
    processes = spark.createDataFrame([("p0", "app", "c", None)], "process_id string, driver string, cluster_id string, job_id string")
    values = sorted(r["value"] * convert.TIMER_FACTOR for r in rows.select("value").collect())
    assert sketch_size(400) < 1200
    daily = summaries.daily_latency(rows, processes, accuracy=400)
    merged = summaries.rolling_latency(daily.withColumn("cluster_id", F.lit("all")), 2).filter("driver is null and day = '2026-03-03'").first()
    assert merged["count"] == 300_000
    assert all(in_rank(values, merged[c], q, 2 / 400) for c, q in zip(convert.QUANTILE_COLUMNS, convert.QUANTILE_FRACTIONS))
    with pytest.raises(ValueError):
        sketch_size(10**6)


@pytest.mark.parametrize("size_bits, error", [(15, 0), (6, 0.5)])
def test_series_churn_against_exact_sets(spark, sf_dir, size_bits, error):
    readings, processes = read_table(spark, sf_dir, "readings"), read_table(spark, sf_dir, "processes")
    kept = readings.filter(~utc_day("ts").isin(dt.date(2026, 3, 4), dt.date(2026, 3, 5)) | F.col("process_id").startswith("svc"))
    clusters = {r["process_id"]: r["cluster_id"] for r in processes.collect()}
    present = defaultdict(set)
    days = kept.select("process_id", "seq", utc_day("ts").alias("day")).distinct()
    for r in convert.collect_samples(kept).join(days, ["process_id", "seq"]).select("process_id", "name", "quantile", "day").distinct().collect():
        present[clusters.get(r["process_id"]) or "undefined", r["day"]].add(tuple(r[:3]))
    got = {(r["cluster_id"], r["day"]): r for r in summaries.series_churn(summaries.daily_series(kept, processes, size_bits)).collect()}
    for cluster in {c for c, _ in present}:
        own = [d for c, d in present if c == cluster]
        span = [min(own) + dt.timedelta(days=i) for i in range((max(own) - min(own)).days + 1)]
        assert sorted(d for c, d in got if c == cluster) == span
        for day in span:
            now, before = present.get((cluster, day), set()), present.get((cluster, day - dt.timedelta(days=1)), set())
            want = len(now), len(now - before), len(before - now)
            assert all(abs(a - b) <= error * len(now | before) for a, b in zip(got[cluster, day][2:], want)), (cluster, day)


def test_rolling_latency_job_keeps_summaries_by_day(spark, small_dir):
    out = fresh_dir(spark, "rolling")
    got = spark_rows(jobs.rolling_latency_job(spark, small_dir, out, days=7))
    stored = spark.read.parquet(f"{out}/summaries")
    assert len(got) and {"day", "process_id", "sketch"} <= set(stored.columns)


@pytest.mark.parametrize("bucket", ["1 second", "1 minute", "1 day"])
def test_latest_value_before_each_event(spark, bucket):
    """Made-up values: long silences, equal times, an event before all values, and an owner without events."""
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def at(seconds):
        return start + dt.timedelta(seconds=seconds)

    values = [("a", "x", 5, 1, 1.0), ("a", "x", 5, 2, 2.0), ("a", "x", 70, 3, 3.0), ("a", "y", 61, 4, 4.0), ("b", "x", 1, 1, 9.0), ("c", "x", 1, 1, 9.0)]
    events = [("a", 4), ("a", 5), ("a", 60), ("a", 61), ("a", 70), ("a", 4000), ("b", 1), ("d", 1)]
    got = context.latest_before(
        spark.createDataFrame([(o, at(t), t) for o, t in events], "owner string, ts timestamp, id int"),
        spark.createDataFrame([(o, s, (at(t), q), v) for o, s, t, q, v in values], "owner string, series string, at struct<ts: timestamp, seq: int>, value double"),
        bucket,
    )
    want = []
    for owner, t in events:
        for series in "xy":
            known = [(vt, q, v) for o, s, vt, q, v in values if (o, s) == (owner, series) and vt <= t]
            want += [(owner, t, series, max(known)[2])] if known else []
    assert sorted((r["owner"], r["id"], r["series"], r["value"]) for r in got.collect()) == sorted(want)
