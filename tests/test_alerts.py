"""Alerts over readings that arrive in pieces, against one look at all of them, and on values made up for the test."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from telemetron.functions.names import sanitize_metric_name
from telemetron.oracles import oracle_sql
from telemetron.streaming import alerts

HOUR = 3_600_000_000
NAN = float("nan")


def follow(runs, *samples):
    """Runs and events after ``(hour, value)`` of one metric; a value of None is a report without it."""
    rows = [("high" if v is not None else None, "m", "gauge", int(h * HOUR), v) for h, v in samples]
    part = pd.DataFrame(rows, columns=["rule", "raw_name", "kind", "tick", "value"])
    opened, events = alerts.follow_runs({"high": alerts.Rule("high", "m", 5, "2 hours")}, runs, [part[:1], part[1:]])
    return opened, [(e[0], *(None if t is None else t / HOUR for t in e[4:6]), e[6]) for e in events]


def test_a_run_fires_and_resolves_once():
    opened, events = follow([], (1, 7.0), (0, 3.0), (2, None))
    assert events == [] and opened == [("high", "m", "gauge", HOUR, 7.0, False)]
    opened, events = follow(opened, (3, None))
    assert events == [("fired", 1, None, 7.0)]
    opened, events = follow(opened, (4, 9.0), (9, None))
    assert events == [] and opened == [("high", "m", "gauge", HOUR, 9.0, True)]
    opened, events = follow(opened, (10, 5.0), (11, None))
    assert events == [("resolved", 1, 10, 9.0)] and opened == []


def test_short_runs_and_missing_numbers_raise_no_alert():
    assert follow([], (0, 6.0), (1.9, NAN), (2, 6.0), (3.9, 1.0), (9, None)) == ([], [])
    # A run that lasts exactly long enough fires when it ends.
    assert follow([], (0, 6.0), (2, NAN)) == ([], [("fired", 0, None, 6.0), ("resolved", 0, 2, 6.0)])


def test_names_are_derived_once_per_reading(spark, small_dir):
    reported = alerts._reported(spark.read.parquet(f"{small_dir}/readings.parquet"), alerts.RULES)
    once = spark.range(1).select(sanitize_metric_name(F.col("id").cast("string")).alias("name"))
    derived = [df._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") for df in (reported, once)]
    assert derived[0] == derived[1] > 0
