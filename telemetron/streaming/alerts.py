"""Alerts on exported gauges and counters while readings stream in.

The stream first reduces readings to the values of each finished report, and to one row for all metrics
that no rule watches.  What remains of a process is little, however busy it is.  Its open runs of
values that meet a rule then wait in keyed state until they have lasted long enough, and until they end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from telemetron.functions.names import sanitize_metric_name
from telemetron.functions.ticks import period_micros
from telemetron.operators.convert import with_slots
from telemetron.operators.reports import DEFAULT_PERIOD
from telemetron.streaming.sinks import rocksdb_state, run_until_caught_up
from telemetron.streaming.state import current_state, kept_latest, listed_state

SERIES = ["rule", "raw_name", "kind"]
RUN = "rule string, raw_name string, kind string, since bigint, worst double, fired boolean"
EVENT = "event string, process_id string, rule string, raw_name string, kind string, since bigint, ended bigint, worst double"


@dataclass(frozen=True)
class Rule:
    """Fires once ``metric``, or a metric whose name ends in ``_`` and it, was beyond ``threshold`` for the time ``lasting``."""

    name: str
    metric: str
    threshold: float
    lasting: str
    below: bool = False

    def met(self, value: float) -> bool:
        return value < self.threshold if self.below else value > self.threshold

    def worse(self, one: float, other: float) -> float:
        return min(one, other) if self.below else max(one, other)


RULES = (
    Rule("low_memory", "blockmanager_memory_remainingmem_mb", 100, "1 hour", below=True),
    Rule("unhealthy", "ingest_ishealthy", 1, "10 minutes", below=True),
    Rule("commit_lag", "ingest_lastcommitlag", 60_000, "1 hour"),
)


def follow_runs(rules: dict[str, Rule], runs: Iterable[tuple], parts: Iterable[pd.DataFrame]) -> tuple[list[tuple], list[tuple]]:
    """The open runs of one process after later reports, and what happened: ``(event, *series, since, ended, worst)``.

    ``parts`` hold ``tick``, ``value`` and the series; rows without a rule tell only that the process was still reporting.
    An event is ``fired`` or ``resolved``; only runs that fire resolve.
    """
    last, watched = 0, []
    for part in parts:
        if len(part):
            last = max(last, int(part["tick"].max()))
            watched.append(part[part["rule"].notna()])
    opened = {tuple(run[:3]): tuple(run[3:]) for run in runs}
    events = []

    def fire_if_due(series: tuple, until: int) -> None:
        since, worst, fired = opened[series]
        if not fired and until - since >= period_micros(rules[series[0]].lasting):
            opened[series] = since, worst, True
            events.append(("fired", *series, since, None, worst))

    values = pd.concat(watched).sort_values("tick", kind="stable") if watched else pd.DataFrame(columns=[*SERIES, "tick", "value"])
    for *series, tick, value in values[[*SERIES, "tick", "value"]].itertuples(index=False, name=None):
        series, rule = tuple(series), rules[series[0]]
        if rule.met(value):
            since, worst, fired = opened.get(series, (int(tick), value, False))
            opened[series] = since, rule.worse(worst, value), fired
        elif series in opened:
            fire_if_due(series, int(tick))
            since, worst, fired = opened.pop(series)
            if fired:
                events.append(("resolved", *series, since, int(tick), worst))
    for series in list(opened):
        fire_if_due(series, last)
    return [(*series, *run) for series, run in opened.items()], events


class OpenRuns(StatefulProcessor):
    """Keeps a process's runs of values that meet a rule, and tells when one has lasted long enough and when it ends."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = {rule.name: rule for rule in rules}

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.runs = handle.getListState("runs", RUN)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        opened, events = follow_runs(self.rules, self.runs.get() if self.runs.exists() else (), rows)
        self.runs.clear()
        if opened:
            self.runs.put(opened)
        if events:
            yield _event_rows(key[0], events)


def _event_rows(process_id: str, events: list[tuple]) -> pd.DataFrame:
    rows = pd.DataFrame(events, columns=["event", *SERIES, "since", "ended", "worst"]).astype({"ended": "Int64"})
    return rows.assign(process_id=process_id)[["event", "process_id", *SERIES, "since", "ended", "worst"]]


def _watched(name, rules: Iterable[Rule]):
    """The names of the rules that watch the metric ``name``."""
    names = [F.when((name == r.metric) | name.endswith(f"_{r.metric}"), F.lit(r.name)) for r in rules]
    return F.array_compact(F.array(*names))


def _reported(readings: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Latest value per process, report and watched metric; all other metrics of a report share one row without a value."""
    values = with_slots(readings, ["process_id", "raw_name", "kind", "ts", "seq"])
    # Columns of their own, so that names are derived once per reading, not once for each rule and use.
    named = values.withColumn("name", F.when(F.col("kind").isin("gauge", "counter"), sanitize_metric_name("raw_name")))
    marked = named.withColumn("seen", F.size(_watched(F.col("name"), rules)) > 0)
    columns = [F.when(F.col("seen"), F.col(c)).alias(c) for c in ("raw_name", "kind", "v0")]
    return (
        marked.select("process_id", "ts", "seq", *columns)
        .groupBy("process_id", F.window("ts", DEFAULT_PERIOD).alias("window"), "raw_name", "kind")
        .agg(F.max_by("v0", "seq").alias("value"))
    )


def _by_rule(reported: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Latest values per process and report, once for each rule that watches them; rows without a value keep only their tick."""
    names = F.when(F.col("value").isNotNull(), _watched(F.col("name"), rules))
    named = reported.withColumn("name", sanitize_metric_name("raw_name"))
    return named.select("process_id", "raw_name", "kind", "value", F.unix_micros("window.start").alias("tick"), F.explode_outer(names).alias("rule"))


def alert_stream(readings: DataFrame, out_dir: str, rules: Iterable[Rule] = RULES, lateness: str = "2 hours"):
    """Write each alert once when it fires and once when it resolves, to ``events`` below ``out_dir``.

    A report is judged once readings can't come for it any more; those that are later than ``lateness`` are left out.
    """
    reported = _reported(readings.withWatermark("ts", lateness), rules)
    events = _by_rule(reported, rules).groupBy("process_id").transformWithStateInPandas(OpenRuns(rules), EVENT, "Append", "None")
    writer = events.writeStream.outputMode("append").option("checkpointLocation", f"{out_dir}/checkpoint")
    with rocksdb_state(readings.sparkSession):
        return run_until_caught_up(writer.format("parquet").option("path", f"{out_dir}/events"))


def finish_alerts(spark: SparkSession, out_dir: str, rules: Iterable[Rule] = RULES) -> DataFrame:
    """All alerts up to the last reading, resolved or not, from the events and what the stream's state still holds."""
    by_name = {rule.name: rule for rule in rules}

    def close(key, runs: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        opened, events = follow_runs(by_name, runs[[*SERIES, "since", "worst", "fired"]].itertuples(index=False, name=None), [rows])
        still = [("open", *run[:4], None, run[4]) for run in opened if run[5]]
        return _event_rows(key[0], [e for e in events if e[0] == "resolved"] + still)

    with rocksdb_state(spark):
        reported = _by_rule(current_state(spark, f"{out_dir}/checkpoint", kept_latest("value", "double")), rules)
        runs = listed_state(spark, f"{out_dir}/checkpoint", "runs")
        # What is left is small in bytes, but each process takes its time: a fixed number keeps Spark from merging its tasks.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        opened, rest = (side.repartition(tasks, "process_id").groupBy("process_id") for side in (runs, reported))
        last = opened.cogroup(rest).applyInPandas(close, EVENT)
        events = spark.read.schema(EVENT).parquet(f"{out_dir}/events").where("event = 'resolved'").unionByName(last)
        lasting = F.create_map(*[F.lit(x) for rule in rules for x in (rule.name, period_micros(rule.lasting))])
        alerts = events.select(
            "rule", "process_id", "raw_name", "kind",
            F.timestamp_micros("since").alias("since"),
            F.timestamp_micros(F.col("since") + lasting[F.col("rule")]).alias("fired_at"),
            F.timestamp_micros("ended").alias("resolved_at"),
            F.col("worst").alias("worst_value"),
        )
        alerts.write.mode("overwrite").parquet(f"{out_dir}/alerts")
    return spark.read.parquet(f"{out_dir}/alerts")
