"""Exported history as exposition text with timestamps, for a monitoring server that missed it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.functions.exposition import escape_label_value, format_sample_value
from telemetron.functions.ticks import tick_start, utc_day
from telemetron.operators.convert import QUANTILE_LABELS, SLOT_COLUMNS, sample_names
from telemetron.operators.export import PUSH_JOB, family_header
from telemetron.operators.labels import attach_labels
from telemetron.operators.reports import DEFAULT_PERIOD, kind_rank, latest_slots


def _label_text() -> Column:
    """``job="...",driver="..."`` and so on, without the labels that a process lacks."""
    labels = [F.concat(F.lit(f'{name}="'), escape_label_value(name), F.lit('"')) for name in ("driver", "cluster_id", "instance", "job_id", "executor")]
    return F.concat_ws(",", F.lit(f'job="{PUSH_JOB}"'), *labels)


def history_blocks(readings: DataFrame, labels: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """One block of exposition text per process, day (UTC) and family, with every periodic report's samples and their ticks.

    Of several metrics that give one family on a day, only the first in report order is kept.  A process's day is put
    together in one task, as its text file is; a block holds no more than one day of one metric.
    """
    ticked = readings.withColumn("tick", tick_start("ts", period))
    reported = latest_slots(ticked, ["process_id", "tick", "raw_name", "kind"]).where(F.coalesce(*SLOT_COLUMNS).isNotNull())
    # Everything that follows groups by process and day, so it needs no further shuffle.
    days = reported.withColumn("day", utc_day("tick")).repartition("process_id", "day")
    end = F.concat(F.lit(" "), F.unix_millis("tick").cast("string"), F.lit("\n"))
    values = [F.concat(format_sample_value(slot), end).alias(slot) for slot in SLOT_COLUMNS]
    present = sum((F.col(slot).isNotNull().cast("bigint") for slot in SLOT_COLUMNS), F.lit(0))
    metrics = days.groupBy("process_id", "day", "raw_name", "kind").agg(
        F.collect_list(F.struct("tick", *values)).alias("entries"), F.sum(present).alias("n_samples")
    )
    # Names are derived once per metric and day.
    group = ["process_id", "day", "family"]
    family, type_ = sample_names()[:2]
    named = metrics.withColumn("sample_index", F.lit(0)).select(
        "process_id", "day", family, F.struct(kind_rank().alias("place"), "raw_name", type_, "n_samples", "entries").alias("metric")
    )
    first = named.groupBy(*group).agg(F.min("metric").alias("metric"))
    labelled = attach_labels(first.select(*group, "metric.type", "metric.n_samples", F.array_sort("metric.entries").alias("entries")), labels)

    def heads() -> list[Column]:
        """What precedes the value of each slot."""
        quantiles = [F.when(F.col("type") == "SUMMARY", F.lit(f',quantile="{q}"')).otherwise("") for q in QUANTILE_LABELS]
        plain = [F.concat("family", F.lit("{"), "labels", quantile, F.lit("} ")) for quantile in quantiles]
        return [*plain, F.concat("family", F.lit("_count{"), "labels", F.lit("} "))]

    def lines(entry: Column) -> Column:
        return F.concat(*[F.coalesce(F.concat(f"head{i}", entry[slot]), F.lit("")) for i, slot in enumerate(SLOT_COLUMNS)])

    def only_line(entry: Column) -> Column:
        return F.concat("head0", entry[SLOT_COLUMNS[0]])

    headed = labelled.withColumn("labels", _label_text()).withColumns({f"head{i}": head for i, head in enumerate(heads())})
    texts = F.when(F.col("type") == "SUMMARY", F.transform("entries", lines)).otherwise(F.transform("entries", only_line))
    block = F.concat(family_header(F.col("family"), F.lit(""), F.col("type")), F.array_join(texts, ""))
    return headed.select(*group, "type", "n_samples", block.alias("block"))
