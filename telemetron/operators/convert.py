"""Registry readings -> exposition samples.

Five metric kinds convert by fixed rules:

* gauge     -> GAUGE: a number as a double, a boolean as 1 or 0, anything else dropped
* counter   -> GAUGE holding the count, no suffix
* meter     -> COUNTER ``<name>_total`` holding the count (the suffix is always added)
* histogram -> SUMMARY: six quantiles and ``<name>_count``; no ``_sum``, no buckets
* timer     -> SUMMARY like a histogram, quantiles scaled from nanoseconds to seconds

Every reading becomes seven numeric *slots* (``v0`` .. ``v6``): slot ``i < 6`` is
quantile ``i`` (or the single value of a gauge, counter or meter in slot 0) and
slot 6 is a summary's count.  A null slot yields no sample.  Keeping slots
numeric lets "latest reading" aggregations run as hash aggregates on doubles;
names are derived afterwards from ``raw_name``, ``kind`` and the slot index.
All kinds convert in one scan with a single ``inline`` generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.functions.names import APP_PREFIX, sanitize_metric_name

# Snapshot quantiles a summary exports, their labels and the readings columns holding them.
QUANTILE_LABELS = ["0.5", "0.75", "0.95", "0.98", "0.99", "0.999"]
QUANTILE_COLUMNS = ["p50", "p75", "p95", "p98", "p99", "p999"]
QUANTILE_FRACTIONS = [0.5, 0.75, 0.95, 0.98, 0.99, 0.999]

# Timers are stored in nanoseconds and exported in seconds.  The exporter
# multiplies by the double nearest to 1e-9; dividing by 1e9 differs in the last
# bit for many values, so multiply.
TIMER_FACTOR = 1.0 / 1e9

COUNT_SLOT = 6
N_SLOTS = 7
SLOT_COLUMNS = [f"v{i}" for i in range(N_SLOTS)]

# Order of kinds within one report, as the registry emits them.
KIND_ORDER = ["gauge", "counter", "histogram", "timer", "meter"]

SAMPLE_COLUMNS = [
    "process_id", "seq", "raw_name", "kind", "sample_index",
    "family", "type", "help", "name", "quantile", "value",
]

_READING_VALUE_COLUMNS = ["gauge_type", "gauge_text", "count"] + QUANTILE_COLUMNS


def gauge_value() -> Column:
    """A gauge reading as a double: numbers parsed, booleans 1.0/0.0, anything else null."""
    t, text = F.col("gauge_type"), F.col("gauge_text")
    return (
        F.when(t == "number", F.expr("try_cast(gauge_text AS DOUBLE)"))
        .when((t == "boolean") & (text == "true"), F.lit(1.0))
        .when((t == "boolean") & (text == "false"), F.lit(0.0))
        .cast("double")
    )


def slot_values(histogram_factor: float = 1.0, timer_factor: float = TIMER_FACTOR) -> list[Column]:
    """The seven slot columns ``v0`` .. ``v6`` of a readings row, by its kind."""
    kind = F.col("kind")
    count = F.col("count").cast("double")
    summary = kind.isin("histogram", "timer")
    factor = F.when(kind == "timer", F.lit(timer_factor)).otherwise(F.lit(histogram_factor))
    v0 = (
        F.when(kind == "gauge", gauge_value())
        .when(kind.isin("counter", "meter"), count)
        .when(summary, F.col(QUANTILE_COLUMNS[0]) * factor)
    )
    slots = [v0.alias("v0")]
    for i, c in enumerate(QUANTILE_COLUMNS[1:], start=1):
        slots.append(F.when(summary, F.col(c) * factor).alias(f"v{i}"))
    slots.append(F.when(summary, count).alias(f"v{COUNT_SLOT}"))
    return slots


def with_slots(readings: DataFrame, keep: list[str], histogram_factor: float = 1.0,
               timer_factor: float = TIMER_FACTOR) -> DataFrame:
    """Project ``keep`` columns plus the seven slots."""
    return readings.select(*keep, *slot_values(histogram_factor, timer_factor))


def explode_slots(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per non-null slot: ``keep`` columns, ``sample_index`` and ``value``."""
    pairs = F.array(*[
        F.struct(F.lit(i).alias("sample_index"), F.col(c).alias("value"))
        for i, c in enumerate(SLOT_COLUMNS)
    ])
    return (
        df.select(*keep, F.inline(pairs))
        .where(F.col("value").isNotNull())
    )


def sample_names(prefix: str = APP_PREFIX, base: Column | None = None) -> list[Column]:
    """``family, type, help, name, quantile`` from ``raw_name``, ``kind`` and ``sample_index``.

    ``base`` may carry the already sanitised ``raw_name``.
    """
    kind, idx = F.col("kind"), F.col("sample_index")
    summary = kind.isin("histogram", "timer")
    base = sanitize_metric_name("raw_name", prefix) if base is None else base
    family = F.when(kind == "meter", F.concat(base, F.lit("_total"))).otherwise(base)
    name = F.when(summary & (idx == COUNT_SLOT), F.concat(base, F.lit("_count"))).otherwise(family)
    labels = F.array(*[F.lit(q) for q in QUANTILE_LABELS])
    quantile = F.when(summary & (idx < COUNT_SLOT), F.element_at(labels, idx + 1))
    mtype = (
        F.when(kind.isin("gauge", "counter"), F.lit("GAUGE"))
        .when(kind == "meter", F.lit("COUNTER"))
        .when(summary, F.lit("SUMMARY"))
    )
    return [
        family.alias("family"),
        mtype.alias("type"),
        F.lit("").alias("help"),
        name.alias("name"),
        quantile.alias("quantile"),
    ]


def to_samples(slotted: DataFrame, keep: list[str], prefix: str = APP_PREFIX) -> DataFrame:
    """Slotted rows -> named samples: ``keep`` columns, ``sample_index``, names and ``value``.

    The name is sanitised once per slotted row, before the generator fans it
    out to up to seven samples.
    """
    based = slotted.withColumn("_base", sanitize_metric_name("raw_name", prefix))
    exploded = explode_slots(based, keep + ["_base"])
    named = [c for c in keep if c not in ("raw_name", "kind")]
    return exploded.select(
        *named, "raw_name", "kind", "sample_index", *sample_names(prefix, F.col("_base")), "value"
    )


def distinct_readings(readings: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Readings to convert, one per (process_id, seq).

    Rows equal in ``process_id, seq`` are exact copies, so a whole-row
    ``distinct`` (a hash aggregate with map-side combining) removes them.
    """
    df = readings.select("process_id", "seq", "raw_name", "kind", *_READING_VALUE_COLUMNS)
    if kinds is not None:
        df = df.where(F.col("kind").isin(*kinds))
    return df.distinct()


def _convert(readings: DataFrame, kinds: list[str], histogram_factor: float = 1.0,
             timer_factor: float = TIMER_FACTOR, prefix: str = APP_PREFIX) -> DataFrame:
    keep = ["process_id", "seq", "raw_name", "kind"]
    slotted = with_slots(distinct_readings(readings, kinds), keep, histogram_factor, timer_factor)
    return to_samples(slotted, keep, prefix).select(*SAMPLE_COLUMNS)


def gauge_samples(readings: DataFrame) -> DataFrame:
    """GAUGE samples of gauge readings; non-numeric and null gauges give no row."""
    return _convert(readings, ["gauge"])


def counter_samples(readings: DataFrame) -> DataFrame:
    """GAUGE samples holding counter counts (the exporter types counters as gauges)."""
    return _convert(readings, ["counter"])


def meter_samples(readings: DataFrame) -> DataFrame:
    """COUNTER samples ``<name>_total`` holding meter counts."""
    return _convert(readings, ["meter"])


def summary_samples(readings: DataFrame, factor: float = 1.0) -> DataFrame:
    """Seven SUMMARY samples per histogram or timer: quantiles times ``factor``, then the count."""
    return _convert(readings, ["histogram", "timer"], histogram_factor=factor, timer_factor=factor)


def histogram_samples(readings: DataFrame) -> DataFrame:
    """SUMMARY samples of histograms, quantiles unscaled."""
    return _convert(readings, ["histogram"])


def timer_samples(readings: DataFrame) -> DataFrame:
    """SUMMARY samples of timers, quantiles converted from nanoseconds to seconds."""
    return _convert(readings, ["timer"])


def collect_samples(readings: DataFrame, prefix: str = APP_PREFIX) -> DataFrame:
    """All five conversions in one pass: each reading converts by its own kind.

    Names that collide after sanitising stay separate rows.
    """
    return _convert(readings, KIND_ORDER, prefix=prefix)


def timed_gauges(readings: DataFrame) -> DataFrame:
    """Gauge samples with the time and number of their reading: ``process_id, ts, seq, raw_name, name, value``."""
    keep = ["process_id", "ts", "seq", "raw_name", "kind"]
    unique = readings.where("kind = 'gauge'").select(*keep, *_READING_VALUE_COLUMNS).distinct()
    return to_samples(with_slots(unique, keep), keep).select("process_id", "ts", "seq", "raw_name", "name", "value")


def metric_families(readings: DataFrame) -> DataFrame:
    """Distinct families with their type, empty help, process and sample counts."""
    per_process = (
        collect_samples(readings)
        .groupBy("family", "type", "process_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_process.groupBy("family", "type").agg(
        F.lit("").alias("help"),
        F.count(F.lit(1)).alias("n_processes"),
        F.sum("n").alias("n_samples"),
    )


def converted_series(readings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct ``(process_id, raw_name, kind, sample_index)`` that yield a sample, also per column of ``by``.

    Copies need no removal here: the result is distinct anyway.
    """
    keep = ["process_id", "raw_name", "kind", *(by or [])]
    slotted = with_slots(readings, keep)
    return explode_slots(slotted, keep).select(*keep, "sample_index").distinct()


def name_collisions(readings: DataFrame, prefix: str = APP_PREFIX) -> DataFrame:
    """Families of one process that two or more distinct raw names collapse into.

    A family depends on the raw name and kind only, so readings are reduced to
    distinct (process, raw name, kind) that yield any sample before names are
    derived; nothing is fanned out per quantile.
    """
    slots = slot_values()
    any_sample = F.coalesce(*slots).isNotNull()
    series = readings.where(any_sample).select("process_id", "raw_name", "kind").distinct()
    base = sanitize_metric_name("raw_name", prefix)
    family = F.when(F.col("kind") == "meter", F.concat(base, F.lit("_total"))).otherwise(base)
    pairs = series.select("process_id", family.alias("family"), "raw_name").distinct()
    counted = pairs.groupBy("process_id", "family").agg(F.count(F.lit(1)).alias("n_raw_names"))
    return (
        pairs.join(counted.where(F.col("n_raw_names") >= 2), ["process_id", "family"])
        .select("process_id", "family", "raw_name", "n_raw_names")
    )


def readings_quarantine(readings: DataFrame) -> DataFrame:
    """Readings that yield no sample, one per (process_id, seq), with a reason.

    ``gauge_other``, ``gauge_null``, ``gauge_unparsable`` or ``count_null``.
    Histograms and timers with a null count are kept: their quantiles convert.
    """
    kind, t = F.col("kind"), F.col("gauge_type")
    reason = (
        F.when(kind == "gauge",
               F.when(t == "other", F.lit("gauge_other"))
               .when(t.isNull() | (t == "null") | F.col("gauge_text").isNull(), F.lit("gauge_null"))
               .when(gauge_value().isNull(), F.lit("gauge_unparsable")))
        .when(kind.isin("counter", "meter") & F.col("count").isNull(), F.lit("count_null"))
    )
    return (
        distinct_readings(readings, ["gauge", "counter", "meter"])
        .select("process_id", "seq", "raw_name", "kind", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
