"""Raw progress documents -> typed progress rows.

Progress reports are collected in three forms:

* bare JSON, one report per document (it has ``id`` and ``batchId``);
* a log line ``... Streaming query made progress: `` followed by the report,
  pretty-printed over many lines;
* an event-log record ``{"Event": "...QueryProgressEvent", "progress": {...}}``
  whose report carries row counts and rates only per source.

Everything else -- empty text, other log lines, truncated JSON and other event
types -- is quarantined with a reason.  Parsing is one ``from_json`` with a
narrow schema per document, so only the fields used are materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_MARKER = "Streaming query made progress: "
PROGRESS_EVENT_SUFFIX = "QueryProgressEvent"

_SOURCE = T.StructType([
    T.StructField("numInputRows", T.LongType()),
    T.StructField("inputRowsPerSecond", T.DoubleType()),
    T.StructField("processedRowsPerSecond", T.DoubleType()),
])
_DURATIONS = T.StructType([
    T.StructField(stage, T.LongType())
    for stage in ("triggerExecution", "getBatch", "getOffset", "latestOffset")
])
_REPORT_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("runId", T.StringType()),
    T.StructField("batchId", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("numInputRows", T.LongType()),
    T.StructField("inputRowsPerSecond", T.DoubleType()),
    T.StructField("processedRowsPerSecond", T.DoubleType()),
    T.StructField("durationMs", _DURATIONS),
    T.StructField("sources", T.ArrayType(_SOURCE)),
]
REPORT_FIELD_NAMES = [f.name for f in _REPORT_FIELDS]
# One schema reads all three forms: an event-log record's report sits under
# ``progress``; a bare or logged report has the same fields at the top level.
DOC_SCHEMA = T.StructType(
    [T.StructField("Event", T.StringType()), T.StructField("progress", T.StructType(_REPORT_FIELDS))]
    + _REPORT_FIELDS
    + [T.StructField("_corrupt_record", T.StringType())]
)

KEY_COLUMNS = ["cluster_id", "driver", "instance", "job_id"]

TYPED_COLUMNS = [
    "doc_id", "cluster_id", "driver", "instance", "job_id", "seq", "query_id", "run_id",
    "batch_id", "ts", "num_input_rows", "input_rows_per_second", "processed_rows_per_second",
    "trigger_ms", "get_batch_ms", "get_offset_ms",
]


def _json_text(body: Column) -> Column:
    marker_at = F.instr(body, LOG_MARKER)
    return F.when(marker_at > 0, F.substr(body, marker_at + len(LOG_MARKER))).otherwise(body)


def _source_sum(sources: Column, field: str, missing: Column) -> Column:
    zero = F.lit(0).cast("bigint") if field == "numInputRows" else F.lit(0.0)
    return F.aggregate(sources, zero, lambda acc, s: acc + F.coalesce(s[field], missing))


def parse_progress_docs(docs: DataFrame) -> DataFrame:
    """Every document with ``status`` ('report', 'empty', 'not_json', 'other_event') and typed fields."""
    body = F.col("body")
    parsed = F.from_json(
        _json_text(body), DOC_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
    )
    df = docs.select("*", parsed.alias("j"))
    j = F.col("j")
    is_event = j["Event"].isNotNull()
    report = F.when(is_event, j["progress"]).otherwise(
        F.struct(*[j[f].alias(f) for f in REPORT_FIELD_NAMES])
    )
    accepted = F.when(
        is_event, j["Event"].endswith(PROGRESS_EVENT_SUFFIX) & j["progress"].isNotNull()
    ).otherwise(j["id"].isNotNull() & j["batchId"].isNotNull())
    status = (
        F.when(body.isNull() | (F.trim(body, F.lit(" \t\r\n")) == ""), F.lit("empty"))
        .when(j.isNull() | j["_corrupt_record"].isNotNull(), F.lit("not_json"))
        .when(accepted, F.lit("report"))
        .otherwise(F.lit("other_event"))
    )
    df = df.select("*", status.alias("status"), report.alias("r"))
    r = F.col("r")
    nan = F.lit(float("nan"))
    sources = r["sources"]
    return df.select(
        "doc_id", *KEY_COLUMNS, "seq", "path", "status",
        r["id"].alias("query_id"),
        r["runId"].alias("run_id"),
        r["batchId"].alias("batch_id"),
        r["timestamp"].alias("ts"),
        F.coalesce(r["numInputRows"], _source_sum(sources, "numInputRows", F.lit(0).cast("bigint")))
        .alias("num_input_rows"),
        F.coalesce(r["inputRowsPerSecond"], _source_sum(sources, "inputRowsPerSecond", nan), nan)
        .alias("input_rows_per_second"),
        F.coalesce(r["processedRowsPerSecond"], _source_sum(sources, "processedRowsPerSecond", nan), nan)
        .alias("processed_rows_per_second"),
        r["durationMs"]["triggerExecution"].alias("trigger_ms"),
        r["durationMs"]["getBatch"].alias("get_batch_ms"),
        F.coalesce(r["durationMs"]["getOffset"], r["durationMs"]["latestOffset"]).alias("get_offset_ms"),
    )


def read_progress(docs: DataFrame) -> DataFrame:
    """Typed progress rows, one per document that holds a progress report."""
    return parse_progress_docs(docs).where(F.col("status") == "report").select(*TYPED_COLUMNS)


def progress_docs_quarantine(docs: DataFrame) -> DataFrame:
    """Documents that are not readable progress reports, with ``doc_id``, ``path`` and ``reason``."""
    return (
        parse_progress_docs(docs)
        .where(F.col("status") != "report")
        .select("doc_id", "path", F.col("status").alias("reason"))
    )
