"""Fixed long-format schemas of the telemetry tables.

Schemas are declared, never inferred: a new metric is a new row, not a new
column, so the shape of every table is known up front and readers can prune
columns and push filters down to the scan.
"""

from pyspark.sql import types as T

READINGS = T.StructType(
    [
        T.StructField("process_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("raw_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("gauge_type", T.StringType()),
        T.StructField("gauge_text", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("p50", T.DoubleType()),
        T.StructField("p75", T.DoubleType()),
        T.StructField("p95", T.DoubleType()),
        T.StructField("p98", T.DoubleType()),
        T.StructField("p99", T.DoubleType()),
        T.StructField("p999", T.DoubleType()),
    ]
)

OBSERVATIONS = T.StructType(
    [
        T.StructField("process_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("raw_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)

PROCESSES = T.StructType(
    [
        T.StructField("process_id", T.StringType()),
        T.StructField("driver", T.StringType()),
        T.StructField("cluster_id", T.StringType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)

ADDRESSES = T.StructType(
    [
        T.StructField("process_id", T.StringType()),
        T.StructField("ordinal", T.LongType()),
        T.StructField("interface", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)

JVM_SAMPLES = T.StructType(
    [
        T.StructField("process_id", T.StringType()),
        T.StructField("push_seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("family", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("help", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("label_name", T.StringType()),
        T.StructField("label_value", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

PROGRESS = T.StructType(
    [
        T.StructField("cluster_id", T.StringType()),
        T.StructField("driver", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("query_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("query_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("num_input_rows", T.LongType()),
        T.StructField("input_rows_per_second", T.DoubleType()),
        T.StructField("processed_rows_per_second", T.DoubleType()),
        T.StructField("duration_ms", T.StringType()),
        T.StructField("sources", T.StringType()),
        T.StructField("state_operators", T.StringType()),
    ]
)

PROGRESS_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("cluster_id", T.StringType()),
        T.StructField("driver", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

TABLES = {
    "readings": READINGS,
    "observations": OBSERVATIONS,
    "processes": PROCESSES,
    "addresses": ADDRESSES,
    "jvm_samples": JVM_SAMPLES,
    "progress": PROGRESS,
    "progress_docs": PROGRESS_DOCS,
}
