"""Progress roll-ups against their oracle SQL and a documented sample progress report."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from telemetron.operators import progress as P
from telemetron.operators.history import assign_chunks, progress_history
from telemetron.sources.tables import read_table
from telemetron.sqlfiles import load_sql
from tests.conftest import assert_same_rows, duck, spark_rows


def test_progress_metrics_matches_sql(spark, sf_dir):
    got = P.progress_metrics(read_table(spark, sf_dir, "progress"))
    want = duck(sf_dir, load_sql("telemetron.operators", "progress_metrics"))
    assert_same_rows(got, want)


# The progress report from the listener's documentation, with the fields that matter.
SAMPLE_REPORT = (
    '{"id": "q1", "runId": "r1", "batchId": 7, "name": "aggregate over time", '
    '"timestamp": "2017-09-01T17:00:29.206Z", "numInputRows": 74470, '
    '"inputRowsPerSecond": 35906.46094503375, "processedRowsPerSecond": 40450.841933731666, '
    '"durationMs": {"addBatch": 1801, "getBatch": 14, "getOffset": 2, "queryPlanning": 9, '
    '"triggerExecution": 1841, "walCommit": 13}}'
)
SECOND_REPORT = (
    '{"id": "q1", "runId": "r1", "batchId": 8, "timestamp": "2017-09-01T17:00:39.206Z", "numInputRows": 0, '
    '"inputRowsPerSecond": 0.0, "processedRowsPerSecond": 0.0, "durationMs": {"triggerExecution": 3}}'
)

AFTER_ONE = {"batches_total": 1, "completed_non_empty_jobs": 1, "input_rows_total": 74470,
             "num_input_rows_for_job": 74470, "input_rows_per_second": 35906.46094503375,
             "processed_rows_per_second": 40450.841933731666, "query_duration_ms": 1841,
             "query_duration_get_batch_ms": 14, "query_duration_get_offset_ms": 2}
AFTER_TWO = {"batches_total": 2, "completed_non_empty_jobs": 1, "input_rows_total": 74470,
             "num_input_rows_for_job": 0, "input_rows_per_second": 0.0, "processed_rows_per_second": 0.0,
             "query_duration_ms": 3, "query_duration_get_batch_ms": 14, "query_duration_get_offset_ms": 2}


def _docs(spark, bodies):
    """Document rows around made-up bodies; keys and paths are placeholders."""
    rows = [(i + 1, "c", "d", None, None, i + 1, "f", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id long, cluster_id string, driver string, instance string, "
                                       "job_id string, seq long, path string, body string")


def _fold(typed):
    events = typed.select(*P.KEY, "seq", "num_input_rows", "input_rows_per_second", "processed_rows_per_second",
                          "trigger_ms", "get_batch_ms", "get_offset_ms")
    return P.fold_progress(events, P.KEY).collect()[0].asDict()


def test_sample_event_gives_its_nine_values(spark):
    from telemetron.sources.progress_docs import read_progress

    one = _fold(read_progress(_docs(spark, [SAMPLE_REPORT])))
    assert {k: one[k] for k in AFTER_ONE} == AFTER_ONE
    two = _fold(read_progress(_docs(spark, [SAMPLE_REPORT, SECOND_REPORT])))
    assert {k: two[k] for k in AFTER_TWO} == AFTER_TWO


def test_three_document_forms_and_quarantine(spark):
    from telemetron.sources.progress_docs import progress_docs_quarantine, read_progress

    logged = "26/03/02 13:37:26 INFO MicroBatchExecution: Streaming query made progress: " + \
        SAMPLE_REPORT.replace(", ", ",\n  ")
    event = ('{"Event": "org.apache.spark.sql.streaming.StreamingQueryListener$QueryProgressEvent", "progress": '
             '{"id": "q1", "runId": "r1", "batchId": 9, "timestamp": "2017-09-01T17:00:49.206Z", '
             '"durationMs": {"getBatch": 1, "latestOffset": 4}, "sources": ['
             '{"numInputRows": 10, "inputRowsPerSecond": 1.5, "processedRowsPerSecond": 2.0}, '
             '{"numInputRows": 5, "inputRowsPerSecond": "NaN", "processedRowsPerSecond": 1.0}]}}')
    # Junk documents made up for the test: blank, a log line, truncated JSON, another event type.
    junk = ["", "   \n", "26/03/02 15:50:23 WARN ProcessingTimeExecutor: Current batch is falling behind.",
            '{"id": "q1", "batchId": 3, "numIn',
            '{"Event": "org.apache.spark.sql.streaming.StreamingQueryListener$QueryStartedEvent", "id": "q1"}']
    docs = _docs(spark, [SAMPLE_REPORT, logged, event] + junk)
    typed = {r["doc_id"]: r for r in read_progress(docs).collect()}
    assert sorted(typed) == [1, 2, 3]
    assert typed[2]["num_input_rows"] == 74470 and typed[2]["trigger_ms"] == 1841
    ev = typed[3]
    assert ev["num_input_rows"] == 15 and ev["input_rows_per_second"] != ev["input_rows_per_second"]
    assert ev["processed_rows_per_second"] == 3.0 and ev["trigger_ms"] is None and ev["get_offset_ms"] == 4
    reasons = {r["doc_id"]: r["reason"] for r in progress_docs_quarantine(docs).collect()}
    assert reasons == {4: "empty", 5: "empty", 6: "not_json", 7: "not_json", 8: "other_event"}


def test_stats_off_only_counts_batches(spark):
    # Six events with empty fields, as the exporter's own test sends them with statistics off.
    rows = [("local-test", "d", None, None, i, None) for i in range(6)]
    df = spark.createDataFrame(rows, "cluster_id string, driver string, instance string, job_id string, "
                                     "seq long, duration_ms string") \
        .withColumn("ts", F.current_timestamp()).withColumn("num_input_rows", F.lit(0).cast("long")) \
        .withColumn("input_rows_per_second", F.lit(None).cast("double")) \
        .withColumn("processed_rows_per_second", F.lit(None).cast("double"))
    row = P.heartbeat_metrics(df, stats_enabled=False).collect()[0].asDict()
    assert row["batches_total"] == 6
    assert all(row[m] == 0 for m in P.METRIC_COLUMNS[1:])


def test_heartbeat_switching_holds_gauges(spark, sf_dir):
    progress = read_table(spark, sf_dir, "progress")
    on = (F.col("seq") % 2 == 0)
    got = P.heartbeat_metrics(progress, on).collect()
    want = P.progress_metrics(progress.where(on)).collect()
    batches = {tuple(r[:4]): r["batches_total"] for r in P.progress_metrics(progress).collect()}
    want = {tuple(r[:4]): r for r in want}
    for r in got:
        k = tuple(r[:4])
        assert r["batches_total"] == batches[k]
        if k in want:
            assert r["input_rows_total"] == want[k]["input_rows_total"]
            assert r["query_duration_ms"] == want[k]["query_duration_ms"]


def test_history_last_row_equals_metrics(spark, sf_dir):
    progress = read_table(spark, sf_dir, "progress")
    hist = progress_history(progress, chunk_rows=37)
    keyed = hist.withColumn("gk", F.struct(*P.KEY))
    last = keyed.groupBy("gk").agg(F.max("batches_total").alias("batches_total"))
    final = keyed.join(last, ["gk", "batches_total"], "left_semi").drop("gk", "seq", "ts")
    assert_same_rows(final, spark_rows(P.progress_metrics(progress)))
    counts = hist.groupBy(*P.KEY).agg(F.count_distinct("batches_total").alias("d"), F.count("*").alias("n"))
    assert counts.where("d <> n").count() == 0


def test_history_matches_sql_with_small_chunks(spark, sf_dir):
    got = progress_history(read_table(spark, sf_dir, "progress"), chunk_rows=50)
    assert_same_rows(got, duck(sf_dir, load_sql("telemetron.operators", "progress_history")))


def test_chunks_are_even_whatever_the_numbering(spark):
    """Made-up events: one application has one early event, and one numbered far later holds nearly all."""
    late = spark.range(40_000).selectExpr("if(id = 0, 0, 1000000000000 + id * id) as seq", "'hot' as app")
    rows = late.union(spark.range(50).selectExpr("id as seq", "concat('small', id % 7) as app"))
    chunked = assign_chunks(rows, "app", "seq", 1000)
    sizes = [r["count"] for r in chunked.groupBy("chunk").count().collect()]
    assert sum(sizes) == 40_050 and max(sizes) <= 2000
    spans = chunked.groupBy("app", "chunk").agg(F.min("seq").alias("low"), F.max("seq").alias("high"))
    before = F.lag("high").over(Window.partitionBy("app").orderBy("chunk"))
    assert spans.withColumn("before", before).filter("before >= low").count() == 0
