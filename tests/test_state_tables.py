"""Current results kept by Spark's state store equal the batch queries for any split, order and re-run."""

from __future__ import annotations

from pyspark.sql import functions as F

from telemetron.operators import progress, reports
from telemetron.session import fresh_dir
from telemetron.sources.tables import read_table
from telemetron.streaming import jobs
from tests.conftest import assert_same_rows, spark_rows
from tests.test_streams import stream_of


def land(rows, folder: str, files: int) -> None:
    rows.repartition(files).write.mode("append").parquet(folder)


def test_registry_state_in_any_order_and_fed_again(spark, sf_dir):
    readings = read_table(spark, sf_dir, "readings")
    landing, out = fresh_dir(spark, "landing"), fresh_dir(spark, "registry-state")
    part = F.pmod(F.xxhash64("seq"), F.lit(3))
    for i in [2, 0, 1, 0]:  # the last one lands again, as files of their own
        land(readings.where(part == i), landing, 2)
        jobs.registry_state_stream(stream_of(spark, landing, "readings"), out)
    assert_same_rows(jobs.finish_registry_state(spark, out), spark_rows(reports.latest_readings(readings)))


def test_progress_state_merges_each_file_once(spark, sf_dir):
    events = read_table(spark, sf_dir, "progress")
    landing, out = fresh_dir(spark, "landing"), fresh_dir(spark, "progress-state")
    first = F.col("seq") % 3 > 0
    land(events.where(first), landing, 4)
    for _ in range(2):  # the second run finds nothing new
        jobs.progress_metrics_stream(stream_of(spark, landing, "progress"), out)
        assert_same_rows(jobs.finish_progress_metrics(spark, out), spark_rows(progress.progress_metrics(events.where(first))))
    land(events.where(~first), landing, 1)
    jobs.progress_metrics_stream(stream_of(spark, landing, "progress"), out)
    assert_same_rows(jobs.finish_progress_metrics(spark, out), spark_rows(progress.progress_metrics(events)))


def test_current_state_does_not_need_earlier_outputs(spark, small_dir):
    """The micro-batches' outputs are never read: they are written where nothing looks for them."""
    events = read_table(spark, small_dir, "progress")
    landing, out = fresh_dir(spark, "landing"), fresh_dir(spark, "no-outputs")
    land(events, landing, 5)
    metrics = progress.progress_metrics(stream_of(spark, landing, "progress"))
    writer = metrics.writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint").format("noop")
    writer.trigger(availableNow=True).start().awaitTermination()
    assert_same_rows(jobs.finish_progress_metrics(spark, out), spark_rows(progress.progress_metrics(events)))


def test_paused_statistics_on_a_stream(spark, small_dir):
    """Made-up events: with statistics off from the third to the fifth, only the batches count meanwhile."""
    from telemetron.schemas import PROGRESS

    event = read_table(spark, small_dir, "progress").first().asDict()
    rows = [event | {"seq": i, "num_input_rows": 10 * i, "duration_ms": f'{{"triggerExecution": {i}}}', "input_rows_per_second": float(i)} for i in range(1, 8)]
    landing, out = fresh_dir(spark, "landing"), fresh_dir(spark, "paused")
    land(spark.createDataFrame([tuple(r[f] for f in PROGRESS.fieldNames()) for r in rows], PROGRESS), landing, 3)
    for on, want in [
        (~F.col("seq").between(3, 5), (7, 10 * (1 + 2 + 6 + 7), 4, 70, 7.0, 7)),
        (F.col("seq") < 3, (7, 30, 2, 20, 2.0, 2)),
        (F.lit(False), (7, 0, 0, 0, 0.0, 0)),
        (True, (7, 280, 7, 70, 7.0, 7)),
    ]:
        out = fresh_dir(spark, "paused")
        jobs.progress_metrics_stream(stream_of(spark, landing, "progress"), out, on)
        r = jobs.finish_progress_metrics(spark, out).first()
        assert (r["batches_total"], r["input_rows_total"], r["completed_non_empty_jobs"], r["num_input_rows_for_job"],
                r["input_rows_per_second"], r["query_duration_ms"]) == want
