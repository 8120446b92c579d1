"""Streams equal their batch queries under any file split, order and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from telemetron.operators import convert, export, progress, reports
from telemetron.session import fresh_dir
from telemetron.sources.progress_docs import progress_docs_quarantine, read_progress
from telemetron.sources.tables import read_table
from telemetron.streaming import jobs
from tests.conftest import assert_same_rows, spark_rows


def split_table(spark, src_dir, name, parts=3):
    """Write ``name`` as ``parts`` files split by seq, in a fresh folder; the order is shuffled by the split."""
    out = fresh_dir(spark, f"split-{name}")
    seq = "push_seq" if name == "jvm_samples" else ("doc_id" if name == "progress_docs" else "seq")
    df = read_table(spark, src_dir, name)
    for i in range(parts):
        df.where(F.pmod(F.col(seq), F.lit(parts)) == i).coalesce(1).write.mode("overwrite").parquet(
            f"{out}/part{i}"
        )
    return out


def stream_of(spark, folder, name, schema_name=None):
    from telemetron.schemas import TABLES

    return (
        spark.readStream.schema(TABLES[schema_name or name])
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def run_with_restart(spark, folder, name, out, start):
    """Feed the first file, stop, then resume from the checkpoint with the rest."""
    import glob
    import shutil

    live = fresh_dir(spark, f"live-{name}")
    local_live, local_folder = _local(live), _local(folder)
    os.makedirs(local_live)
    parts = sorted(glob.glob(f"{local_folder}/part*"))
    shutil.copytree(parts[-1], f"{local_live}/{os.path.basename(parts[-1])}")
    start(stream_of(spark, live, name), out)
    for p in parts[:-1]:
        shutil.copytree(p, f"{local_live}/{os.path.basename(p)}")
    start(stream_of(spark, live, name), out)


def _local(path: str) -> str:
    """A local file-system path for a folder the tests copy files into."""
    return path.removeprefix("file://").removeprefix("file:")


@pytest.fixture(scope="module")
def splits(spark, sf_dir):
    return {n: split_table(spark, sf_dir, n) for n in ["progress", "readings", "observations", "jvm_samples",
                                                       "progress_docs"]}


def test_progress_metrics_stream_equals_batch(spark, sf_dir, splits):
    out = fresh_dir(spark, "pm-stream")
    run_with_restart(spark, splits["progress"], "progress", out, jobs.progress_metrics_stream)
    got = jobs.finish_progress_metrics(spark, out)
    assert_same_rows(got, spark_rows(progress.progress_metrics(read_table(spark, sf_dir, "progress"))))


def test_collect_samples_stream_converts_copies_once(spark, sf_dir, splits):
    out = fresh_dir(spark, "cs-stream")
    run_with_restart(spark, splits["readings"], "readings", out, jobs.collect_samples_stream)
    got = jobs.finish_collect_samples(spark, out)
    assert_same_rows(got, spark_rows(convert.collect_samples(read_table(spark, sf_dir, "readings"))))


def test_merge_pushes_stream_equals_batch(spark, sf_dir, splits):
    out = fresh_dir(spark, "mp-stream")
    run_with_restart(spark, splits["jvm_samples"], "jvm_samples", out, jobs.merge_pushes_stream)
    assert_same_rows(jobs.finish_merge_pushes(spark, out),
                     spark_rows(export.merge_pushes(read_table(spark, sf_dir, "jvm_samples"))))


def test_read_progress_stream_equals_batch(spark, sf_dir, splits):
    out = fresh_dir(spark, "rp-stream")
    run_with_restart(spark, splits["progress_docs"], "progress_docs", out, jobs.read_progress_stream)
    docs = read_table(spark, sf_dir, "progress_docs")
    assert_same_rows(jobs.finish_read_progress(spark, out), spark_rows(read_progress(docs)))
    assert_same_rows(jobs.finish_progress_quarantine(spark, out), spark_rows(progress_docs_quarantine(docs)))


def test_periodic_report_stream_equals_batch(spark, sf_dir, splits):
    out = fresh_dir(spark, "pr-stream")
    batch = read_table(spark, sf_dir, "readings")
    query = jobs.periodic_report_stream(stream_of(spark, splits["readings"], "readings"), out,
                                        delay="100 days")
    jobs.close_periodic_report(query, batch, out)
    assert_same_rows(jobs.finish_periodic_report(spark, out), spark_rows(reports.periodic_report(batch)))


def test_periodic_report_stream_emits_by_watermark(spark, sf_dir):
    """Files land one day at a time; each tick is written once, by the watermark or at the close."""
    out = fresh_dir(spark, "pr-days")
    batch = read_table(spark, sf_dir, "readings")
    days = fresh_dir(spark, "readings-by-day")
    batch.withColumn("day", F.date_format("ts", "yyyyMMdd")).repartition("day").write.partitionBy("day").parquet(days)
    query = jobs.periodic_report_stream(stream_of(spark, days, "readings"), out)
    streamed = spark.read.parquet(f"{out}/report").count()
    assert streamed > 0
    jobs.close_periodic_report(query, batch, out)
    got = jobs.finish_periodic_report(spark, out)
    assert_same_rows(got, spark_rows(reports.periodic_report(batch)))


def test_periodic_report_close_after_idle_restart(spark, sf_dir):
    """A restart that finds no new files knows no watermark; closing still writes each tick once."""
    out = fresh_dir(spark, "pr-idle")
    batch = read_table(spark, sf_dir, "readings")
    days = fresh_dir(spark, "readings-days-idle")
    batch.withColumn("day", F.date_format("ts", "yyyyMMdd")).repartition("day").write.partitionBy("day").parquet(days)
    jobs.periodic_report_stream(stream_of(spark, days, "readings"), out)
    idle = jobs.periodic_report_stream(stream_of(spark, days, "readings"), out)
    jobs.close_periodic_report(idle, batch, out)
    assert_same_rows(jobs.finish_periodic_report(spark, out), spark_rows(reports.periodic_report(batch)))


def test_gauge_over_35_seconds_gives_three_finished_ticks(spark):
    """One gauge read every second for 35 s (made up for the test): three 10-second ticks finish."""
    import datetime as dt

    from telemetron.schemas import READINGS

    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [("p", i, t0 + dt.timedelta(seconds=i), "application_1_1.5.g", "gauge", "number", str(i), None,
             *([None] * 6)) for i in range(36)]
    folder = fresh_dir(spark, "gauge35")
    spark.createDataFrame(rows, READINGS).coalesce(1).write.parquet(folder)
    out = fresh_dir(spark, "gauge35-out")
    query = jobs.periodic_report_stream(stream_of(spark, folder, "readings"), out, delay="0 seconds")
    streamed = spark.read.parquet(f"{out}/report")
    assert sorted((r["tick"].second, r["value"]) for r in streamed.collect()) == [(0, 9.0), (10, 19.0), (20, 29.0)]
    jobs.close_periodic_report(query, spark.createDataFrame(rows, READINGS), out)
    final = jobs.finish_periodic_report(spark, out)
    assert sorted((r["tick"].second, r["value"]) for r in final.collect()) == [
        (0, 9.0), (10, 19.0), (20, 29.0), (30, 35.0)]
