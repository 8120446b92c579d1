"""End-to-end jobs write every output they promise."""

from __future__ import annotations

from pyspark.sql import functions as F

from telemetron.plans import jobs
from telemetron.session import fresh_dir
from telemetron.sources.tables import read_table


def test_registry_report_job_outputs(spark, sf_dir):
    out = fresh_dir(spark, "rrj")
    samples = jobs.registry_report_job(spark, sf_dir, out)
    reports = samples.select("process_id", "tick").distinct().count()
    text = spark.read.parquet(f"{out}/exposition")
    requests = spark.read.parquet(f"{out}/requests")
    assert text.count() == reports and requests.count() == reports
    assert requests.where(~F.col("url").startswith("http://")).count() == 0
    assert requests.where(F.col("method") != "POST").count() == 0
    skipped = spark.read.parquet(f"{out}/skipped")
    assert skipped.count() > 0 and skipped.where(F.col("status") != "skipped").count() == 0
    # Every family appears once per report text.
    row = text.orderBy("url", "tick").first()
    types = [line for line in row["text"].splitlines() if line.startswith("# TYPE ")]
    assert len(types) == len(set(types))


def test_progress_jobs_outputs(spark, sf_dir):
    out = fresh_dir(spark, "pmj")
    samples = jobs.progress_metrics_job(spark, sf_dir, out)
    keys = samples.select("cluster_id", "driver", "instance", "job_id").distinct().count()
    assert samples.count() == 9 * keys
    assert spark.read.parquet(f"{out}/requests").count() == keys
    assert spark.read.parquet(f"{out}/exposition").count() == keys

    out = fresh_dir(spark, "ingest")
    typed = jobs.progress_log_ingest_job(spark, sf_dir, out)
    docs = read_table(spark, sf_dir, "progress_docs")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert typed.count() + quarantined.count() == docs.count()
    assert {r[0] for r in quarantined.select("reason").distinct().collect()} <= {"empty", "not_json", "other_event"}


def test_on_demand_report_job_one_request_per_process(spark, sf_dir):
    out = fresh_dir(spark, "odr")
    report = jobs.on_demand_report_job(spark, sf_dir, "2026-03-05 00:00:00", out)
    processes = report.select("process_id").distinct().count()
    requests = spark.read.parquet(f"{out}/requests")
    assert requests.count() == processes
    assert requests.select("process_id").distinct().count() == processes


def test_delivery_job_reports_every_request(spark, sf_dir):
    out = fresh_dir(spark, "dj")
    statuses = jobs.delivery_job(spark, sf_dir, out)
    assert statuses.count() > 0 and statuses.where(~F.col("ok")).count() == 0
