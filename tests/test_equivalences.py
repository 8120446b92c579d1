"""Equivalences and invariants that hold whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from telemetron.operators import convert, progress, reports
from telemetron.operators.history import progress_history
from telemetron.sources.tables import read_table
from tests.conftest import assert_same_rows, spark_rows


def test_collect_samples_is_the_union_of_its_parts(spark, sf_dir):
    readings = read_table(spark, sf_dir, "readings")
    parts = (
        convert.gauge_samples(readings)
        .unionByName(convert.counter_samples(readings))
        .unionByName(convert.histogram_samples(readings))
        .unionByName(convert.timer_samples(readings))
        .unionByName(convert.meter_samples(readings))
    )
    assert_same_rows(convert.collect_samples(readings), spark_rows(parts))


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    events = read_table(spark, sf_dir, "progress")
    shuffled = events.repartition(13, F.rand(7))
    assert_same_rows(progress.progress_metrics(shuffled), spark_rows(progress.progress_metrics(events)))
    assert_same_rows(progress_history(shuffled, chunk_rows=64), spark_rows(progress_history(events)))
    readings = read_table(spark, sf_dir, "readings")
    assert_same_rows(reports.periodic_report(readings.repartition(11, F.rand(3))),
                     spark_rows(reports.periodic_report(readings)))


def test_progress_invariants(spark, sf_dir):
    hist = progress_history(read_table(spark, sf_dir, "progress"))
    bad = hist.where(
        (F.col("completed_non_empty_jobs") > F.col("batches_total"))
        | (F.col("input_rows_total") < 0)
        | (F.col("batches_total") < 1)
    )
    assert bad.count() == 0


def test_counter_resets_chunks_agree_with_one_window(spark, sf_dir):
    from telemetron.operators.health import counter_resets
    from tests.conftest import duck
    from telemetron.sqlfiles import load_sql

    readings = read_table(spark, sf_dir, "readings")
    want = duck(sf_dir, load_sql("telemetron.operators", "counter_resets"))
    for chunk_rows in (1, 3, 1000):
        assert_same_rows(counter_resets(readings, chunk_rows), want)
