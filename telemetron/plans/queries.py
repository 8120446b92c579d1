"""One entry point per query: each reads the tables under ``base_dir`` and returns a DataFrame.

These bind operators to the standard table layout (``<base_dir>/<table>.parquet``)
and to default parameters.  Jobs that write outputs do so in a fresh folder
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetron.functions.names import executor_id as _executor_id
from telemetron.functions.names import sanitize_metric_name as _sanitize
from telemetron.functions.names import strip_app_prefix as _strip
from telemetron.functions.network import is_site_local as _site_local
from telemetron.operators import convert, export, gateway, health, history, labels, progress, reports, summaries, trends
from telemetron.plans import jobs
from telemetron.session import fresh_dir, qualified_path
from telemetron.sources import progress_docs as docs
from telemetron.sources.tables import read_readings, read_table, table_path

REPORT_AS_OF = "2026-03-05 00:00:00"
"""Default ``as_of`` (UTC) of the on-demand report entry points: the middle of the monitored week."""

FILL_PERIOD = "1 day"
"""Tick of the ``fill_ticks`` entry point.  With 10-second ticks every series
repeats on 8,640 ticks a day; a one-day tick keeps the result readable while
exercising the same carry-forward rule."""

GATEWAY = "gw.invalid:9091"
"""Gateway host named in the push URLs built by the entry points."""


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# -- conversions ---------------------------------------------------------------------

def gauge_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return convert.gauge_samples(_t(spark, base_dir, "readings"))


def counter_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return convert.counter_samples(_t(spark, base_dir, "readings"))


def meter_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return convert.meter_samples(_t(spark, base_dir, "readings"))


def summary_samples(spark: SparkSession, base_dir: str, factor: float = 1.0) -> DataFrame:
    return convert.summary_samples(_t(spark, base_dir, "readings"), factor)


def histogram_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return convert.histogram_samples(_t(spark, base_dir, "readings"))


def timer_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return convert.timer_samples(_t(spark, base_dir, "readings"))


def collect_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return convert.collect_samples(_t(spark, base_dir, "readings"))


def metric_families(spark: SparkSession, base_dir: str) -> DataFrame:
    return convert.metric_families(_t(spark, base_dir, "readings"))


def name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return convert.name_collisions(_t(spark, base_dir, "readings"))


def readings_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return convert.readings_quarantine(_t(spark, base_dir, "readings"))


# -- names and labels ----------------------------------------------------------------

def _names(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "readings").select("raw_name").distinct()


def strip_app_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    return _names(spark, base_dir).select("raw_name", _strip("raw_name").alias("stripped"))


def sanitize_metric_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return _names(spark, base_dir).select("raw_name", _sanitize("raw_name").alias("name"))


def executor_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return _names(spark, base_dir).select("raw_name", _executor_id("raw_name").alias("executor"))


def is_site_local(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "addresses").select("address").distinct().select(
        "address", _site_local("address").alias("site_local")
    )


def grouping_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.grouping_labels(_t(spark, base_dir, "processes"))


def executor_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.executor_labels(_t(spark, base_dir, "readings"))


def instance_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.instance_labels(_t(spark, base_dir, "addresses"))


def _process_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.process_labels(
        _t(spark, base_dir, "processes"), _t(spark, base_dir, "addresses"), _t(spark, base_dir, "readings")
    )


def attach_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    samples = convert.collect_samples(_t(spark, base_dir, "readings"))
    return labels.attach_labels(samples, _process_labels(spark, base_dir)).select(
        "process_id", "seq", "sample_index", "name", "quantile", "value",
        "driver", "cluster_id", "job_id", "instance", "executor",
    )


def attach_labels_standard(spark: SparkSession, base_dir: str) -> DataFrame:
    jvm = _t(spark, base_dir, "jvm_samples")
    return labels.attach_labels(jvm, _process_labels(spark, base_dir)).select(
        "process_id", "push_seq", "name", "label_value", "value",
        "driver", "cluster_id", "job_id", "instance", "executor",
    )


def grouping_key_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.grouping_key_map(
        _t(spark, base_dir, "processes"), _t(spark, base_dir, "addresses"), _t(spark, base_dir, "readings")
    )


# -- progress ------------------------------------------------------------------------

def progress_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return progress.progress_metrics(_t(spark, base_dir, "progress"))


def progress_metrics_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return progress.progress_metrics_dedup(_t(spark, base_dir, "progress"))


def progress_metrics_by_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return progress.progress_metrics_by_query(_t(spark, base_dir, "progress"))


def progress_metrics_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return progress.progress_metrics_by_time(_t(spark, base_dir, "progress"))


def stage_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return progress.stage_durations(_t(spark, base_dir, "progress"))


def progress_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return progress.progress_samples(progress.progress_metrics(_t(spark, base_dir, "progress")))


def progress_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.progress_history(_t(spark, base_dir, "progress"))


def heartbeat_metrics(spark: SparkSession, base_dir: str, stats_enabled: bool = True) -> DataFrame:
    return progress.heartbeat_metrics(_t(spark, base_dir, "progress"), stats_enabled)


def progress_hourly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return progress.progress_hourly_totals(_t(spark, base_dir, "progress"))


def progress_exposition(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.progress_exposition(_t(spark, base_dir, "progress"))


def progress_push_requests(spark: SparkSession, base_dir: str, host: str = GATEWAY) -> DataFrame:
    return export.progress_push_requests(_t(spark, base_dir, "progress"), host)


# -- reports -------------------------------------------------------------------------

def latest_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_readings(_t(spark, base_dir, "readings"))


def periodic_report(spark: SparkSession, base_dir: str, period: str = reports.DEFAULT_PERIOD) -> DataFrame:
    return reports.periodic_report(_t(spark, base_dir, "readings"), period)


def report_now(spark: SparkSession, base_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return reports.report_now(_t(spark, base_dir, "readings"), as_of)


def fill_ticks(spark: SparkSession, base_dir: str, period: str = FILL_PERIOD) -> DataFrame:
    return reports.fill_ticks(_t(spark, base_dir, "readings"), period)


def order_samples(spark: SparkSession, base_dir: str, period: str = reports.DEFAULT_PERIOD) -> DataFrame:
    return reports.order_samples(_t(spark, base_dir, "readings"), period)


def report_sizes(spark: SparkSession, base_dir: str, period: str = reports.DEFAULT_PERIOD) -> DataFrame:
    return reports.report_sizes(_t(spark, base_dir, "readings"), period)


def full_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.full_report(_t(spark, base_dir, "jvm_samples"), _t(spark, base_dir, "readings"))


def series_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.series_cardinality(_t(spark, base_dir, "readings"), _t(spark, base_dir, "processes"))


def series_cardinality_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.series_cardinality_approx(_t(spark, base_dir, "readings"), _t(spark, base_dir, "processes"))


# -- observations ----------------------------------------------------------------------


# -- sources ---------------------------------------------------------------------------

def load_readings(spark: SparkSession, base_dir: str, format: str = "parquet") -> DataFrame:
    """The readings table through the fixed-schema reader."""
    return read_readings(spark, table_path(base_dir, "readings"), format)


def read_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return docs.read_progress(_t(spark, base_dir, "progress_docs"))


def progress_docs_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return docs.progress_docs_quarantine(_t(spark, base_dir, "progress_docs"))


# -- export ------------------------------------------------------------------------------

def render_exposition(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.render_exposition(_t(spark, base_dir, "readings"))


def push_requests(spark: SparkSession, base_dir: str, host: str = GATEWAY) -> DataFrame:
    return export.push_requests(_t(spark, base_dir, "readings"), _process_labels(spark, base_dir), host)


def merge_pushes(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.merge_pushes(_t(spark, base_dir, "jvm_samples"))


def render_standard_exposition(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.render_standard_exposition(_t(spark, base_dir, "jvm_samples"))


def standard_push_requests(spark: SparkSession, base_dir: str, host: str = GATEWAY) -> DataFrame:
    return export.standard_push_requests(_t(spark, base_dir, "jvm_samples"), _process_labels(spark, base_dir), host)


def key_clashes(spark: SparkSession, base_dir: str, host: str = GATEWAY) -> DataFrame:
    return gateway.key_clashes(_t(spark, base_dir, "readings"), _t(spark, base_dir, "jvm_samples"), _process_labels(spark, base_dir), host)


# -- health ---------------------------------------------------------------------------------

def gateway_staleness(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.gateway_staleness(_t(spark, base_dir, "jvm_samples"))


def progress_falling_behind(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.progress_falling_behind(_t(spark, base_dir, "progress"))


def counter_resets(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.counter_resets(_t(spark, base_dir, "readings"))


def executor_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.executor_churn(_t(spark, base_dir, "processes"), _t(spark, base_dir, "readings"))


# -- jobs ----------------------------------------------------------------------------------

def registry_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.registry_report_job(spark, base_dir)


def progress_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.progress_metrics_job(spark, base_dir)


def progress_log_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.progress_log_ingest_job(spark, base_dir)


def progress_doc_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.progress_doc_metrics_job(spark, base_dir)


def on_demand_report_job(spark: SparkSession, base_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return jobs.on_demand_report_job(spark, base_dir, as_of)


def observations_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.observations_report_job(spark, base_dir)


def gateway_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.gateway_state_job(spark, base_dir)


def delivery_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.delivery_job(spark, base_dir)


def gateway_scrape_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.gateway_scrape_job(spark, base_dir)


def gateway_cleanup_job(spark: SparkSession, base_dir: str, host: str = GATEWAY, silence: str = "24 hours") -> DataFrame:
    return jobs.gateway_cleanup_job(spark, base_dir, gateway=host, silence=silence)


def registry_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.registry_rollup_job(spark, base_dir)


def offset_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.offset_audit_job(spark, base_dir)


def fleet_latency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.fleet_latency_job(spark, base_dir)


def rolling_latency_job(spark: SparkSession, base_dir: str, days: int = 3) -> DataFrame:
    return jobs.rolling_latency_job(spark, base_dir, days=days)


def batch_context_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.batch_context_job(spark, base_dir)


def application_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.application_totals_job(spark, base_dir)


def chargeback_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.chargeback_job(spark, base_dir)


def capacity_planning_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.capacity_planning_job(spark, base_dir)


def history_backfill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.history_backfill_job(spark, base_dir)


# -- summaries -------------------------------------------------------------------------------

def series_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.series_churn(summaries.daily_series(_t(spark, base_dir, "readings"), _t(spark, base_dir, "processes")))


def noisiest_metrics(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return summaries.noisiest_metrics(summaries.daily_readings(_t(spark, base_dir, "readings"), _t(spark, base_dir, "processes")), n)


# -- trends ----------------------------------------------------------------------------------

def silent_queries(spark: SparkSession, base_dir: str, silence: str = "6 hours") -> DataFrame:
    return trends.silent_queries(_t(spark, base_dir, "progress"), silence)


def batch_time_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.batch_time_breakdown(_t(spark, base_dir, "progress"))


def state_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.state_growth(_t(spark, base_dir, "progress"))


def gc_pressure(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.gc_pressure(_t(spark, base_dir, "jvm_samples"))


def executor_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.executor_skew(_t(spark, base_dir, "readings"))
