"""Grouping labels: the key every push of a process is sent under.

A process pushes under ``driver`` and ``cluster_id`` (both default to
``undefined``), ``job_id`` (left out when unset), ``instance`` (its first
site-local address) and ``executor`` (from the first gauge it registered under
a YARN-style name).  All label tables hold one row per process, so they are
small next to the sample tables they are joined to; the joins are plain
equi-joins that adaptive execution turns into broadcasts once it has measured
the label side, and skew-join splitting covers a process with many samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.functions.exposition import url_path_value
from telemetron.functions.names import APP_PREFIX, executor_id
from telemetron.functions.network import is_site_local

UNDEFINED = "undefined"
"""Value of the driver and cluster labels when they are not configured."""

LABEL_ORDER = ["driver", "cluster_id", "instance", "job_id", "executor"]
"""Order of the grouping-key labels in a push URL."""


def grouping_labels(processes: DataFrame) -> DataFrame:
    """Configured labels per process: driver and cluster default to ``undefined``; job may be null."""
    return processes.select(
        "process_id",
        F.coalesce("driver", F.lit(UNDEFINED)).alias("driver"),
        F.coalesce("cluster_id", F.lit(UNDEFINED)).alias("cluster_id"),
        F.col("job_id"),
    )


def executor_labels(readings: DataFrame, prefix: str = APP_PREFIX) -> DataFrame:
    """Executor label per process from its lowest-seq gauge with a YARN-style name.

    Other kinds are ignored and gauges without an executor part are skipped.
    A first hash aggregate keeps the lowest seq per (process, executor), which
    collapses the gauges to a handful of rows before the string-valued
    ``min_by`` runs.
    """
    firsts = (
        readings.where((F.col("kind") == "gauge") & F.col("raw_name").startswith(prefix))
        .select("process_id", "seq", executor_id("raw_name", prefix).alias("executor"))
        .where(F.col("executor").isNotNull())
        .groupBy("process_id", "executor")
        .agg(F.min("seq").alias("seq"))
    )
    return firsts.groupBy("process_id").agg(F.min_by("executor", "seq").alias("executor"))


def instance_labels(addresses: DataFrame) -> DataFrame:
    """Instance label per process: its lowest-ordinal site-local address, or null."""
    local = is_site_local("address")
    return addresses.groupBy("process_id").agg(
        F.min_by("address", F.when(local, F.col("ordinal"))).alias("instance")
    )


def process_labels(processes: DataFrame, addresses: DataFrame, readings: DataFrame,
                   prefix: str = APP_PREFIX) -> DataFrame:
    """All five labels per process id found in any of the three tables (one row each).

    Missing processes get the defaults: ``undefined`` driver and cluster, null job.
    """
    configured = grouping_labels(processes)
    labels = (
        configured.join(instance_labels(addresses), "process_id", "full")
        .join(executor_labels(readings, prefix), "process_id", "full")
    )
    return labels.select(
        "process_id",
        F.coalesce("driver", F.lit(UNDEFINED)).alias("driver"),
        F.coalesce("cluster_id", F.lit(UNDEFINED)).alias("cluster_id"),
        "job_id",
        "instance",
        "executor",
    )


def attach_labels(samples: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``driver, cluster_id, job_id, instance, executor`` to each sample by process.

    A process without labels gets the defaults.  The label table has one row
    per process, so the left join never multiplies samples.
    """
    return with_default_labels(samples.join(labels, "process_id", "left"))


def with_default_labels(rows: DataFrame) -> DataFrame:
    """``rows`` with ``undefined`` where ``driver`` or ``cluster_id`` is null."""
    return rows.withColumns({c: F.coalesce(c, F.lit(UNDEFINED)) for c in ("driver", "cluster_id")})


def grouping_key_map(processes: DataFrame, addresses: DataFrame, readings: DataFrame,
                     prefix: str = APP_PREFIX) -> DataFrame:
    """One row per process in ``processes`` and label it carries, never null.

    ``driver`` and ``cluster_id`` always; ``instance``, ``job_id`` and
    ``executor`` when known.  ``n_labels`` counts the process's labels.
    """
    labels = (
        grouping_labels(processes)
        .join(instance_labels(addresses), "process_id", "left")
        .join(executor_labels(readings, prefix), "process_id", "left")
    )
    entries = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(name).alias("label"), F.col(name).cast("string").alias("value"))
        for i, name in enumerate(LABEL_ORDER)
    ])
    present = F.filter(entries, lambda e: e["value"].isNotNull())
    return (
        labels.select("process_id", present.alias("entries"))
        .select("process_id", F.size("entries").cast("int").alias("n_labels"), F.inline("entries"))
        .select("process_id", "label", "value", "n_labels")
    )


def grouping_key_path(labels: DataFrame) -> DataFrame:
    """Add ``key_path``: ``/label/value`` for each present label in push order, values encoded."""
    parts = [
        F.when(F.col(name).isNotNull(), F.concat(F.lit(f"/{name}/"), url_path_value(F.col(name))))
        for name in LABEL_ORDER
        if name in labels.columns
    ]
    return labels.withColumn("key_path", F.concat_ws("", *parts))
