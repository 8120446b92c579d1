"""Index of the oracle SQL files kept beside the operators whose results they state."""

from __future__ import annotations

from importlib import resources

from telemetron.sqlfiles import load_sql

SQL_PACKAGES = ["telemetron.operators", "telemetron.functions", "telemetron.plans", "telemetron.sources", "telemetron.streaming"]


# Queries whose result equals another query's over the same tables: streams,
# incrementally merged state and parameter defaults that reduce to a batch query.
SAME_RESULT = {
    "heartbeat_metrics": "progress_metrics",
    "progress_metrics_stream": "progress_metrics",
    "progress_stream_job": "progress_metrics",
    "progress_state_upsert": "progress_metrics",
    "registry_state_upsert": "latest_readings",
    "collect_samples_stream": "collect_samples",
    "executor_labels_stream": "executor_labels",
    "merge_pushes_stream": "merge_pushes",
    "periodic_report_stream": "periodic_report",
    "read_progress_stream": "read_progress",
}


def oracle_sql() -> dict[str, str]:
    """``{query name: SQL}`` for every ``<query>.sql`` file in the library."""
    out: dict[str, str] = {}
    for pkg in SQL_PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                name = entry.name[: -len(".sql")]
                out[name] = load_sql(pkg, name)
    for name, same in SAME_RESULT.items():
        if same in out:
            out[name] = out[same]
    return dict(sorted(out.items()))
