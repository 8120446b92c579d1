"""End-to-end jobs and per-query entry points over a folder of telemetry tables."""
