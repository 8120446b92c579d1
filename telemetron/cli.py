"""Run one query over a folder of telemetry tables and write its result.

    spark-submit telemetron/cli.py QUERY BASE_DIR OUTPUT [--format parquet] [--mode errorifexists]
                                   [--period "10 seconds"] [--as-of "2026-03-05 00:00:00"] [--host gw:9091]

QUERY is any entry point of ``telemetron.plans.queries`` or ``telemetron.streaming.queries``.
Jobs and streams also keep their own outputs under the session's checkpoint folder.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys


def _entry_points():
    from telemetron.plans import queries as Q
    from telemetron.streaming import queries as S

    points = {}
    for module in (Q, S):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "base_dir"]:
                    points[name] = fn
    points["read_readings"] = points.pop("load_readings")
    return points


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="telemetron", description=__doc__.split("\n\n")[0])
    parser.add_argument("query")
    parser.add_argument("base_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--period")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--host")
    args = parser.parse_args(argv)

    points = _entry_points()
    if args.query not in points:
        parser.error(f"unknown query {args.query!r}; one of: {', '.join(sorted(points))}")
    fn = points[args.query]
    accepted = inspect.signature(fn).parameters
    kwargs = {k: v for k, v in (("period", args.period), ("as_of", args.as_of), ("host", args.host))
              if v is not None and k in accepted}

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"telemetron-{args.query}").getOrCreate()
    writer = fn(spark, args.base_dir, **kwargs).write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    sys.exit(main())
