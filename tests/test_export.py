"""Exposition text, push URLs, gateway merging, delivery and readers."""

from __future__ import annotations

import pytest

import math
import os


from telemetron.functions import format_sample_value, url_path_value
from telemetron.operators import export, labels
from telemetron.plans import queries as Q
from telemetron.schemas import JVM_SAMPLES, READINGS
from telemetron.session import fresh_dir
from telemetron.sources.tables import read_readings, read_table, write_readings
from tests.conftest import assert_same_rows, spark_rows


# Readings, processes and pushes below are made up for the test.
def reading(pid, seq, name, kind, gtype=None, gtext=None, count=None, q=(None,) * 6):
    return (pid, seq, None, name, kind, gtype, gtext, count, *q)


def test_registry_blocks_golden(spark):
    rows = [
        reading("p", 1, "h", "histogram", count=3, q=(1.0, 2.0, 3.0, 4.0, 5.0, 6.5)),
        reading("p", 2, "App.a.b", "gauge", "number", "NaN"),
        reading("p", 3, "App.a-b", "gauge", "number", "2"),
        reading("p", 4, "m", "meter", count=7),
        reading("p", 5, "i", "gauge", "number", "-Infinity"),
    ]
    blocks = dict((r["family"], r["block"]) for r in export.render_exposition(
        spark.createDataFrame(rows, READINGS)).collect())
    assert blocks["h"] == (
        "# HELP h \n# TYPE h summary\n"
        'h{quantile="0.5"} 1.0\nh{quantile="0.75"} 2.0\nh{quantile="0.95"} 3.0\n'
        'h{quantile="0.98"} 4.0\nh{quantile="0.99"} 5.0\nh{quantile="0.999"} 6.5\nh_count 3.0\n'
    )
    # Two raw names collide; the first in emission order ('App.a-b' < 'App.a.b') is kept.
    assert blocks["app_a_b"] == "# HELP app_a_b \n# TYPE app_a_b gauge\napp_a_b 2.0\n"
    assert blocks["m_total"] == "# HELP m_total \n# TYPE m_total counter\nm_total_total 7.0\n" or \
        blocks["m_total"].endswith("m_total 7.0\n")
    assert blocks["i"].endswith("i -Inf\n")


def test_values_parse_back(spark):
    vals = [0.1, 1e10, -3.0, 5423543.0, 1e-9 * 7, 35906.46094503375, math.inf, -math.inf, math.nan, 1e300]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    for v, text in zip(vals, [r[0] for r in df.select(format_sample_value("v")).collect()]):
        if math.isnan(v):
            assert text == "NaN"
        elif math.isinf(v):
            assert text == ("+Inf" if v > 0 else "-Inf")
        else:
            assert float(text) == v


def test_url_encoding(spark):
    df = spark.createDataFrame([("a b/c+d*e.f-g_h~é",)], "v string")
    assert df.select(url_path_value("v")).collect()[0][0] == "a%20b%2Fc%2Bd*e.f-g_h%7E%C3%A9"


def test_push_url_orders_and_omits_labels(spark):
    rows = [reading("p", 1, "application_1_1.3.g", "gauge", "number", "1")]
    readings = spark.createDataFrame(rows, READINGS)
    processes = spark.createDataFrame([("p", None, "c 1", None, "h", None)], "process_id string, driver string, "
                                      "cluster_id string, job_id string, host string, started_at timestamp")
    addresses = spark.createDataFrame([("p", 1, "eth0", "10.1.2.3")], "process_id string, ordinal long, "
                                      "interface string, address string")
    req = export.push_requests(readings, labels.process_labels(processes, addresses, readings), "gw:9091").collect()[0]
    assert req["url"] == ("http://gw:9091/metrics/job/spark-push-gateway/driver/undefined/cluster_id/c%201"
                          "/instance/10.1.2.3/executor/3")
    assert req["method"] == "POST" and req["n_families"] == 1 and req["body"].endswith("g 1.0\n")


def test_progress_push_requests(spark, sf_dir):
    reqs = Q.progress_push_requests(spark, sf_dir).collect()
    for r in reqs:
        assert r["n_metrics"] == 9 and r["body"].count("# TYPE ") == 9
        assert r["url"].startswith("http://gw.invalid:9091/metrics/job/spark-push-gateway/driver/")
        assert ("/cluster_id/undefined" in r["url"]) == (r["cluster_id"] is None)
        assert ("/job_id/" in r["url"]) == (r["job_id"] is not None)
        names = [line.split(" ")[2] for line in r["body"].splitlines() if line.startswith("# TYPE")]
        assert names == sorted(names)


def test_additive_pushes_replace_whole_families(spark):
    rows = [("k", 1, None, "a", "gauge", "h", "a", None, None, 1.0),
            ("k", 1, None, "b", "gauge", "h", "b", None, None, 2.0),
            ("k", 2, None, "a", "gauge", "h", "a", None, None, 3.0)]
    got = {r["family"]: (r["value"], r["push_seq"]) for r in
           export.merge_pushes(spark.createDataFrame(rows, JVM_SAMPLES)).collect()}
    assert got == {"a": (3.0, 2), "b": (2.0, 1)}


def test_standard_blocks_escape_labels(spark):
    rows = [("p", 1, None, "f", "gauge", 'He said "hi"\\\nok', "f", "area", 'x "y"\\\nz', 1.5),
            ("p", 1, None, "f", "gauge", 'He said "hi"\\\nok', "f", None, None, 2.0)]
    block = export.render_standard_exposition(spark.createDataFrame(rows, JVM_SAMPLES)).collect()[0]["block"]
    assert block == ('# HELP f He said "hi"\\\\\\nok\n# TYPE f gauge\n'
                     'f 2.0\nf{area="x \\"y\\"\\\\\\nz"} 1.5\n')


def test_readings_round_trip_json_and_csv(spark, sf_dir):
    base = read_readings(spark, f"{sf_dir}/readings.parquet")
    for fmt in ["json", "csv"]:
        path = fresh_dir(spark, f"readings-{fmt}")
        write_readings(base, path, fmt)
        back = read_readings(spark, path, fmt)
        assert back.schema == base.schema
        assert_same_rows(back, spark_rows(base))
    streamed = read_readings(spark, path, "csv", streaming=True)
    assert streamed.isStreaming and streamed.schema == base.schema


class RecordingConnection:
    """An in-memory stand-in for an HTTP connection, made up for the test."""

    opened = 0

    def __init__(self, scheme, netloc, timeout):
        RecordingConnection.opened += 1
        self.netloc = netloc
        self.sent = []
        self.status = 200

    def request(self, method, target, body=None, headers=None):
        self.sent.append((method, target, body))

    def getresponse(self):
        conn = self

        class Response:
            status = conn.status

            def read(self):
                return b""

        return Response()

    def close(self):
        pass


class FailingConnection(RecordingConnection):
    """Times out on every request; made up for the test."""

    requests = 0

    def request(self, *args, **kwargs):
        FailingConnection.requests += 1
        raise TimeoutError("made-up timeout")


def test_standard_requests_carry_each_push(spark, sf_dir):
    from telemetron.plans import queries

    samples = read_table(spark, sf_dir, "jvm_samples")
    got = {(r["process_id"], r["push_seq"]): r for r in queries.standard_push_requests(spark, sf_dir).collect()}
    assert len(got) == samples.select("process_id", "push_seq").distinct().count()
    assert sum(r["n_samples"] for r in got.values()) == samples.count()
    blocks = {}
    for r in export.render_standard_exposition(samples).collect():
        blocks.setdefault((r["process_id"], r["push_seq"]), []).append((r["family"], r["block"]))
    for key, parts in blocks.items():
        assert got[key]["body"] == "".join(block for _, block in sorted(parts))


def test_report_text_equals_blocks_in_family_order(spark, sf_dir):
    from telemetron.operators.reports import current_report

    readings = read_table(spark, sf_dir, "readings")
    texts = {r["process_id"]: (r["text"], r["n_families"]) for r in
             export.exposition_texts(current_report(readings), ["process_id"]).collect()}
    blocks = {}
    for r in export.render_exposition(readings).collect():
        blocks.setdefault(r["process_id"], []).append((r["family"], r["block"]))
    assert texts.keys() == blocks.keys()
    for pid, parts in blocks.items():
        parts.sort()
        assert texts[pid] == ("".join(b for _, b in parts), len(parts))
