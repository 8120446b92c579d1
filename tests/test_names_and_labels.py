"""Name rules, address classification and label selection on literal cases."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from telemetron.functions import executor_id, is_site_local, sanitize_metric_name, strip_app_prefix
from telemetron.operators import labels

# (raw_name, sanitised, executor): YARN-style, plain, mixed-case and odd names.
NAME_CASES = [
    ("application_1772409600000_0042.7.shuffle.bytesWritten", "shuffle_byteswritten", "7"),
    ("orders.rejected", "orders_rejected", None),
    ("Orders.Rejected-Today", "orders_rejected_today", None),
    ("application_1772409600000_0042.11.disk.free", "disk_free", "11"),
    ("checkout latency.ms", "checkout_latency_ms", None),
    ("application_1_1.driver.BlockManager.memory.memUsed_MB", "blockmanager_memory_memused_mb", "driver"),
    ("app-20240101-0001.3.jvm.PS-MarkSweep.count", "app_20240101_0001_3_jvm_ps_marksweep_count", None),
    ("Application_1.2.x", "application_1_2_x", None),
    ("a:b c/é", "a:b_c__", None),
    ("applicationMaster.pending", "applicationmaster_pending", "pending"),
    ("application_1", "application_1", None),
    ("application_1.", "application_1_", None),
    ("9lives:cache/hits", "9lives:cache_hits", None),
]


def test_name_rules(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in NAME_CASES], "raw_name string")
    got = {r["raw_name"]: (r["name"], r["executor"]) for r in df.select(
        "raw_name", sanitize_metric_name("raw_name").alias("name"), executor_id("raw_name").alias("executor")
    ).collect()}
    for raw, name, executor in NAME_CASES:
        assert got[raw] == (name, executor), raw


def test_strip_app_prefix_keeps_other_ids(spark):
    df = spark.createDataFrame([("application_1_1.driver.BlockManager.memory.memUsed_MB",), ("local-1.driver.x",),
                                ("applicationMaster.pending",)], "n string")
    got = [r[0] for r in df.select(strip_app_prefix("n")).collect()]
    assert got == ["BlockManager.memory.memUsed_MB", "local-1.driver.x", "applicationMaster.pending"]


NAME_TEXT = st.text(alphabet=string.ascii_letters + string.digits + "._-: /éß€\U0001F600", max_size=40)


@settings(max_examples=60, deadline=None)
@given(st.lists(NAME_TEXT, min_size=1, max_size=20))
def test_sanitised_names_are_valid_and_stable(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "raw_name string")
    rows = df.select(
        strip_app_prefix("raw_name").alias("s"),
        sanitize_metric_name("raw_name").alias("n"),
        sanitize_metric_name(sanitize_metric_name("raw_name")).alias("nn"),
    ).collect()
    for r in rows:
        assert all(c in string.ascii_lowercase + string.digits + ":_" for c in r["n"])
        assert len(r["n"]) == len(r["s"])
        assert r["nn"] == r["n"]


# Addresses made up for the test, one per range edge.
ADDRESS_CASES = [
    ("10.0.0.1", True), ("10.255.255.255", True), ("172.16.0.1", True), ("172.31.255.1", True),
    ("172.32.0.1", False), ("172.15.0.1", False), ("192.168.1.1", True), ("192.169.1.1", False),
    ("127.0.0.1", False), ("169.254.12.1", False), ("100.64.0.1", False), ("8.8.8.8", False),
    ("fec0::1", True), ("FEC0::60d5:d411", True), ("feff::1", True), ("fe80::1", False),
    ("fd00::dfba", False), ("::1", False), ("fec::1", False), ("10.0.0.256", False), ("", False),
]


def test_site_local(spark):
    df = spark.createDataFrame([(a,) for a, _ in ADDRESS_CASES], "address string")
    got = dict(df.select("address", is_site_local("address")).collect())
    assert got == dict(ADDRESS_CASES)


def test_executor_label_first_gauge_wins(spark):
    # A counter from executor 1 comes first, then gauges from executors 2 and 3.
    readings = spark.createDataFrame(
        [("p", 1, "application_9_1.1.a", "counter"), ("p", 2, "application_9_1.2.b", "gauge"),
         ("p", 3, "application_9_1.3.c", "gauge"), ("q", 1, "application_9", "gauge"),
         ("r", 5, "application_9_1..x", "gauge"), ("r", 6, "other.name", "gauge")],
        "process_id string, seq long, raw_name string, kind string",
    )
    assert {tuple(r) for r in labels.executor_labels(readings).collect()} == {("p", "2")}


def test_instance_label_and_defaults(spark):
    # Processes and addresses made up for the test.
    addresses = spark.createDataFrame(
        [("p", 3, "10.0.0.9"), ("p", 1, "127.0.0.1"), ("p", 2, "192.168.0.2"), ("q", 1, "8.8.8.8")],
        "process_id string, ordinal long, address string",
    )
    got = dict(labels.instance_labels(addresses).collect())
    assert got == {"p": "192.168.0.2", "q": None}
    processes = spark.createDataFrame([("p", None, "night-shift", None, "h", None)],
                                      "process_id string, driver string, cluster_id string, job_id string, "
                                      "host string, started_at timestamp")
    row = labels.grouping_labels(processes).collect()[0]
    assert (row["driver"], row["cluster_id"], row["job_id"]) == ("undefined", "night-shift", None)
