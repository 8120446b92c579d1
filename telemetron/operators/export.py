"""Exposition text, push-gateway requests and the state a gateway keeps.

Text is built per family with ordered ``collect_list`` + ``array_join`` over
one report, so each group is one report's family, never a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetron import KEY
from telemetron.functions.exposition import escape_help, escape_label_value, format_sample_value, url_path_value
from telemetron.operators.labels import LABEL_ORDER, UNDEFINED, grouping_key_path
from telemetron.operators.progress import METRIC_PREFIX, PROGRESS_METRICS, progress_metrics, progress_samples
from telemetron.operators.reports import current_report, kind_rank, latest_push

PUSH_JOB = "spark-push-gateway"
"""Job name every push is sent under."""


def _ordered_text(line: Column, *order: Column) -> Column:
    """Aggregate: ``line`` values concatenated in ``order``."""
    entries = F.collect_list(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], line.alias("line")))
    return F.array_join(F.transform(F.array_sort(entries), lambda e: e["line"]), "")


def family_header(family: Column, help_text: Column, mtype: Column, lower_type: bool = True) -> Column:
    """``# HELP`` and ``# TYPE`` lines of a family; help escaped, type lower-cased unless told not to."""
    return F.concat(
        F.lit("# HELP "), family, F.lit(" "), escape_help(help_text), F.lit("\n"),
        F.lit("# TYPE "), family, F.lit(" "), F.lower(mtype) if lower_type else mtype, F.lit("\n"),
    )


def registry_sample_line() -> Column:
    """One sample line: name, ``{quantile="q"}`` for quantile rows, a space and the value."""
    labels = F.when(F.col("quantile").isNotNull(), F.concat(F.lit('{quantile="'), F.col("quantile"), F.lit('"}')))
    return F.concat(F.col("name"), F.coalesce(labels, F.lit("")), F.lit(" "),
                    format_sample_value("value"), F.lit("\n"))


def exposition_blocks(samples: DataFrame, by: list[str]) -> DataFrame:
    """One valid block per ``by`` + family of converted registry samples.

    Where several raw names give one family, only the first in emission order
    (kind, then raw name) is kept, so the text never repeats a family.
    """
    first = Window.partitionBy(*by, "family")
    ranked = samples.withColumn("_order", F.struct(kind_rank().alias("k"), F.col("raw_name").alias("r")))
    kept = ranked.withColumn("_first", F.min("_order").over(first)).where(F.col("_order") == F.col("_first"))
    return kept.groupBy(*by, "family").agg(
        F.concat(
            family_header(F.col("family"), F.first("help"), F.first("type")),
            _ordered_text(registry_sample_line(), F.col("sample_index")),
        ).alias("block")
    )


def exposition_texts(samples: DataFrame, by: list[str]) -> DataFrame:
    """One exposition text per ``by`` group (a whole report): ``by``, ``text``, ``n_families``.

    Same content as joining :func:`exposition_blocks` in family order, built
    with a single aggregation: the family header rides on the family's first
    sample line, and the lines are ordered by family, then sample index.
    """
    family = Window.partitionBy(*by, "family")
    order = F.struct(kind_rank().alias("k"), F.col("raw_name").alias("r"))
    kept = (
        samples.repartition(*by)  # serves the windows and the aggregation alike
        .withColumn("_order", order)
        .withColumn("_first", F.min("_order").over(family))
        .where(F.col("_order") == F.col("_first"))
        .withColumn("_head", F.col("sample_index") == F.min("sample_index").over(family))
    )
    line = F.concat(
        F.when(F.col("_head"), family_header(F.col("family"), F.col("help"), F.col("type"))).otherwise(F.lit("")),
        registry_sample_line(),
    )
    return kept.groupBy(*by).agg(
        _ordered_text(line, F.col("family"), F.col("sample_index")).alias("text"),
        F.count_if("_head").alias("n_families"),
    )


def requests_from_texts(texts: DataFrame, labels: DataFrame, host: str, by: list[str]) -> DataFrame:
    """One POST per ``by`` group from its exposition text and its process's labels."""
    keyed = texts.join(labels, "process_id", "left").select(
        *by,
        F.coalesce("driver", F.lit(UNDEFINED)).alias("driver"),
        F.coalesce("cluster_id", F.lit(UNDEFINED)).alias("cluster_id"),
        *[c for c in ("instance", "job_id", "executor") if c in labels.columns],
        F.col("text").alias("body"),
        "n_families",
    )
    keyed = grouping_key_path(keyed)
    return keyed.select(*by, push_url(host).alias("url"), F.lit("POST").alias("method"), "body", "n_families")


def render_exposition(readings: DataFrame) -> DataFrame:
    """Each process's current registry report as exposition text, one block per family."""
    return exposition_blocks(current_report(readings), ["process_id"]).select("process_id", "family", "block")


def push_url(host: str, job: str = PUSH_JOB) -> Column:
    """``http://host/metrics/job/<job>`` followed by the ``key_path`` column."""
    return F.concat(F.lit(f"http://{host}/metrics/job/{job}"), F.col("key_path"))


def push_requests_from(blocks: DataFrame, labels: DataFrame, host: str, by: list[str]) -> DataFrame:
    """One POST per ``by`` group: URL with the group's labels, blocks joined in family order."""
    bodies = blocks.groupBy(*by).agg(
        _ordered_text(F.col("block"), F.col("family")).alias("body"),
        F.count(F.lit(1)).alias("n_families"),
    )
    keyed = bodies.join(labels, "process_id", "left").select(
        *by,
        F.coalesce("driver", F.lit(UNDEFINED)).alias("driver"),
        F.coalesce("cluster_id", F.lit(UNDEFINED)).alias("cluster_id"),
        *[c for c in ("instance", "job_id", "executor") if c in labels.columns],
        "body",
        "n_families",
    )
    keyed = grouping_key_path(keyed)
    return keyed.select(*by, push_url(host).alias("url"), F.lit("POST").alias("method"), "body", "n_families")


def push_requests(readings: DataFrame, labels: DataFrame, host: str) -> DataFrame:
    """One gateway push request per process for its current registry report."""
    texts = exposition_texts(current_report(readings), ["process_id"])
    return requests_from_texts(texts, labels, host, ["process_id"])


def standard_push_requests(jvm_samples: DataFrame, labels: DataFrame, host: str) -> DataFrame:
    """One POST per process and push with exactly the standard samples of that push."""
    blocks = render_standard_blocks(jvm_samples)
    by = ["process_id", "push_seq"]
    sizes = blocks.groupBy(*by).agg(F.sum("n_samples").alias("n_samples"))
    return (
        push_requests_from(blocks, labels, host, by)
        .join(sizes, by)
        .select(*by, "url", "method", "n_families", "n_samples", "body")
    )


def merge_pushes(jvm_samples: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Gateway state after additive pushes: per process and family, the latest push holding it.

    A push lacking a family leaves the older samples of it in place.  The
    per-family latest push is a small hash aggregate joined back on
    ``(process_id, family, push_seq)``.
    """
    columns = columns or ["process_id", "family", "name", "label_value", "value", "push_seq"]
    latest = jvm_samples.groupBy("process_id", "family").agg(F.max("push_seq").alias("push_seq"))
    return jvm_samples.join(latest, ["process_id", "family", "push_seq"], "left_semi").select(*columns)


def standard_sample_line() -> Column:
    """A standard sample line with its optional single label, value escaped."""
    label = F.when(
        F.col("label_name").isNotNull(),
        F.concat(F.lit("{"), F.col("label_name"), F.lit('="'),
                 escape_label_value(F.coalesce("label_value", F.lit(""))), F.lit('"}')),
    )
    return F.concat(F.col("name"), F.coalesce(label, F.lit("")), F.lit(" "),
                    format_sample_value("value"), F.lit("\n"))


def standard_exposition_blocks(push: DataFrame) -> DataFrame:
    """``process_id, family, block`` for rows of standard pushes."""
    return render_standard_blocks(push).select("process_id", "family", "block")


def render_standard_exposition(jvm_samples: DataFrame) -> DataFrame:
    """Each process's latest standard push as exposition blocks, label values escaped."""
    return render_standard_blocks(latest_push(jvm_samples))


def render_standard_blocks(latest: DataFrame) -> DataFrame:
    """Blocks of standard samples per process, push and family; lines by name, then label value."""
    return latest.groupBy("process_id", "push_seq", "family").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.concat(
            family_header(F.col("family"), F.first("help"), F.first("type"), lower_type=False),
            _ordered_text(standard_sample_line(), F.col("name"),
                          F.col("label_value").isNotNull(), F.col("label_value")),
        ).alias("block"),
    ).select("process_id", "push_seq", "family", "n_samples", "block")


def progress_blocks(samples: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One exposition block per key and progress metric."""
    keys = list(keys or KEY)
    line = F.concat(F.col("name"), F.lit(" "), format_sample_value("value"), F.lit("\n"))
    return samples.select(
        *keys, "name", F.concat(family_header(F.col("name"), F.col("help"), F.col("type")), line).alias("block")
    )


def progress_exposition(progress: DataFrame) -> DataFrame:
    """Each grouping key's nine progress metrics as exposition text blocks."""
    return progress_blocks(progress_samples(progress_metrics(progress)))


def progress_requests_from(blocks: DataFrame, host: str, keys: list[str] | None = None) -> DataFrame:
    """One POST per grouping key with its nine blocks in name order."""
    keys = list(keys or KEY)
    bodies = blocks.groupBy(*keys).agg(
        _ordered_text(F.col("block"), F.col("name")).alias("body"),
        F.count(F.lit(1)).cast("int").alias("n_metrics"),
    )
    labelled = bodies.select(
        *keys,
        *[F.coalesce(F.col(k), F.lit(UNDEFINED)).alias(f"_{k}") if k in ("driver", "cluster_id")
          else F.col(k).alias(f"_{k}") for k in keys],
        "body",
        "n_metrics",
    )
    parts = [
        F.when(F.col(f"_{k}").isNotNull(), F.concat(F.lit(f"/{k}/"), _encoded(f"_{k}")))
        for k in LABEL_ORDER if k in keys
    ]
    return labelled.select(
        *keys,
        F.concat(F.lit(f"http://{host}/metrics/job/{PUSH_JOB}"), F.concat_ws("", *parts)).alias("url"),
        F.lit("POST").alias("method"),
        "body",
        "n_metrics",
    )


def _encoded(c: str) -> Column:
    return url_path_value(F.col(c))


def progress_requests(metrics: DataFrame, host: str) -> DataFrame:
    """One POST per row of :func:`progress_metrics`, made from that row alone, so that streams can send each update."""
    blocks = [
        F.concat(family_header(F.lit(name), F.lit(text), F.lit(kind)), F.lit(f"{name} "), format_sample_value(F.col(metric).cast("double")), F.lit("\n"))
        for name, metric, kind, text in sorted((METRIC_PREFIX + metric, metric, kind, text) for metric, kind, text in PROGRESS_METRICS)
    ]
    labels = metrics.withColumn("key", F.struct(*KEY)).withColumns({c: F.coalesce(c, F.lit(UNDEFINED)) for c in ("driver", "cluster_id")})
    url = F.concat(F.lit(f"http://{host}/metrics/job/{PUSH_JOB}"), F.col("key_path")).alias("url")
    return grouping_key_path(labels).select("key.*", url, F.lit("POST").alias("method"), F.concat(*blocks).alias("body"))


def progress_push_requests(progress: DataFrame, host: str) -> DataFrame:
    """The push request the progress listener sends for each grouping key."""
    return progress_requests(progress_metrics(progress), host).withColumn("n_metrics", F.lit(len(PROGRESS_METRICS)))
