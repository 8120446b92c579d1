"""A push sink that Spark knows by name: ``df.write.format("push-gateway")`` and ``df.writeStream.format("push-gateway")``."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage

from telemetron.sinks.delivery import send_request

FORMAT = "push-gateway"

_log = logging.getLogger(__name__)


@dataclass
class Sent(WriterCommitMessage):
    """How one task's requests went."""

    requests: int
    failed: int
    error: str | None


class _Writer(DataSourceWriter, DataSourceStreamWriter):
    def __init__(self, transport, columns: list[str]):
        missing = {"url", "method", "body"} - set(columns)
        if missing:
            raise ValueError(f"a request needs the columns {sorted(missing)}")
        self.transport = transport

    def write(self, iterator: Iterator) -> Sent:
        transport, statuses = self.transport.open(), []
        requests = failed = 0
        try:
            for row in iterator:
                status = send_request(transport, row["url"], row["method"], row["body"] or "")
                requests += 1
                if not status["ok"]:
                    failed += 1
                    statuses = statuses or [status["error"]]
        finally:
            transport.close()
        return Sent(requests, failed, statuses[0] if statuses else None)

    def commit(self, messages: list[Sent | None], batchId: int | None = None) -> None:
        sent = [m for m in messages if m is not None]
        failed = sum(m.failed for m in sent)
        if failed:
            first = next(m.error for m in sent if m.failed)
            _log.warning("%d of %d push requests failed, the first with %s", failed, sum(m.requests for m in sent), first)


def register_push_sink(spark: SparkSession, transport, name: str = FORMAT) -> str:
    """Make ``name`` a format that sends each row (``url``, ``method``, ``body``) through ``transport``; returns the name.

    A task sends its rows in order.  Delivery is best effort: a failed request is logged and not tried again, and the
    others go on.  Registering a name again replaces its transport for writes that start later.
    """

    class PushSink(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def writer(self, schema, overwrite: bool) -> DataSourceWriter:
            return _Writer(transport, schema.fieldNames())

        def streamWriter(self, schema, overwrite: bool) -> DataSourceStreamWriter:
            return _Writer(transport, schema.fieldNames())

    spark.dataSource.register(PushSink)
    return name
