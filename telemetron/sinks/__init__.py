"""Delivery of push requests to a gateway, best-effort, from the executors."""
from telemetron.sinks.push_sink import register_push_sink

__all__ = [ "register_push_sink"]
