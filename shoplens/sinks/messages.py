"""Queue messages: one persistent message per row, sent from the executors.

The message client is supplied by the caller as a factory, so the library
does not depend on a particular broker library; the factory runs on the
executor and returns an object with ``publish(exchange, routing_key, body,
persistent)`` and ``close()``.  Messages are sent persistent by default, so a
broker restart does not lose them.  Each partition opens one connection.  Spark may run a task
again after a failure, so delivery is at least once: consumers key messages
by their body (the id).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame


class Publisher(Protocol):
    def publish(self, exchange: str, routing_key: str, body: str, persistent: bool = True) -> None: ...

    def close(self) -> None: ...


def publish_messages(
    messages: DataFrame, publisher_factory: Callable[[], Publisher], persistent: bool = True
) -> None:
    """Send every row of ``exchange, routing_key, body`` as one message."""

    def send(rows) -> None:
        publisher = publisher_factory()
        try:
            for row in rows:
                publisher.publish(row["exchange"], row["routing_key"], row["body"], persistent=persistent)
        finally:
            publisher.close()

    messages.select("exchange", "routing_key", "body").foreachPartition(send)
