"""Writers to external stores: key-value hashes, search indexes and message topics.

Rows are written from the executors, one client per partition, in batches; nothing
passes through the driver. Clients come from a caller-supplied factory, so any library
(or a test double) can be used. Key-value and index writes are idempotent once each key
appears once per batch, as the export jobs guarantee by keeping each key's latest row.
Topic appends are at-least-once: a retried task may resend whole messages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _batches(rows: Iterable, size: int) -> Iterator[list]:
    it = iter(rows)
    while chunk := list(islice(it, size)):
        yield chunk


def write_hash(df: DataFrame, client_factory: Callable[[], object], batch: int = 500,
               key_col: str = "hash_key", field_col: str = "field", value_col: str = "value") -> None:
    """Set ``field -> value`` in hash ``key`` for every row, pipelined per batch.

    The client needs ``pipeline()`` returning an object with ``hset(key, field, value)`` and
    ``execute()``, as in the common Redis clients.
    """
    cols = df.select(key_col, field_col, value_col)

    def write(rows):
        client = client_factory()
        try:
            for chunk in _batches(rows, batch):
                pipe = client.pipeline()
                for r in chunk:
                    pipe.hset(r[0], r[1], r[2])
                pipe.execute()
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    cols.foreachPartition(write)


def redis_client_factory(host: str, port: int = 6379, **kwargs) -> Callable[[], object]:
    """A factory of Redis clients, when the ``redis`` package is installed."""
    def make():
        try:
            import redis
        except ImportError as exc:
            raise RuntimeError("the redis package is not installed") from exc
        return redis.Redis(host=host, port=port, **kwargs)
    return make


def index_documents(df: DataFrame, client_factory: Callable[[], object], batch: int = 500,
                    index_col: str = "index", id_col: str = "doc_id", source_col: str = "source") -> None:
    """Index every row as a whole document ``(index, id) -> source`` with bulk requests.

    The client needs ``bulk(actions)`` taking a list of dicts with ``_op_type``, ``_index``,
    ``_id`` and ``_source``. An index write replaces the whole document, so a replay
    leaves the same documents.
    """
    cols = df.select(index_col, id_col, source_col)

    def write(rows):
        client = client_factory()
        for chunk in _batches(rows, batch):
            client.bulk([{"_op_type": "index", "_index": r[0], "_id": r[1], "_source": r[2]}
                         for r in chunk])

    cols.foreachPartition(write)


def append_to_topic(df: DataFrame, servers: str, topic: str, options: dict | None = None) -> None:
    """Append rows with ``key`` and ``value`` columns to a Kafka topic (needs the Kafka connector)."""
    writer = (df.select(F.col("key").cast("string"), F.col("value").cast("string")).write
              .format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
